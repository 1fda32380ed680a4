"""How far the rules for missing age bands are from the truth, measured on known values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharestats.functions.columns import BANDS, EXACT, raw_band, raw_bands, strict_total
from sharestats.functions.joins import checked_lookup, materialized
from sharestats.operators.clean import COARSE_KEYS, FINE_KEYS, band_sums
from sharestats.sources.tables import distinct_records


def _sums(df: DataFrame, keys: Sequence[str], level: str, bands: Sequence[str]) -> DataFrame:
    return df.select(*keys, *[F.col(f"{kind}_{b}").alias(f"{level}_{kind}_{b}") for b in bands for kind in "sn"])


def _mean_without(level: str, band: str, counted: Column | None = None) -> Column:
    """The group's mean of a band without the row's own value (if ``counted`` in it); NULL if nothing else is left."""
    counted = F.lit(True) if counted is None else counted
    own, one = F.when(counted, F.col(raw_band(band))).otherwise(0.0), F.when(counted, 1).otherwise(0)
    return F.try_divide(F.col(f"{level}_s_{band}") - own, F.col(f"{level}_n_{band}") - one)


def imputation_backtest(window: DataFrame, facts: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Error of each imputation rule per disease and band, from hiding every known value once.

    ``window`` is the star join, ``facts`` the feed of all years.  The mean that fills
    a hidden value follows from its group's sum less the value, so records are read
    once for the sums and once for the errors, however many values are hidden.
    """
    rows = materialized(window.select("disease_name", *FINE_KEYS, *raw_bands(bands)))
    groups = checked_lookup(band_sums(rows, FINE_KEYS, bands))
    diseases = groups.groupBy(*COARSE_KEYS).agg(*[F.sum(f"{kind}_{b}").alias(f"{kind}_{b}") for b in bands for kind in "sn"])
    whole = strict_total(raw_bands(bands)).isNotNull()
    complete = band_sums(distinct_records(facts.select("stat_id", *COARSE_KEYS, *raw_bands(bands)).where(whole)),
                         COARSE_KEYS, bands)
    joined = (rows.join(_sums(groups, FINE_KEYS, "fine", bands), list(FINE_KEYS), "left")
              .join(checked_lookup(_sums(diseases, COARSE_KEYS, "coarse", bands)), list(COARSE_KEYS), "left")
              .join(checked_lookup(_sums(complete, COARSE_KEYS, "whole", bands)), list(COARSE_KEYS), "left"))
    results = []
    for b in bands:
        rules = {"hierarchical": F.coalesce(_mean_without("fine", b), _mean_without("coarse", b), F.lit(0.0)),
                 "complete_case": _mean_without("whole", b, whole), "zero": F.lit(0.0)}
        for rule, filled in rules.items():
            error = filled - F.col(raw_band(b))
            results.append(F.struct(
                F.lit(b).alias("band"), F.lit(rule).alias("rule"), F.count(raw_band(b)).alias("n_hidden"),
                F.count(error).alias("n_filled"), F.round(F.avg(F.abs(error).try_cast(EXACT)), 6).cast("double").alias("mean_abs_error"),
                F.round(F.sqrt(F.avg(error * error)), 6).alias("rmse")))
    return (joined.groupBy("disease_name").agg(F.array(*results).alias("results"))
            .select("disease_name", F.inline("results")).where("n_hidden > 0"))
