"""The burden summary from sums that can be stored, added up and regrouped.

A record with all bands has shares of its own, so it only adds to sums.  The
shares of a record with a missing band depend on the imputation means, which move
with every record that arrives.  Such records are therefore summed by the bands
they do report, and their shares are worked out last, from the means of the day.

Sums of separate sets of records (days of a feed, partitions of a table, periods
of validity) give the summary of all of them together without reading a record again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharestats.functions.columns import BANDS, YEARS, half_up, norm_band, raw_band, raw_bands, strict_total
from sharestats.functions.joins import checked_lookup, materialized
from sharestats.operators.clean import COARSE_KEYS, FINE_KEYS, means_from_sums
from sharestats.operators.shares import WEIGHT


def _own(band: str) -> str:
    return f"own_{band}"


def summary_sums(rows: DataFrame, by: Sequence[str] = (), bands: Sequence[str] = BANDS) -> DataFrame:
    """Sums of fact rows (one per record) for :func:`summary_from_sums`, split by ``by``.

    Complete records of a disease and gender share one row.  Incomplete ones share a
    row if they report the same values.
    """
    total = strict_total(raw_bands(bands))
    own = [F.when(total.isNull(), F.col(raw_band(b))).alias(_own(b)) for b in bands]
    aggs = [F.sum(WEIGHT).alias("weight"), F.count(F.lit(1)).alias("records_used")]
    for b in bands:
        share = F.when(total > 0, F.col(raw_band(b)) / total * 100)
        aggs += [F.sum(raw_band(b)).alias(f"s_{b}"), F.count(raw_band(b)).alias(f"n_{b}"),
                 F.sum(F.col(WEIGHT) * share / 100).alias(f"in_{b}")]
    return rows.groupBy(*by, *FINE_KEYS, total.isNotNull().alias("complete"), *own).agg(*aggs)


def summary_from_sums(sums: DataFrame, diseases: DataFrame, by: Sequence[str] = (),
                      bands: Sequence[str] = BANDS, digits: int | None = 2) -> DataFrame:
    """Weighted shares and total per disease name and gender, for each value of ``by``.

    Missing bands take the mean of their disease and gender, else of their disease,
    else 0, with means over the records of the same ``by``.  A share is NULL if no
    record with a weight has it.  ``sums`` is read twice, so it should be stored.
    """
    fine_keys, coarse_keys = [*by, *FINE_KEYS], [*by, *COARSE_KEYS]
    # One row for each disease, gender spelling and value of `by`.
    groups = checked_lookup(sums.groupBy(*fine_keys).agg(
        *[F.sum(f"{kind}_{b}").alias(f"{kind}_{b}") for b in bands for kind in "sn"], F.sum("records_used").alias("records_used")))

    def means(keys, level):
        return checked_lookup(means_from_sums(groups, keys, bands).select(
            *keys, *[F.col(f"avg_{b}_pct").alias(f"{level}_{b}") for b in bands]))

    joined = (sums.join(means(fine_keys, "fine"), fine_keys, "left").join(means(coarse_keys, "coarse"), coarse_keys, "left")
              .join(F.broadcast(diseases.select("disease_id", "disease_name")), "disease_id"))
    filled = joined.withColumns({norm_band(b): F.coalesce(_own(b), f"fine_{b}", f"coarse_{b}", F.lit(0.0)) for b in bands})
    total = strict_total([norm_band(b) for b in bands])

    def people(band: str) -> Column:
        imputed = F.when(total > 0, F.col("weight") * (F.col(norm_band(band)) / total * 100) / 100)
        return F.when(F.col("complete"), F.col(f"in_{band}")).otherwise(imputed)

    def share(band: str) -> Column:
        value = F.try_divide(F.sum(people(band)), F.sum("weight")) * 100
        return (value if digits is None else half_up(value, digits)).alias(f"pct_{band}_weighted")

    return (filled.groupBy(*by, "disease_name", "gender")
            .agg(*[share(b) for b in bands], F.sum("weight").alias("total_estimated_affected"))
            .where(F.col("total_estimated_affected").isNotNull()))


def _utc_year(time: str) -> Column:
    return F.year(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")))


def summary_editions(history: DataFrame, diseases: DataFrame, editions: Sequence[int] = (2012, 2027),
                     years: Sequence[int] = YEARS) -> DataFrame:
    """The summary as it stood on 1 January (UTC) of each year in ``editions``, shares unrounded.

    ``history`` holds record versions with the period in which each was the latest
    (:func:`~sharestats.operators.reporting.submission_history`).  A version counts in
    every edition within its period.  Versions are summed by their first and last
    edition before they are spread over the editions between.
    """
    first, last = editions
    versions = history.where(F.col("year").between(*years)).withColumns({
        "since": F.greatest(F.lit(first), _utc_year("valid_from") + 1),
        "until": F.least(F.lit(last), F.coalesce(_utc_year("valid_to"), F.lit(last)))}).where("since <= until")
    sums = materialized(summary_sums(versions, ["since", "until"]))
    spread = sums.withColumn("edition", F.explode(F.sequence("since", "until"))).drop("since", "until")
    return summary_from_sums(spread, diseases, ["edition"], digits=None).withColumn(
        "edition", F.make_date("edition", F.lit(1), F.lit(1)))
