"""Approximate distinct counts and quantiles with Spark's mergeable sketches.

Both aggregates keep a fixed-size sketch per group (HyperLogLog++ and a
Greenwald-Khanna summary), merged map-side, so memory per group stays
bounded however many records a group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharestats.functions.columns import BANDS, norm_band

# A 1 % relative standard error keeps every estimate well inside a 6 % band.
DISTINCT_RSD = 0.01
# Rank error of the quantile sketch is about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_units(window: DataFrame, by: str = "disease_name",
                          unit: str = "country_id", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct reporting units per group.

    Repeated copies of a record cannot change a distinct count, so the
    window needs no copy removal (and no shuffle) before the sketch.
    """
    return window.groupBy(by).agg(F.approx_count_distinct(unit, rsd).alias("distinct_units"))


def band_long(norm: DataFrame, bands: Sequence[str] = BANDS, by: str = "disease_name") -> DataFrame:
    """One row per (record, band) with the band's normalized share (an unpivot)."""
    return norm.unpivot([by], [norm_band(b) for b in bands], "band", "value").select(
        by, F.regexp_extract("band", r"^norm_(.*)_pct$", 1).alias("band"), "value")


def approx_band_quantiles(norm: DataFrame, quantiles: Sequence[float] = (0.25, 0.5, 0.75),
                          accuracy: int = QUANTILE_ACCURACY, by: str = "disease_name") -> DataFrame:
    """Approximate quartiles of each band's normalized share per disease; ``n`` is exact."""
    long = band_long(norm, by=by).filter(F.col("value").isNotNull())
    agg = long.groupBy(by, "band").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(quantiles), accuracy).alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(by, "band", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
