"""How sure weighted shares are, and what moves them: reports built on sums per reporting unit.

All of them add up weights and weighted shares per unit first.  These cells are
written once; what is left out, compared or joined afterwards are cells, not
records, and totals come from the same cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharestats.functions.columns import BANDS, half_up, norm_band
from sharestats.functions.joins import checked_lookup, materialized
from sharestats.operators.shares import GROUP, WEIGHT

UNIT = "country_id"


def share_cells(norm: DataFrame, by: Sequence[str], bands: Sequence[str]) -> DataFrame:
    """Per group: ``weight``, ``records`` and, for each band, the weight in it (NULL if no record has the share)."""
    return norm.where(F.col(WEIGHT).isNotNull()).groupBy(*by).agg(
        F.sum(WEIGHT).alias("weight"), F.count(F.lit(1)).alias("records"),
        *[F.sum(F.col(WEIGHT) * F.col(norm_band(b)) / 100).alias(f"in_{b}") for b in bands])


def _percent(part: Column, whole: Column) -> Column:
    return F.try_divide(part, whole) * 100


def weighted_share_confidence(norm: DataFrame, by: Sequence[str] = GROUP, bands: Sequence[str] = BANDS,
                              width: float = 1.96) -> DataFrame:
    """Jackknife standard error and interval of each group's weighted shares, by leaving out one unit at a time.

    The share without a unit follows from the group's sums less the unit's, so no
    record is read again.  There is no error where a single unit has all the
    weight: without it nothing is left.
    """
    cells = materialized(share_cells(norm, [*by, UNIT], bands))
    names = [f"in_{b}" for b in bands]
    totals = checked_lookup(cells.groupBy(*[F.col(c).alias(f"of_{c}") for c in by])
                            .agg(*[F.sum(c).alias(f"all_{c}") for c in ("weight", *names)]))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in by]
    rest = F.col("all_weight") - F.col("weight")
    units = cells.join(totals, same).select(
        *by, "all_weight", *[f"all_{c}" for c in names], rest.alias("rest"),
        *[_percent(F.col(f"all_{c}") - F.coalesce(c, F.lit(0.0)), rest).alias(f"without_{c}") for c in names])
    groups = units.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_units"), F.count_if(F.col("rest") == 0).alias("empty"),
        *[F.struct(F.lit(b).alias("band"), F.first(_percent(F.col(f"all_in_{b}"), F.col("all_weight"))).alias("share"),
                   F.var_pop(f"without_in_{b}").alias("variance")).alias(b) for b in bands])
    rows = groups.select(*by, "n_units", "empty", F.explode(F.array(*bands)).alias("b")).select(*by, "n_units", "empty", "b.*")
    error = F.when((F.col("empty") == 0) & F.col("share").isNotNull(),
                   F.sqrt((F.col("n_units") - 1) * F.col("variance")))
    return rows.withColumn("error", error).select(
        *by, "band", "n_units", half_up(F.col("share"), 2).alias("share_pct"), half_up(F.col("error"), 2).alias("std_error"),
        half_up(F.col("share") - width * F.col("error"), 2).alias("ci_low"),
        half_up(F.col("share") + width * F.col("error"), 2).alias("ci_high"))


def share_change_drivers(norm: DataFrame, band: str = BANDS[0], by: str = "disease_name") -> DataFrame:
    """Split each yearly change of a weighted share into change within units and change in their mix.

    ``within_units`` is what the change would be had each unit present in both
    years kept its mean weight; the rest is ``composition``: units growing,
    shrinking, entering and leaving.  Each cell serves its own year and, as the
    year before, the next one, so both years of a unit meet in one aggregation.
    """
    cells = materialized(share_cells(norm, [by, "year", UNIT], [band]).withColumnRenamed(f"in_{band}", "part")
                         .withColumn("part", F.coalesce("part", F.lit(0.0))))
    # One row per disease and year.
    totals = checked_lookup(cells.groupBy(by, "year").agg(F.sum("weight").alias("whole"), F.sum("part").alias("part"))
                            .where("whole != 0"))
    now = totals.select(by, "year", F.col("whole").alias("whole_now"), _percent(F.col("part"), F.col("whole")).alias("share_now"))
    before = totals.select(by, (F.col("year") + 1).alias("year"), F.col("whole").alias("whole_before"),
                           _percent(F.col("part"), F.col("whole")).alias("share_before"))
    sides = cells.where("weight != 0").select(by, UNIT, F.explode(F.array(
        F.struct("year", F.struct("weight", "part").alias("now"), F.lit(None).alias("before")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(None).alias("now"), F.struct("weight", "part").alias("before"))))
        .alias("side")).select(by, UNIT, "side.*")
    units = sides.groupBy(by, "year", UNIT).agg(*[F.max(f"{side}.{c}").alias(f"{c}_{side}")
                                                  for side in ("now", "before") for c in ("weight", "part")])
    joined = units.join(now, [by, "year"]).join(before, [by, "year"])
    weight = (F.col("weight_now") / F.col("whole_now") + F.col("weight_before") / F.col("whole_before")) / 2
    moved = _percent(F.col("part_now"), F.col("weight_now")) - _percent(F.col("part_before"), F.col("weight_before"))
    here, there = F.col("weight_now").isNotNull(), F.col("weight_before").isNotNull()
    years = joined.groupBy(by, "year").agg(
        F.first(F.col("share_now") - F.col("share_before")).alias("change"), F.sum(weight * moved).alias("within"),
        F.count_if(here & there).alias("units_both"), F.count_if(here & ~there).alias("units_entered"),
        F.count_if(there & ~here).alias("units_left"))
    return years.select(by, "year", half_up(F.col("change"), 2).alias("change"), half_up(F.col("within"), 2).alias("within_units"),
                        half_up(F.col("change") - F.col("within"), 2).alias("composition"),
                        "units_both", "units_entered", "units_left")
