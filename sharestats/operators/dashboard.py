"""Tables behind dashboards and findings: all filter combinations, trends without gaps, key facts per disease."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharestats.functions.columns import BANDS, COHORTS, YEARS, half_up, norm_band
from sharestats.operators.shares import WEIGHT
from sharestats.operators.uncertainty import UNIT, share_cells

FILTERS: tuple[str, ...] = ("disease_name", "gender", "region", "year")


def dashboard_cube(norm: DataFrame, countries: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Weighted shares for every combination of the dashboard's filters, each set or left open.

    ``open_filters`` names the open ones, since NULL is also a value that a filter can
    be set to.  Records are summed per unit before the regions are joined, and per
    cell with all filters set before these are rolled up.
    """
    sums = ["weight", *[f"in_{b}" for b in bands], "records"]
    units = share_cells(norm, ["disease_name", "gender", "year", UNIT], bands)
    closed = (units.join(countries.select(UNIT, "region"), UNIT, "left")
              .groupBy(*FILTERS).agg(*[F.sum(c).alias(c) for c in sums]))
    opened = F.concat_ws(",", *[F.when(F.grouping(c) == 1, F.lit(c)) for c in FILTERS])
    cube = closed.cube(*FILTERS).agg(opened.alias("open_filters"), *[F.sum(c).alias(c) for c in sums])
    # Without any record there is no cell, not even the one with all filters open.
    return cube.where("records > 0").select(
        "open_filters", *FILTERS,
        *[(F.try_divide(f"in_{b}", "weight") * 100).alias(f"pct_{b}_weighted") for b in bands],
        F.col("weight").alias("total_affected"), "records")


def gap_filled_trend(norm: DataFrame, years: Sequence[int] = YEARS, bands: Sequence[str] = BANDS) -> DataFrame:
    """Yearly weighted shares per disease, with years that a unit skipped filled from its nearest reports.

    A series is one disease, unit and gender.  Each report of a series also stands for
    the years up to the next one, on the straight line between the two; the first and
    last report reach to the ends of ``years`` unchanged.  Series that never report
    anybody affected are left out.

    Rows are distributed by series first, so yearly sums and neighbours need no further shuffle.
    """
    series, (first, last) = ["disease_name", UNIT, "gender"], years
    parts = ["weight", *[f"in_{b}" for b in bands]]
    rows = norm.select(*series, "year", WEIGHT, *[norm_band(b) for b in bands]).repartition(*series)
    reports = share_cells(rows, [*series, "year"], bands).where("weight > 0").select(
        *series, "year", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in parts])
    in_time = Window.partitionBy(*series).orderBy("year")
    current = F.struct("year", *parts)
    spans = reports.select("disease_name", current.alias("now"), F.lead(current).over(in_time).alias("next"),
                           F.lag("year").over(in_time).alias("before"))
    start = F.when(F.col("before").isNull(), F.lit(first)).otherwise(F.col("now.year"))
    end = F.coalesce(F.col("next.year") - 1, F.lit(last))
    filled = spans.select("disease_name", "now", "next", F.explode(F.sequence(start, end)).alias("year"))
    way = F.when((F.col("year") > F.col("now.year")) & F.col("next").isNotNull(),
                 (F.col("year") - F.col("now.year")) / (F.col("next.year") - F.col("now.year"))).otherwise(F.lit(0.0))

    def value(part: str) -> Column:
        step = F.coalesce(F.col(f"next.{part}") - F.col(f"now.{part}"), F.lit(0.0))
        return F.sum(F.col(f"now.{part}") + F.col("way") * step)

    reported = F.col("year") == F.col("now.year")
    return filled.withColumn("way", way).groupBy("disease_name", "year").agg(
        *[(value(f"in_{b}") / value("weight") * 100).alias(f"pct_{b}_weighted") for b in bands],
        value("weight").alias("total_affected"), F.count_if(reported).alias("series_reported"),
        F.count_if(~reported).alias("series_filled"))


def disease_findings(norm: DataFrame, split: int = 2016, cohorts: Sequence[str] = COHORTS,
                     bands: Sequence[str] = BANDS) -> DataFrame:
    """Per disease: its largest gender and age group, its child share and where that is heading.

    ``norm`` must carry ``prevalence_pct``.  ``child_share_change`` compares the years from ``split`` on with
    those before.  One aggregation over records gives all of it.  Equal groups go to
    the younger band, then to the second cohort.
    """
    child = F.col(WEIGHT) * F.col(norm_band(bands[0])) / 100

    def child_share(where: Column) -> Column:
        return F.try_divide(F.sum(F.when(where, child)), F.sum(F.when(where, F.col(WEIGHT)))) * 100

    members = {c: F.col("gender") == c for c in cohorts}
    groups = [F.struct(
        F.sum(F.when(member, F.col(WEIGHT) * F.col(norm_band(band)) / 100)).alias("people"),
        F.lit(-age).alias("youth"), F.lit(rank).alias("rank"), F.lit(cohort).alias("gender"), F.lit(band).alias("band"))
        for age, band in enumerate(bands) for rank, (cohort, member) in enumerate(members.items())]
    facts = norm.groupBy("disease_name").agg(
        F.count(WEIGHT).alias("weighted"), F.array(*groups).alias("groups"), child_share(F.lit(True)).alias("share"),
        child_share(F.col("year") >= split).alias("late"), child_share(F.col("year") < split).alias("early"),
        *[F.round(F.avg(F.when(member, F.col("prevalence_pct"))), 6).alias(f"prevalence_{c}") for c, member in members.items()])
    # Sums of equal groups can differ in their last digits, so they are compared to 6 decimals.
    ranked = F.transform(F.filter("groups", lambda g: g.people > 0), lambda g: F.struct(
        F.round(g.people, 6), g.youth, g["rank"], g.gender.alias("gender"), g.band.alias("band"), g.people.alias("people")))
    one, two = (F.col(f"prevalence_{c}") for c in cohorts)
    return facts.where("weighted > 0").withColumn("main", F.array_max(ranked)).select(
        "disease_name", F.col("main.gender").alias("main_gender"), F.col("main.band").alias("main_band"),
        F.col("main.people").alias("main_affected"), F.col("share").alias("child_share_pct"),
        (F.col("share") > 50).alias("mostly_children"),
        F.when(one > two, F.lit(cohorts[0])).when(two > one, F.lit(cohorts[1])).alias("higher_prevalence_gender"),
        half_up(F.col("late") - F.col("early"), 4).alias("child_share_change"))
