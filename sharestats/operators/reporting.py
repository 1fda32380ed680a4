"""How reporting units file over time: corrected versions of a record, and years without gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharestats.functions.columns import COHORTS, NATURAL_KEY, YEARS, raw_bands
from sharestats.operators.clean import attach_natural_key
from sharestats.operators.window import FACT_VALUE_COLUMNS


def submission_history(facts: DataFrame, country_year: DataFrame, key: Sequence[str] = NATURAL_KEY,
                       values: Sequence[str] = FACT_VALUE_COLUMNS, filed: str = "reported_at",
                       order: str = "stat_id") -> DataFrame:
    """Every version of every record with the period in which it was the latest.

    Submissions of one natural key are read in filing order.  One opens a new
    version if it is the first or changes a value; NULL equals only NULL.  So a
    re-submission without changes adds nothing, and a value that comes back is a
    new version.  A record with a NULL key part has a history of its own.

    Copies of a record stand next to each other in this order and change
    nothing, so they need no removal: one shuffle by key serves it all.
    """
    keyed = attach_natural_key(facts, country_year)
    incomplete = F.greatest(*[F.col(k).isNull() for k in key])
    history = Window.partitionBy(*key, "_own").orderBy(filed, order)
    current = F.struct(*values)
    versions = (keyed.select(order, *key, *values, filed, F.when(incomplete, F.col(order)).alias("_own"))
                .withColumn("_before", F.lag(current).over(history))
                .where(~F.col("_before").eqNullSafe(current)))
    until = F.lead(filed).over(history)
    return versions.select(order, *key, *values, F.row_number().over(history).alias("version"),
                           F.col(filed).alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def reporting_continuity(window: DataFrame, years: Sequence[int] = YEARS, cohorts: Sequence[str] = COHORTS) -> DataFrame:
    """Per disease and unit: in how many years, from when to when and with which gaps it reported.

    A year counts once any record of a cohort has all bands.  Each record sets
    its year's bit and the bits are joined by OR, so copies don't matter and the
    largest disease is reduced before the shuffle.  The pattern of years is then
    read as a string of zeros and ones, latest year first.
    """
    first, last = years
    if last - first > 62:
        raise ValueError("at most 63 years fit")
    complete = F.col("gender").isin(list(cohorts))
    for band in raw_bands():
        complete = complete & F.col(band).isNotNull()
    bit = F.when(complete, F.call_function("shiftleft", F.lit(1).cast("long"), F.col("year") - first)).otherwise(F.lit(0))
    per_unit = window.groupBy("disease_id", "disease_name", "country_id").agg(F.bit_or(bit).alias("bits"))
    pattern = F.when(F.col("bits") != 0, F.bin("bits"))
    spells = F.filter(F.split("pattern", "0+"), lambda run: run != "")
    gaps = F.split(F.rtrim("pattern", F.lit("0")), "1")
    return per_unit.withColumn("pattern", pattern).select(
        "disease_id", "disease_name", "country_id", F.bit_count("bits").cast("int").alias("years_reported"),
        (first + F.length("pattern") - F.length(F.rtrim("pattern", F.lit("0")))).alias("first_year"),
        (first + F.length("pattern") - 1).alias("last_year"),
        F.coalesce(F.size(spells), F.lit(0)).alias("spells"),
        F.array_max(F.transform(gaps, F.length)).alias("longest_gap"))
