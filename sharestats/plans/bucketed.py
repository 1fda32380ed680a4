"""Facts and country-years stored in matching buckets, so that their join moves no fact.

Every report joins facts to their country-year.  Country-years grow with the
reporting units until they are too many to broadcast, and then each join shuffles
all facts.  Stored in buckets of ``cy_id``, both sides already lie together:
the price of one shuffle is paid when the tables are written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharestats.functions.columns import YEARS
from sharestats.operators.window import FACT_VALUE_COLUMNS, country_years_in
from sharestats.sources.tables import HealthTables, typed_facts

BUCKETS = 16


def save_bucketed(tables: HealthTables, name: str, path: str, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Write facts, one row per record, and country-years as tables in buckets; returns both as read back.

    The tables are ``name`` with ``_facts`` and ``_country_years``; earlier ones are replaced.
    Choose as many buckets as keep one in the memory of a task.
    """
    spark = tables.facts.sparkSession
    saved = []
    for part, rows in (("facts", typed_facts(tables)), ("country_years", tables.country_year)):
        table = f"{name}_{part}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        # Dealt by the bucket column first, so each bucket is one file.
        (rows.repartition(buckets, "cy_id").write.mode("overwrite").format("parquet").option("path", f"{path}/{part}")
         .bucketBy(buckets, "cy_id").sortBy("cy_id").saveAsTable(table))
        saved.append(spark.table(table))
    return saved[0], saved[1]


def bucketed_star_join(facts: DataFrame, country_year: DataFrame, diseases: DataFrame,
                       years: Sequence[int] = YEARS) -> DataFrame:
    """The rows of the star join, from tables in buckets and without a shuffle of facts."""
    named = facts.join(country_years_in(country_year, years), "cy_id").join(
        F.broadcast(diseases.select("disease_id", "disease_name")), "disease_id")  # a fixed number of diseases
    return named.select("stat_id", "cy_id", "disease_id", "disease_name", "gender", "country_id", "year",
                        *FACT_VALUE_COLUMNS)
