"""Typed access to the fact table and its dimensions.

The tables are stored as Parquet, one folder or file per table below one
location.  Each reader checks the stored schema against the declared one and
refuses a mismatch instead of coercing it; NaN in fractional measures is
turned into NULL at read time, because NaN passes ``coalesce`` and ``> 0``
and would leak into every mean.

Re-delivered copies of a record share ``stat_id`` and are equal in every
column.  Removing them costs a shuffle, so the readers do not do it; the
operators call :func:`distinct_records` after they have filtered and pruned
their input, where the shuffle is smallest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharestats.functions.columns import BANDS, nan_to_null, raw_band

FACT_SCHEMA = T.StructType([
    T.StructField("stat_id", T.LongType()),
    T.StructField("cy_id", T.LongType()),
    T.StructField("disease_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("ages_0_18_pct", T.DoubleType()),
    T.StructField("ages_19_35_pct", T.DoubleType()),
    T.StructField("ages_36_60_pct", T.DoubleType()),
    T.StructField("ages_61_plus_pct", T.DoubleType()),
    T.StructField("pop_affected", T.LongType()),
    T.StructField("prevalence_pct", T.DoubleType()),
    T.StructField("reported_at", T.TimestampType()),
])

COUNTRY_YEAR_SCHEMA = T.StructType([
    T.StructField("cy_id", T.LongType()),
    T.StructField("country_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("doctors_per_1000", T.DoubleType()),
])

COUNTRY_SCHEMA = T.StructType([
    T.StructField("country_id", T.LongType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("region", T.StringType()),
])

DISEASE_SCHEMA = T.StructType([
    T.StructField("disease_id", T.LongType()),
    T.StructField("disease_name", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "disease_statistics": FACT_SCHEMA,
    "country_year_stats": COUNTRY_YEAR_SCHEMA,
    "countries": COUNTRY_SCHEMA,
    "diseases": DISEASE_SCHEMA,
}

# Fractional measures in which NaN means "missing".
FACT_MEASURES: tuple[str, ...] = tuple(raw_band(b) for b in BANDS) + ("prevalence_pct",)
NAN_COLUMNS: dict[str, tuple[str, ...]] = {
    "disease_statistics": FACT_MEASURES,
    "country_year_stats": ("doctors_per_1000",),
    "countries": (),
    "diseases": (),
}


# Text columns that reports filter, join or group on by value.
TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "disease_statistics": ("gender",),
    "country_year_stats": (),
    "countries": ("country_name", "region"),
    "diseases": ("disease_name",),
}


class SchemaMismatchError(ValueError):
    """A stored table does not have the declared columns and types."""


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> None:
    """Refuse a table whose column names, order or types differ from ``expected``.

    Nullability is not compared: Parquet writers mark every column nullable.
    """
    found = [(f.name, f.dataType) for f in df.schema.fields]
    wanted = [(f.name, f.dataType) for f in expected.fields]
    if found != wanted:
        raise SchemaMismatchError(
            f"{name}: stored schema {[(n, t.simpleString()) for n, t in found]} "
            f"differs from declared {[(n, t.simpleString()) for n, t in wanted]}")


def clean_measures(df: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Turn NaN into NULL in the given double columns, other columns untouched."""
    if not measures:
        return df
    return df.select(*[nan_to_null(c) if c in measures else F.col(c) for c in df.columns])


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def with_collation(df: DataFrame, columns: tuple[str, ...], collation: str | None) -> DataFrame:
    """The text ``columns`` under ``collation`` (e.g. ``UNICODE_CI_AI``); unchanged for None."""
    if collation is None or not columns:
        return df
    return df.select(*[F.collate(F.col(c), collation).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def read_table(spark: SparkSession, location: str, name: str,
               collation: str | None = None) -> DataFrame:
    """Read one table with its declared schema; NaN measures become NULL.

    With ``collation``, the text columns compare, group and join under that
    collation instead of exactly.
    """
    df = spark.read.parquet(table_path(location, name))
    check_schema(df, SCHEMAS[name], name)
    return with_collation(clean_measures(df, NAN_COLUMNS[name]), TEXT_COLUMNS[name], collation)


@dataclass(frozen=True)
class HealthTables:
    """The fact table and its dimensions, typed and with NaN read as NULL."""

    facts: DataFrame
    country_year: DataFrame
    diseases: DataFrame
    countries: DataFrame | None = None


def load_tables(spark: SparkSession, location: str, with_countries: bool = False,
                collation: str | None = None) -> HealthTables:
    """Resolve and type the base tables of one location.

    Nothing is read beyond file footers until an action runs, so column
    pruning and filter pushdown reach the Parquet scans.  Names (gender,
    disease, country, region) compare exactly by default; a ``collation``
    such as ``UNICODE_CI_AI`` makes every filter, grouping and join on them
    ignore case and accents, as the original database's default collation
    did, so "malaria" and "Malaria" form one disease.
    """
    def read(name: str) -> DataFrame:
        return read_table(spark, location, name, collation)

    return HealthTables(
        facts=read("disease_statistics"),
        country_year=read("country_year_stats"),
        diseases=read("diseases"),
        countries=read("countries") if with_countries else None,
    )


def distinct_records(df: DataFrame, key: str = "stat_id") -> DataFrame:
    """One row per ``stat_id``.

    Copies of a ``stat_id`` are equal in every column, so any surviving copy
    is the record.  The rows are partitioned by the id together with the text
    columns (which copies share as well), so filters on text columns are
    pushed below the shuffle, and unused columns are pruned.  Nearly all ids
    are unique, so nothing is gathered before the shuffle: the id spreads
    rows evenly over partitions of bounded size, and only those are sorted.
    """
    keys = [key] + [f.name for f in df.schema.fields if f.name != key and isinstance(f.dataType, T.StringType)]
    return first_in_group(df, keys, key, deal_by=[key])


def first_in_group(df: DataFrame, by: Sequence[str], order: str, deal_by: Sequence[str] | None = None) -> DataFrame:
    """The row of the lowest ``order`` in each group of equal ``by``.

    Rows are shuffled as they are, by ``deal_by`` (a part of ``by``; all of it if not given),
    and sorted within the new partitions, which can spill to disk.
    """
    group = Window.partitionBy(*by).orderBy(F.asc_nulls_last(order))
    return (df.repartition(*(deal_by or by)).withColumn("_copy", F.row_number().over(group))
            .where("_copy = 1").drop("_copy"))


def typed_facts(tables: HealthTables) -> DataFrame:
    """The typed fact table, one row per record, NaN read as NULL."""
    return distinct_records(tables.facts)
