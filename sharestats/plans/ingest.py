"""Loading the raw feed into a typed fact table, with a quarantine for invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharestats.functions.joins import materialized
from sharestats.operators.audit import FLAGS, any_flag, validity_flags
from sharestats.sources.tables import (
    FACT_MEASURES, FACT_SCHEMA, check_schema, clean_measures, distinct_records, read_table,
    table_path,
)
from sharestats.sources.sinks import write_parquet


def read_raw_facts(spark: SparkSession, location: str) -> DataFrame:
    """The fact table as stored (NaN kept), after checking its schema."""
    raw = spark.read.parquet(table_path(location, "disease_statistics"))
    check_schema(raw, FACT_SCHEMA, "disease_statistics")
    return raw


def split_flagged(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Distinct records as stored: those with a validity flag, with all flags, and the others.

    The flagged feed is materialized once in the shared folder, so both parts come
    from one scan and one removal of copies.
    """
    raw = read_raw_facts(spark, location)
    flagged = materialized(validity_flags(distinct_records(raw), read_table(spark, location, "country_year_stats"),
                                          read_table(spark, location, "diseases")))
    return (flagged.filter(any_flag()).select(*raw.columns, *FLAGS),
            flagged.filter(~any_flag()).select(*raw.columns))


def quarantine_invalid(spark: SparkSession, location: str, accepted: str, quarantine: str) -> DataFrame:
    """Write records with a flag to ``quarantine`` and the others, unchanged, to ``accepted``.

    Returns the flags of the quarantined records.
    """
    bad, good = split_flagged(spark, location)
    write_parquet(good, accepted)
    return write_parquet(bad, quarantine).select("stat_id", *FLAGS)


def ingest_disease_statistics(spark: SparkSession, location: str, target: str,
                              quarantine: str) -> DataFrame:
    """Typed load: schema enforced, copies dropped, flagged records set aside, NaN read as NULL.

    Writes valid records to ``target`` and flagged ones, with their flags,
    to ``quarantine`` (both replaced).
    """
    bad, good = split_flagged(spark, location)
    write_parquet(bad, quarantine)
    return write_parquet(clean_measures(good, FACT_MEASURES), target)
