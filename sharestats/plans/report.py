"""The reporting run and the other runs that write tables."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharestats.functions.columns import YEARS
from sharestats.operators.clean import clean_records, normalized_view, zero_fill_shares
from sharestats.operators.compare import cohort_means
from sharestats.operators.profile import quality_profile
from sharestats.operators import shares
from sharestats.operators.shares import burden_summary
from sharestats.sources.sinks import (
    append_with_run_time, export_csv, read_csv_export, save_table, write_parquet,
)
from sharestats.sources.tables import HealthTables

SUMMARY_TABLE = "summary_disease_demographics"

SUMMARY_SCHEMA = T.StructType([
    T.StructField("disease_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("pct_0_18_weighted", T.DoubleType()),
    T.StructField("pct_19_35_weighted", T.DoubleType()),
    T.StructField("pct_36_60_weighted", T.DoubleType()),
    T.StructField("pct_61_plus_weighted", T.DoubleType()),
    T.StructField("total_estimated_affected", T.LongType()),
])


def save_summary(summary: DataFrame, path: str | None = None) -> DataFrame:
    """Replace table ``summary_disease_demographics`` with ``summary``; returns it as read back."""
    return save_table(summary, SUMMARY_TABLE, path)


def export_summary(summary: DataFrame, path: str) -> DataFrame:
    """Export the summary as quoted CSV at ``path`` (replacing it) and read it back typed."""
    ordered = summary.select(*[f.name for f in SUMMARY_SCHEMA.fields])
    export_csv(ordered, path, order_by=("disease_name", "gender"))
    return read_csv_export(summary.sparkSession, path, SUMMARY_SCHEMA)


def full_burden_report(tables: HealthTables, out_dir: str,
                       years: Sequence[int] = YEARS) -> DataFrame:
    """Raw tables -> normalized shares -> saved summary -> CSV export.

    The summary is computed once and written; the export is made from the
    written table, so the normalized rows are not computed a second time.
    """
    norm = normalized_view(tables.facts, tables.country_year, tables.diseases, years)
    saved = save_summary(burden_summary(norm), f"{out_dir}/{SUMMARY_TABLE}")
    export_summary(saved, f"{out_dir}/{SUMMARY_TABLE}_csv")
    return saved


def save_normalized_facts(norm: DataFrame, path: str) -> DataFrame:
    """Write the normalized rows partitioned by year (replacing ``path``); read them back."""
    return write_parquet(norm, path, partition_by=("year",))


def clean_disease_statistics(tables: HealthTables, path: str) -> DataFrame:
    """Keep-first de-duplication, complete-case fill and rescaling, written to ``path``.

    The raw table is only read; the cleaned rows go to a new location that
    replaces an earlier cleaned output.
    """
    return write_parquet(clean_records(tables.facts, tables.country_year), path)


def cleaned_burden_report(tables: HealthTables, out_dir: str, years: Sequence[int] = YEARS) -> DataFrame:
    """Clean the raw table into a new one and run the five zero-fill analyses on that.

    Writes the cleaned table and one table per analysis.  Returns the analyses in
    long form: one row for each of their rows and value columns.
    """
    cleaned = clean_disease_statistics(tables, f"{out_dir}/cleaned")
    window = (cleaned.where(F.col("year").between(*years))
              .join(F.broadcast(tables.diseases.select("disease_id", "disease_name")), "disease_id"))
    filled = zero_fill_shares(window)
    analyses = {
        "mean_shares_zero_fill": shares.mean_shares_zero_fill(filled),
        "weighted_shares_zero_fill": shares.weighted_shares_zero_fill(filled),
        "rank_by_band_zero_fill": shares.rank_by_band_zero_fill(filled),
        "cohort_means": cohort_means(window),
        "share_trend_zero_fill": shares.share_trend_zero_fill(filled, tables.country_year),
    }
    keys = {"disease_name": "string", "gender": "string", "year": "int"}
    result = None
    for name, analysis in analyses.items():
        saved = write_parquet(analysis, f"{out_dir}/{name}")
        values = [c for c in saved.columns if c not in keys]
        cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in values])
        rows = saved.select(F.lit(name).alias("report"), *[
            (F.col(k) if k in saved.columns else F.lit(None)).cast(kind).alias(k) for k, kind in keys.items()],
            F.inline(cells))
        result = rows if result is None else result.unionByName(rows)
    return result


def data_quality_profile(tables: HealthTables, history_path: str) -> DataFrame:
    """Profile the raw fact table and append the row, with its run time, to a history."""
    row, _ = append_with_run_time(quality_profile(tables.facts), history_path)
    return row


def report_suite(tables: HealthTables, out_dir: str, years: Sequence[int] = YEARS,
                 parallel_reports: int = 4) -> DataFrame:
    """Materialize the normalized rows once, then write every share report from them.

    The raw feed is read, de-duplicated and imputed a single time: the
    normalized rows are written partitioned by year, and each report reads
    that table, which also cuts the lineage of every report to one scan.
    Up to ``parallel_reports`` report jobs run at the same time.  Returns
    one row per report with the number of rows written.
    """
    norm = normalized_view(tables.facts, tables.country_year, tables.diseases, years)
    saved = save_normalized_facts(norm, f"{out_dir}/normalized_facts")
    summary = burden_summary(saved)
    reports = {
        "burden_summary": summary,
        "weighted_shares": shares.weighted_shares(saved),
        "mean_shares": shares.mean_shares(saved),
        "absolute_burden": shares.absolute_burden(saved),
        "rank_by_band": shares.rank_by_band(saved),
        "cohort_shares_all_bands": shares.cohort_shares(saved, bands=("0_18", "19_35", "36_60",
                                                                       "61_plus")),
        "share_trend": shares.share_trend(saved, tables.country_year),
        "share_trend_all": shares.share_trend_all(saved),
        "share_trend_by_gender": shares.share_trend_by_gender(saved),
        "child_share_trend_slope": shares.share_trend_slope(saved),
        "top_burden": shares.top_burden(summary),
    }
    spark = saved.sparkSession

    def write(name: str) -> tuple[str, int]:
        back = write_parquet(reports[name], f"{out_dir}/{name}")
        return name, back.count()

    # The reports are independent jobs over the same table; submitting them
    # from several threads lets the scheduler run their tasks side by side.
    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        written = list(pool.map(write, reports))
    return spark.createDataFrame(written, "report string, rows long")
