"""Writers: catalog tables, Parquet folders and the quoted CSV export.

Each writer returns what it wrote as read back, so a caller sees exactly
the stored rows and types.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The export format: comma-separated, every field in double quotes (a quote
# inside a field is doubled), line feed line ends, no header, NULL as \N.
CSV_OPTIONS: dict[str, str] = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "header": "false",
    "lineSep": "\n",
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def save_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Drop ``name`` if it exists and create it from ``df``; returns the table as read back.

    With ``path`` the table's files live there (an external table in the
    shared folder); otherwise in the session's warehouse.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer = df.write.mode("overwrite").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the Parquet folder at ``path`` with ``df``; returns it as read back, columns in order."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields])


def export_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Replace the export at ``path`` with quoted comma-separated files.

    Sorting first makes a rerun on unchanged input write identical content.
    """
    out = df.orderBy(*[F.asc_nulls_first(c) for c in order_by]) if order_by else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`export_csv` with its column names and types."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def append_with_run_time(df: DataFrame, path: str,
                         time_column: str = "profiled_at") -> tuple[DataFrame, str]:
    """Append ``df`` with the run time and a run id to the history at ``path``.

    Returns this run's rows as read back (without the two added columns)
    and the run id.
    """
    run_id = uuid.uuid4().hex
    run_at = dt.datetime.now(dt.timezone.utc)
    stamped = df.withColumns({time_column: F.lit(run_at).cast("timestamp"),
                              "run_id": F.lit(run_id)})
    stamped.write.mode("append").parquet(path)
    history = df.sparkSession.read.parquet(path)
    mine = history.filter(F.col("run_id") == F.lit(run_id))
    return mine.select(*df.columns), run_id
