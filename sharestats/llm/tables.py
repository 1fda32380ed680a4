"""Reading corpus tables and freezing intermediate results."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharestats.session import work_dir

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def freeze(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the files.

    Later jobs read the same rows even if executors are lost in between.
    """
    work_dir(df.sparkSession)  # sets a checkpoint folder where the session has none
    return df.checkpoint()


def store(df: DataFrame, keep_shuffles: bool = True) -> DataFrame:
    """Like ``freeze``, but as compressed Parquet: for rows that carry texts.

    Without ``keep_shuffles``, Spark removes the shuffle files of this write at its end, not
    when the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/stored-{uuid4().hex}"
    before = spark.conf.get(CLEAN_UP, None)
    if not keep_shuffles:
        spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        if not keep_shuffles:
            spark.conf.unset(CLEAN_UP) if before is None else spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
