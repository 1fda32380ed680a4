"""A commit log of table snapshots, for restartable batch and stream merges.

Each merge writes a complete new snapshot into a folder of its own and then
records one commit row (batch id, sequence number, snapshot path).  A
snapshot without a commit row is ignored, so a run that stops between the
two steps leaves nothing visible; on restart the batch is merged again into
a fresh folder.  Nothing is ever overwritten or deleted, and a batch id that
is already committed is skipped, which makes re-delivered batches harmless.

All reads and writes go through Spark, so the log works on any filesystem
Spark can write to.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "batch_id string, seq long, path string, committed_at timestamp"


class SnapshotLog:
    """Snapshots and commit rows below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits_dir(self) -> str:
        return f"{self.root}/commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def is_committed(self, *batch_ids: str) -> bool:
        """Whether every one of the ids has a commit row."""
        found = self.commits().filter(F.col("batch_id").isin(*batch_ids)).select("batch_id").distinct()
        return found.count() == len(set(batch_ids))

    def latest(self) -> tuple[int, str] | None:
        row = self.commits().orderBy(F.desc("seq")).select("seq", "path").first()
        return None if row is None else (row.seq, row.path)

    def read_latest(self) -> DataFrame | None:
        latest = self.latest()
        return None if latest is None else self.spark.read.parquet(latest[1])

    def commit(self, df: DataFrame, *batch_ids: str) -> str | None:
        """Write ``df`` as the next snapshot for ``batch_ids``; skip it if all are committed."""
        if self.is_committed(*batch_ids):
            return None
        path = f"{self.root}/snapshots/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.record(path, *batch_ids)
        return path

    def record(self, path: str, *batch_ids: str) -> None:
        """Append the commit rows that make ``path`` the latest snapshot."""
        latest = self.latest()
        seq = 1 if latest is None else latest[0] + 1
        marker = self.spark.createDataFrame([(b, seq, path) for b in batch_ids],
                                            "batch_id string, seq long, path string")
        (marker.withColumn("committed_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(self._commits_dir))
