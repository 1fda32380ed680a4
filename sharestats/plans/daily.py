"""The daily run: new feed files are checked, merged and shown in the published summary.

Valid records go into the keep-first table, the others with their reasons into the
quarantine.  Beside the table lie its sums, partition by partition.  A batch renews
the sums of the partitions it touched, and the summary is made from all sums, so
records of earlier days are not read again.

Every step can be repeated.  A run that stops is taken up by the next one: the
batch is merged anew, or published if the merge was done.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharestats.functions.columns import YEARS
from sharestats.operators.additive import summary_from_sums, summary_sums
from sharestats.operators.audit import FLAGS, any_flag, validity_flags
from sharestats.plans.incremental import PARTITION, KeepFirstMerger
from sharestats.plans.report import SUMMARY_SCHEMA, SUMMARY_TABLE, save_summary
from sharestats.plans.snapshots import SnapshotLog
from sharestats.sources.tables import distinct_records

# A wrong band total is no reason to set a record aside: rescaling mends it.
REFUSED = tuple(flag for flag in FLAGS if flag != "bad_total")


class DailyReport:
    """The kept records, their sums, the quarantine and the summary below ``root``."""

    def __init__(self, spark: SparkSession, root: str, country_year: DataFrame, diseases: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.country_year, self.diseases = country_year, diseases
        self.merger = KeepFirstMerger(spark, f"{self.root}/kept", country_year)
        self.published = SnapshotLog(spark, f"{self.root}/published")

    def run(self, feed: str) -> DataFrame:
        """Take in all files at ``feed`` that are new or were changed; returns the summary."""
        self._publish_last()
        for batch, batch_ids in self.merger.new_files(feed):
            self.add(batch, *batch_ids)
        return self.summary()

    def add(self, batch: DataFrame, *batch_ids: str) -> None:
        """Take in one batch of the feed as it was delivered, NaN included."""
        self._publish_last()
        if self.merger.log.is_committed(*batch_ids):
            return
        refused, valid = self.split(batch)
        name = hashlib.sha256("\n".join(sorted(batch_ids)).encode()).hexdigest()[:32]
        refused.write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={name}")
        self.merger.merge(valid, *batch_ids)
        self._publish_last()

    def split(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The records to set aside, once each and with their flags, and all valid rows.

        Copies have the same flags, so only refused rows are shuffled to find them; those of
        valid records fall away in the merge, which groups its rows anyway.
        """
        flagged = validity_flags(batch, self.country_year, self.diseases)
        return (distinct_records(flagged.where(any_flag(REFUSED)).select(*batch.columns, *FLAGS)),
                flagged.where(~any_flag(REFUSED)).select(*batch.columns))

    def _publish_last(self) -> None:
        """Bring sums and summary up to the last merge, unless that is done."""
        latest = self.merger.log.latest()
        if latest is None or self.published.is_committed(latest[1]):
            return
        touched = self.spark.read.parquet(latest[1]).where(F.col("year").between(*YEARS))
        stored = summary_sums(touched, [PARTITION])
        (stored.hint("rebalance", PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(f"{self.root}/sums"))
        sums = self.spark.read.schema(stored.schema).parquet(f"{self.root}/sums")
        save_summary(summary_from_sums(sums, self.diseases), f"{self.root}/{SUMMARY_TABLE}")
        self.published.record(latest[1], latest[1])

    def summary(self) -> DataFrame:
        """The published summary; empty before the first batch."""
        if self.published.latest() is None:
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(f"{self.root}/{SUMMARY_TABLE}")

    def quarantine(self) -> DataFrame:
        """Records that were set aside, with all flags."""
        return self.spark.read.parquet(f"{self.root}/quarantine").drop("batch")
