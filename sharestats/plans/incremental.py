"""Incremental keep-first merge of newly arrived records into the de-duplicated table.

Keep-first de-duplication is associative and idempotent, so merging a batch is
"keep first over (held records + batch)".  It only concerns records of the same
natural key, and the table is partitioned by a part of that key: the year and a
slice of units.  So a batch reads and replaces the partitions that its own
records belong to, and all others keep their files.

A merge first writes the new partitions beside the table, then puts them in
place and last records the batch.  A run that stops in between is finished from
those files by the next one, and a batch that is merged twice changes nothing.
Read the table through :meth:`KeepFirstMerger.current` between merges, not during one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharestats.operators.clean import attach_natural_key, keep_first
from sharestats.plans.snapshots import SnapshotLog
from sharestats.sources.tables import FACT_MEASURES, clean_measures

SLICES = 16
PARTITION = "part"
# New files are merged so many at a time; their names go into one filter.
FILES_AT_ONCE = 1000


def key_partition(slices: int = SLICES) -> Column:
    """The partition of a record: its year and a slice of its units, or a slice of record ids if its key is incomplete."""
    by_unit = F.format_string("%d-%d", "year", F.pmod(F.xxhash64("country_id"), F.lit(slices)))
    incomplete = F.col("year").isNull() | F.col("country_id").isNull()
    return F.when(incomplete, F.format_string("none-%d", F.pmod(F.xxhash64("stat_id"), F.lit(slices)))).otherwise(by_unit)


class KeepFirstMerger:
    """Merge batches of raw facts into a keep-first table below ``root``."""

    def __init__(self, spark: SparkSession, root: str, country_year: DataFrame, slices: int = SLICES):
        self.spark = spark
        self.table = f"{root.rstrip('/')}/table"
        # Each snapshot of the log holds the new partitions of one merge.
        self.log = SnapshotLog(spark, f"{root.rstrip('/')}/merges")
        self.placed = SnapshotLog(spark, f"{root.rstrip('/')}/placed")
        self.country_year = country_year
        self.slices = slices

    def _stored(self) -> DataFrame | None:
        self._place_last()
        latest = self.log.latest()
        return None if latest is None else self.spark.read.schema(
            self.spark.read.parquet(latest[1]).schema).parquet(self.table)

    def current(self) -> DataFrame | None:
        """The table as merged so far; None before the first merge."""
        stored = self._stored()
        return None if stored is None else stored.drop(PARTITION)

    def _place_last(self) -> None:
        """Put the last merge's partitions into the table, unless that is done."""
        latest = self.log.latest()
        if latest is None or self.placed.is_committed(latest[1]):
            return
        new = self.spark.read.parquet(latest[1])
        (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(self.table))
        self.placed.record(latest[1], latest[1])

    def merge(self, batch: DataFrame, *batch_ids: str) -> bool:
        """Merge one batch of raw facts; returns False when all its ids were already merged."""
        if self.log.is_committed(*batch_ids):
            return False
        incoming = attach_natural_key(batch, self.country_year).withColumn(PARTITION, key_partition(self.slices))
        held = self._stored()
        if held is not None:
            # At most one name for each year and slice.
            touched = [r[0] for r in incoming.select(PARTITION).distinct().collect()]
            incoming = held.where(F.col(PARTITION).isin(touched)).unionByName(incoming)
        merged = keep_first(incoming.drop(PARTITION)).withColumn(PARTITION, key_partition(self.slices))
        self.log.commit(merged.hint("rebalance", PARTITION), *batch_ids)
        self._place_last()
        return True

    def new_files(self, path: str) -> Iterator[tuple[DataFrame, list[str]]]:
        """The records of all files at ``path`` that are new or were changed since, and their batch ids."""
        raw = self.spark.read.parquet(path)
        new = changed_files(raw, self.log.commits().select("batch_id"))
        for first in range(0, len(new), FILES_AT_ONCE):
            few = new[first:first + FILES_AT_ONCE]
            yield (raw.filter(F.col("_metadata.file_path").isin([file for file, _ in few])),
                   [batch_id for _, batch_id in few])

    def merge_files(self, path: str) -> DataFrame | None:
        """Merge the records of all files at ``path`` that are new or were changed since."""
        for facts, batch_ids in self.new_files(path):
            self.merge(clean_measures(facts, FACT_MEASURES), *batch_ids)
        return self.current()

    def merge_all(self, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame | None:
        for batch_id, batch in batches:
            self.merge(batch, batch_id)
        return self.current()


def changed_files(raw: DataFrame, done: DataFrame) -> list[tuple[str, str]]:
    """Files behind ``raw`` that ``done`` (batch_id) doesn't list: (path, name with modification time)."""
    files = raw.select(F.col("_metadata.file_path").alias("path"), F.concat_ws(
        "@", "_metadata.file_path", "_metadata.file_modification_time").alias("batch_id")).distinct()
    return [(r.path, r.batch_id) for r in files.join(done, "batch_id", "left_anti").collect()]


def arrival_periods(facts: DataFrame, years_per_batch: int = 5,
                    column: str = "reported_at") -> list[tuple[str, DataFrame]]:
    """Split a feed into batches by filing period, oldest first.

    Together the batches hold every record exactly once (a NULL filing time
    forms its own last batch).  Only the distinct periods reach the driver.
    """
    period = F.floor(F.year(column) / years_per_batch) * years_per_batch
    starts = sorted(r[0] for r in facts.select(period.alias("p")).distinct().collect()
                    if r[0] is not None)
    batches = [(f"filed-{int(p)}", facts.filter(period == F.lit(p))) for p in starts]
    batches.append(("filed-unknown", facts.filter(F.col(column).isNull())))
    return batches
