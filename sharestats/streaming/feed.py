"""Streaming jobs over the reporting feed (a folder of Parquet files).

All jobs read the feed with the declared schema, keep their progress in a
checkpoint folder and survive restarts: the file sink and the state store
are exactly-once, and the ``foreachBatch`` merges commit through a
:class:`~sharestats.plans.snapshots.SnapshotLog` keyed by the micro-batch
id, so a replayed micro-batch is skipped.  Late records (filed long before
they arrive) are never dropped: no job sets a watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharestats.functions.columns import BANDS, YEARS, exact_total, raw_bands
from sharestats.operators.additive import summary_from_sums, summary_sums
from sharestats.operators.profile import audit_aggregates
from sharestats.operators.window import star_join
from sharestats.plans.incremental import KeepFirstMerger
from sharestats.plans.snapshots import SnapshotLog
from sharestats.sources.tables import FACT_MEASURES, FACT_SCHEMA, clean_measures


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream, declared schema, NaN read as NULL."""
    reader = spark.readStream.schema(FACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return clean_measures(reader.parquet(source), FACT_MEASURES)


def _run(writer, available_now: bool = True):
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each new record once to the typed table at ``target``; returns the table.

    Copies of a record are dropped with streaming de-duplication on
    ``stat_id`` (state kept in the checkpoint), and the Parquet file sink
    commits each micro-batch exactly once.
    """
    feed = read_feed(spark, source, max_files_per_trigger).dropDuplicates(["stat_id"])
    _run(feed.writeStream.format("parquet").option("path", target)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.parquet(target).select(*[f.name for f in FACT_SCHEMA.fields])


def stream_dedup_keep_first(spark: SparkSession, source: str, country_year: DataFrame,
                            target_root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the first record per natural key as the feed streams in.

    Each micro-batch is merged into the keep-first table, so a lower
    ``stat_id`` arriving after a higher one of the same key still replaces it.
    """
    merger = KeepFirstMerger(spark, target_root, country_year)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merger.merge(batch, f"micro-{batch_id}")

    _run(read_feed(spark, source, max_files_per_trigger).writeStream
         .foreachBatch(merge).option("checkpointLocation", checkpoint))
    return merger.current()


def stream_burden_summary(spark: SparkSession, source: str, country_year: DataFrame,
                          diseases: DataFrame, root: str, checkpoint: str,
                          years: Sequence[int] = YEARS,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the disease-and-gender summary current as records arrive.

    Streaming de-duplication on ``stat_id`` lets each record through once, so
    a micro-batch only adds its own sums, in a folder named by its batch id (a
    replayed micro-batch rewrites just that folder).  The summary is then made
    from all sums: records of earlier micro-batches are not read again.
    """
    folder = f"{root}/sums"
    summaries = SnapshotLog(spark, f"{root}/summary")

    def update(batch: DataFrame, batch_id: int) -> None:
        key = f"micro-{batch_id}"
        if summaries.is_committed(key):
            return
        added = summary_sums(star_join(batch, country_year, diseases, years, dedup=False))
        added.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
        sums = spark.read.schema(added.schema).parquet(folder)
        summaries.commit(summary_from_sums(sums, diseases), key)

    feed = read_feed(spark, source, max_files_per_trigger).dropDuplicates(["stat_id"])
    _run(feed.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))
    return summaries.read_latest()


def stream_share_sum_audit(spark: SparkSession, source: str, root: str, checkpoint: str,
                           bands: Sequence[str] = BANDS, target: float = 100.0,
                           tolerances: Sequence[float] = (5, 1),
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The band-total audit as a running global aggregate over distinct records.

    De-duplication and the aggregate are stateful streaming operators; the
    complete result row of each micro-batch is committed as a snapshot.
    """
    feed = read_feed(spark, source, max_files_per_trigger).dropDuplicates(["stat_id"])
    sums = feed.select(exact_total(raw_bands(bands)).alias("sum_ages"))
    audit = sums.agg(F.count(F.lit(1)).alias("total_records"),
                     *audit_aggregates("sum_ages", target, tolerances))
    results = SnapshotLog(spark, root)

    def keep(batch: DataFrame, batch_id: int) -> None:
        results.commit(batch.coalesce(1), f"micro-{batch_id}")

    _run(audit.writeStream.outputMode("complete").foreachBatch(keep)
         .option("checkpointLocation", checkpoint))
    return results.read_latest()
