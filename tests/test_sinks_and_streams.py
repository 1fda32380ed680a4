"""Writers, schema checks, restartable merges and streams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sharestats import jobs
from sharestats.operators.clean import dedup_keep_first
from sharestats.plans import ingest, live_views, report
from sharestats.functions.columns import exact_weighted_share
from sharestats.plans.incremental import KeepFirstMerger, arrival_periods
from sharestats.sources.sinks import export_csv, read_csv_export
from sharestats.sources.tables import (
    DISEASE_SCHEMA, FACT_SCHEMA, SchemaMismatchError, load_tables, read_table,
)
from sharestats.streaming import feed
from tests.golden import write_golden


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_csv_round_trip_keeps_quotes_commas_spaces_and_nulls(spark, scratch_dir):
    # Made-up labels with the characters that break naive CSV writers.
    rows = [('Say "hi", then', " Male", 1.5, None, 0.0, 12.25, 10),
            ("", "Female ", None, None, None, None, 0),
            ("Plain", None, 100.0, 0.0, 0.0, 0.0, None)]
    df = spark.createDataFrame(rows, report.SUMMARY_SCHEMA)
    path = f"{scratch_dir}/export"
    export_csv(df, path)
    export_csv(df, path)
    back = read_csv_export(spark, path, report.SUMMARY_SCHEMA)
    assert as_set(back) == as_set(df)
    text = "".join(r.value for r in spark.read.text(path).collect())
    assert '"\\N"' in text or "\\N" in text


def test_schema_mismatch_is_refused(spark, scratch_dir):
    spark.createDataFrame([(1, "Malaria")], "disease_id int, disease_name string") \
        .write.parquet(f"{scratch_dir}/diseases.parquet")
    with pytest.raises(SchemaMismatchError):
        read_table(spark, scratch_dir, "diseases")
    spark.createDataFrame([(1, "Malaria")], DISEASE_SCHEMA).write.mode("overwrite") \
        .parquet(f"{scratch_dir}/diseases.parquet")
    assert read_table(spark, scratch_dir, "diseases").count() == 1


def test_nan_is_read_as_null(spark, scratch_dir):
    folder = write_golden(spark, scratch_dir)
    nan_row = [(16, 1, 1, "Male", float("nan"), 20.0, 10.0, 10.0, 5, float("nan"))]
    from tests.golden import T0
    spark.createDataFrame([r + (T0,) for r in nan_row], FACT_SCHEMA).write.mode("append") \
        .parquet(f"{folder}/disease_statistics.parquet")
    typed = jobs.load_health_tables(spark, folder)
    r = typed.filter("stat_id = 16").first()
    assert r.ages_0_18_pct is None and r.prevalence_pct is None
    flags = jobs.invalid_row_quarantine(spark, folder).filter("stat_id = 16").first()
    assert flags.bad_band and flags.bad_prevalence


def test_save_summary_replaces_table(spark, small_dir):
    first = jobs.save_summary(spark, small_dir).count()
    second = jobs.save_summary(spark, small_dir).count()
    assert first == second == spark.table(report.SUMMARY_TABLE).count()


def test_full_report_reruns_identically(spark, small_dir):
    a = as_set(jobs.full_burden_report(spark, small_dir))
    b = as_set(jobs.full_burden_report(spark, small_dir))
    assert a == b == as_set(jobs.burden_summary(spark, small_dir))
    for view in (live_views.FINE_VIEW, live_views.COARSE_VIEW, live_views.NORMALIZED_VIEW):
        assert spark.table(view).count() > 0


def test_register_views_counts(spark, small_dir):
    counts = {r.view_name: r.rows for r in jobs.register_views(spark, small_dir).collect()}
    assert counts[live_views.NORMALIZED_VIEW] == jobs.normalize_shares(spark, small_dir).count()
    assert counts[live_views.FINE_VIEW] == spark.table(live_views.FINE_VIEW).count()


def test_ingest_laws(spark, odd_dir, scratch_dir):
    written = ingest.ingest_disease_statistics(spark, odd_dir, f"{scratch_dir}/t", f"{scratch_dir}/q")
    quarantined = spark.read.parquet(f"{scratch_dir}/q")
    all_ids = load_tables(spark, odd_dir).facts.select("stat_id").distinct()
    w, q = written.select("stat_id"), quarantined.select("stat_id")
    assert w.intersect(q).count() == 0
    assert w.union(q).distinct().count() == all_ids.count()
    assert written.count() == w.distinct().count()


def test_incremental_merge_any_order_and_resume(spark, small_dir, scratch_dir):
    t = load_tables(spark, small_dir)
    expected = as_set(dedup_keep_first(t.facts, t.country_year))
    batches = arrival_periods(t.facts, years_per_batch=4)
    forward = KeepFirstMerger(spark, f"{scratch_dir}/fwd", t.country_year)
    half = len(batches) // 2
    for batch_id, batch in batches[:half]:
        forward.merge(batch, batch_id)
    resumed = KeepFirstMerger(spark, f"{scratch_dir}/fwd", t.country_year)
    assert as_set(resumed.merge_all(batches)) == expected
    assert resumed.merge(batches[0][1], batches[0][0]) is False
    backward = KeepFirstMerger(spark, f"{scratch_dir}/bwd", t.country_year)
    assert as_set(backward.merge_all(list(reversed(batches)))) == expected


def _split_feed(spark, location, folder, parts):
    facts = spark.read.parquet(f"{location}/disease_statistics.parquet")
    piece = F.pmod(F.col("stat_id") * 7 + 3, F.lit(parts))
    paths = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        facts.filter(piece == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_streams_survive_restart(spark, small_dir, scratch_dir):
    t = load_tables(spark, small_dir)
    staged = _split_feed(spark, small_dir, f"{scratch_dir}/staged", 3)
    landing = f"{scratch_dir}/landing"
    files = []
    for p in staged:
        files += [r.path for r in spark.read.format("binaryFile").load(p).select("path").collect()
                  if r.path.endswith(".parquet")]
    import shutil
    import os
    os.makedirs(landing.replace("file:", ""), exist_ok=True)

    def deliver(i):
        src = files[i].replace("file:", "")
        shutil.copy(src, f"{landing}/f{i}.parquet")

    deliver(0)
    deliver(1)
    root = f"{scratch_dir}/streams"
    feed.stream_dedup_keep_first(spark, landing, t.country_year, f"{root}/dedup", f"{root}/c1",
                                 max_files_per_trigger=1)
    feed.stream_ingest(spark, landing, f"{root}/typed", f"{root}/c2", max_files_per_trigger=1)
    deliver(2)
    shutil.copy(files[0].replace("file:", ""), f"{landing}/again.parquet")
    dedup = feed.stream_dedup_keep_first(spark, landing, t.country_year, f"{root}/dedup",
                                         f"{root}/c1", max_files_per_trigger=1)
    typed = feed.stream_ingest(spark, landing, f"{root}/typed", f"{root}/c2",
                               max_files_per_trigger=1)
    assert as_set(dedup) == as_set(dedup_keep_first(t.facts, t.country_year))
    assert as_set(typed) == as_set(jobs.load_health_tables(spark, small_dir))
    audit = feed.stream_share_sum_audit(spark, landing, f"{root}/audit", f"{root}/c3")
    assert as_set(audit) == as_set(jobs.share_sum_audit(spark, small_dir))
    summary = feed.stream_burden_summary(spark, landing, t.country_year, t.diseases,
                                         f"{root}/summary", f"{root}/c4", max_files_per_trigger=2)
    assert as_set(summary) == as_set(jobs.burden_summary(spark, small_dir))


def test_report_suite_matches_single_reports(spark, small_dir):
    counts = {r.report: r.rows for r in jobs.report_suite(spark, small_dir).collect()}
    assert counts["burden_summary"] == jobs.burden_summary(spark, small_dir).count()
    assert counts["top_burden"] == jobs.top_burden(spark, small_dir).count()
    root = f"{jobs.output_root(spark, small_dir)}/reports"
    saved = spark.read.parquet(f"{root}/weighted_shares")
    assert as_set(saved) == as_set(jobs.weighted_shares(spark, small_dir))
    trend = spark.read.parquet(f"{root}/share_trend")
    assert as_set(trend) == as_set(jobs.share_trend(spark, small_dir))


def test_merge_takes_late_records_and_keeps_locations_apart(spark, small_dir, scratch_dir):
    feeds = []
    for name, half in (("a", 0), ("b", 1)):
        folder = f"{scratch_dir}/{name}"
        for table in ("country_year_stats", "diseases"):
            spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
        facts = spark.read.parquet(f"{small_dir}/disease_statistics.parquet").filter(F.col("stat_id") % 3 == half)
        facts.write.parquet(f"{folder}/disease_statistics.parquet")
        feeds.append(folder)
    for folder in feeds:
        assert as_set(jobs.incremental_dedup_merge(spark, folder)) == as_set(jobs.dedup_keep_first(spark, folder))
    # Records of periods that were merged before arrive in a new file.
    late = spark.read.parquet(f"{small_dir}/disease_statistics.parquet").filter("stat_id % 3 = 2")
    late.write.mode("append").parquet(f"{feeds[0]}/disease_statistics.parquet")
    assert as_set(jobs.incremental_dedup_merge(spark, feeds[0])) == as_set(jobs.dedup_keep_first(spark, feeds[0]))


def test_quarantine_splits_the_feed(spark, small_dir):
    flags = jobs.invalid_row_quarantine(spark, small_dir)
    root = f"{jobs.output_root(spark, small_dir)}/validity"
    bad, good = spark.read.parquet(f"{root}/quarantine"), spark.read.parquet(f"{root}/accepted")
    raw = spark.read.parquet(f"{small_dir}/disease_statistics.parquet").distinct()
    assert good.columns == raw.columns and bad.columns == [*raw.columns, *flags.columns[1:]]
    assert bad.count() == flags.count() and bad.count() + good.count() == raw.count()
    assert good.exceptAll(raw).count() == 0


def test_exact_share_rounds_once(spark):
    rows = [(1, 1449996, 10_000_000), (2, 145, 1000), (3, -145, 1000), (4, 144, 1000), (5, 1, 0)]
    frame = spark.createDataFrame(
        [(g, w, p) for g, n, d in rows for w, p in ((n if n > 0 else -n, 1.0 if n > 0 else -1.0), (d - abs(n), 0.0))],
        "g int, w long, p double")
    got = {r.g: r.v for r in frame.groupBy("g").agg(exact_weighted_share("w", "p").alias("v")).collect()}
    assert got == {1: 0.14, 2: 0.15, 3: -0.15, 4: 0.14, 5: None}
