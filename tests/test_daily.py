"""The daily run: batches in any order, records set aside, and runs that stop half-way."""

from __future__ import annotations

import datetime as dt

import pytest

from sharestats.plans.daily import DailyReport
from sharestats.plans.incremental import PARTITION
from sharestats.sources.tables import COUNTRY_YEAR_SCHEMA, DISEASE_SCHEMA, FACT_SCHEMA

FILED = dt.datetime(2016, 5, 1, tzinfo=dt.timezone.utc)


def fact(stat_id, child, cy=1, rest=50.0, weight=100):
    return (stat_id, cy, 1, "Male", child, rest, 0.0, 0.0, weight, None, FILED)


@pytest.fixture
def dimensions(spark):
    return (spark.createDataFrame([(1, 10, 2015, None), (2, 10, 2016, None), (3, 10, 1999, None)], COUNTRY_YEAR_SCHEMA),
            spark.createDataFrame([(1, "Flu")], DISEASE_SCHEMA))


def test_batches_in_any_order_give_one_summary(spark, scratch_dir, dimensions):
    batches = {
        # Only records that are set aside: an unknown country-year, a NaN band, a negative weight.
        "refused": [fact(0, 10.0, cy=99), fact(1, float("nan")), fact(2, 10.0, weight=-1)],
        "late": [fact(9, 50.0), fact(10, None, cy=2), fact(11, 1.0, cy=3)],
        "early": [fact(5, 150.0 / 3, rest=150.0 / 9), fact(5, 150.0 / 3, rest=150.0 / 9)]}
    results = []
    for number, order in enumerate((["refused", "late", "early"], ["early", "late", "refused"])):
        report = DailyReport(spark, f"{scratch_dir}/{number}", *dimensions)
        assert report.summary().count() == 0
        for name in order:
            report.add(spark.createDataFrame(batches[name], FACT_SCHEMA), name)
            report.add(spark.createDataFrame(batches[name], FACT_SCHEMA), name)
        results.append([tuple(r) for r in report.summary().collect()])
        assert sorted(r.stat_id for r in report.quarantine().collect()) == [0, 1, 2]
        assert sorted(r.stat_id for r in report.merger.current().collect()) == [5, 10, 11]
    # 75 % for the record with the lower id; 50 of 100 for the one filled with its mean.
    assert results[0] == results[1] == [("Flu", "Male", 62.5, 37.5, 0.0, 0.0, 200)]


def test_run_resumes_and_leaves_other_years_alone(spark, scratch_dir, dimensions):
    feed, root = f"{scratch_dir}/feed", f"{scratch_dir}/out"
    spark.createDataFrame([fact(1, 50.0), fact(2, 50.0, cy=2)], FACT_SCHEMA).coalesce(1).write.parquet(feed)
    assert DailyReport(spark, root, *dimensions).run(feed).collect()[0].total_estimated_affected == 200

    def stored(table):
        files = spark.read.parquet(f"{root}/{table}").select(PARTITION, "_metadata.file_path").distinct().collect()
        return {r[0]: r[1] for r in files}
    before = [stored("sums"), stored("kept/table")]
    # The second run stops after its merge, before anything is published.
    spark.createDataFrame([fact(0, 0.0)], FACT_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
    stopped = DailyReport(spark, root, *dimensions)
    for batch, ids in stopped.merger.new_files(feed):
        stopped.merger.merge(batch, *ids)
    summary = DailyReport(spark, root, *dimensions).run(feed).collect()
    assert [tuple(r) for r in summary] == [("Flu", "Male", 25.0, 75.0, 0.0, 0.0, 200)]
    after = [stored("sums"), stored("kept/table")]
    for old, new in zip(before, after):
        assert old.keys() == new.keys() and sorted(p[:4] for p in old if old[p] != new[p]) == ["2015"]
    DailyReport(spark, root, *dimensions).run(feed)
    assert [stored("sums"), stored("kept/table")] == after


def test_copies_are_removed_without_shuffling_all_records(spark, scratch_dir, dimensions):
    rows = [fact(1, 50.0), fact(1, 50.0), fact(2, 10.0, weight=-1), fact(2, 10.0, weight=-1)]
    report = DailyReport(spark, f"{scratch_dir}/out", *dimensions)
    refused, valid = report.split(spark.createDataFrame(rows, FACT_SCHEMA))
    assert [r.stat_id for r in refused.collect()] == [2] and [r.stat_id for r in valid.collect()] == [1, 1]
    assert "RepartitionByExpression" not in valid._jdf.queryExecution().optimizedPlan().toString()
    report.add(spark.createDataFrame(rows, FACT_SCHEMA), "batch")
    assert [r.stat_id for r in report.merger.current().collect()] == [1]
    assert report.quarantine().count() == 1 and report.summary().collect()[0].total_estimated_affected == 100
