"""The star join over tables in buckets."""

from __future__ import annotations

from sharestats import jobs
from sharestats.plans.bucketed import bucketed_star_join, save_bucketed
from sharestats.sources.tables import load_tables


def test_no_shuffle_and_the_same_rows(spark, odd_dir, scratch_dir):
    t = load_tables(spark, odd_dir)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if country-years were too many
    try:
        facts, country_years = save_bucketed(t, "odd", scratch_dir, buckets=4)
        joined = bucketed_star_join(facts, country_years, t.diseases)
        rows = {tuple(r) for r in joined.collect()}
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "hashpartitioning" not in plan
    expected = jobs.star_join(spark, odd_dir)
    assert rows == {tuple(r) for r in expected.collect()} and joined.dtypes == expected.dtypes
