"""Views that follow their tables, on the hand-worked records."""

from __future__ import annotations

from sharestats import jobs
from sharestats.plans.live_views import COARSE_VIEW, FINE_VIEW, NORMALIZED_VIEW, publish_views, read_views
from sharestats.sources.tables import FACT_SCHEMA
from tests.compare import diff_rows
from tests.golden import T0, write_golden


def read(spark, names):
    return {r.view_name: (r.rows, r.mean_0_18 and round(r.mean_0_18, 6)) for r in read_views(spark, names).collect()}


def test_added_records_appear_without_publishing_again(spark, scratch_dir):
    folder = write_golden(spark, f"{scratch_dir}/tables")
    spark.sql(f"CREATE DATABASE reports LOCATION '{scratch_dir}/reports'")
    names = publish_views(spark, folder, schema="reports")
    assert names == [f"reports.{v}" for v in (FINE_VIEW, COARSE_VIEW, NORMALIZED_VIEW)]
    before = read(spark, names)
    # Fine child means: malaria 50 (men), none (women), 50 (no gender); diabetes 10, 10; cancer 5, 5.
    assert before[FINE_VIEW] == (7, round((50 + 50 + 10 + 10 + 5 + 5) / 6, 6))
    assert before[COARSE_VIEW] == (3, round((50 + 10 + 5) / 3, 6)) and before[NORMALIZED_VIEW][0] == 13
    # The first woman with malaria whose first band is known, and a copy of her record.
    added = [(16, 1, 1, "Female", 20.0, 30.0, 10.0, 10.0, 2000, 6.0, T0)] * 2
    spark.createDataFrame(added, FACT_SCHEMA).write.mode("append").parquet(f"{folder}/disease_statistics.parquet")
    after = read(spark, names)
    assert after[FINE_VIEW] == (7, round((50 + 20 + 50 + 10 + 10 + 5 + 5) / 7, 6))
    assert after[COARSE_VIEW] == (3, round((220 / 5 + 10 + 5) / 3, 6)) and after[NORMALIZED_VIEW][0] == 14
    # The two other women now take her value instead of the disease's mean.
    filled = spark.table(names[2]).where("stat_id IN (4, 5)").select("a0").collect()
    assert [r.a0 for r in filled] == [20.0, 20.0]
    assert after == read(spark, publish_views(spark, folder))


def test_views_equal_the_reports(spark, odd_dir):
    names = publish_views(spark, odd_dir)
    for name, job in zip(names, (jobs.group_means_fine, jobs.group_means_coarse, jobs.normalize_shares)):
        view, report = spark.table(name), job(spark, odd_dir)
        assert view.columns == report.columns and [t for _, t in view.dtypes] == [t for _, t in report.dtypes]
        assert diff_rows(view.collect(), report.collect()) == []
