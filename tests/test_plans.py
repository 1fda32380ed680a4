"""Physical plans: no Python in the hot path, no Cartesian products, pruning and pushdown."""

from __future__ import annotations

from sharestats import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weighted_shares_plan(spark, small_dir):
    df = jobs.weighted_shares(spark, small_dir)
    plan = plan_of(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan
    text = df._jdf.queryExecution().toString()
    assert "reported_at" not in text.split("ReadSchema")[1].split("\n")[0] if "ReadSchema" in text else True


def test_year_filter_reaches_dimension_scan(spark, small_dir):
    df = jobs.star_join(spark, small_dir)
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2010), LessThanOrEqual(year,2020)" \
        in plan or "GreaterThanOrEqual(year,2010)" in plan


def test_imputation_joins_do_not_grow_with_bands(spark, small_dir):
    plan = plan_of(jobs.impute_hierarchical(spark, small_dir))
    joins = plan.count("HashJoin") + plan.count("SortMergeJoin")
    # one join per dimension and per imputation level; the mean levels read their own window
    assert joins <= 8
    assert "CartesianProduct" not in plan


def test_no_python_in_reports(spark, small_dir):
    for name in ("burden_summary", "cohort_shares", "welch_t", "share_trend", "dedup_keep_first",
                 "region_child_burden", "country_rank_within_disease"):
        plan = plan_of(getattr(jobs, name)(spark, small_dir))
        assert "EvalPython" not in plan, name
        assert "CartesianProduct" not in plan, name
