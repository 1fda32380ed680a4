"""Laws the operators must keep, checked on generated and fixture data."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sharestats import jobs
from sharestats.functions.distributions import t_two_sided_p
from sharestats.operators import clean, shares
from sharestats.operators.window import star_join
from sharestats.sources.tables import load_tables
from tests.golden import FACTS, write_golden


def test_keep_first_is_idempotent_and_keys_unique(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    once = clean.dedup_keep_first(t.facts, t.country_year)
    twice = clean.keep_first(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0
    full = once.dropna(subset=["country_id", "disease_id", "year", "gender"])
    assert full.groupBy("country_id", "disease_id", "year", "gender").count() \
        .filter("count > 1").count() == 0


def test_imputation_keeps_present_values_and_rows(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    window = star_join(t.facts, t.country_year, t.diseases)
    imputed = clean.impute_hierarchical(window)
    assert imputed.count() == window.count()
    assert imputed.filter("a0 IS NULL OR a19 IS NULL OR a36 IS NULL OR a61 IS NULL").count() == 0
    changed = imputed.filter("orig_0_18_pct IS NOT NULL AND orig_0_18_pct <> a0").count()
    assert changed == 0
    norm = clean.normalize_shares(imputed)
    bad = norm.filter("norm_0_18_pct IS NOT NULL AND "
                      "abs(norm_0_18_pct + norm_19_35_pct + norm_36_60_pct + norm_61_plus_pct - 100)"
                      " > 1e-9")
    assert bad.count() == 0


def test_imputation_sources_add_up(spark, small_dir):
    counts = jobs.imputation_source_counts(spark, small_dir)
    per_group = {(r.disease_name, r.gender): r["n"] for r in
                 jobs.star_join(spark, small_dir).groupBy("disease_name", "gender").count()
                 .withColumnRenamed("count", "n").collect()}
    for r in counts.collect():
        assert r.own + r.fine_mean + r.coarse_mean + r.zero == per_group[(r.disease_name, r.gender)]


def test_scaling_weights_leaves_shares_unchanged(spark, tmp_path):
    base = write_golden(spark, str(tmp_path / "a"))
    scaled_facts = [r[:8] + ((None if r[8] is None else r[8] * 7),) + r[9:] for r in FACTS]
    scaled = write_golden(spark, str(tmp_path / "b"), scaled_facts)
    a = {(r[0], r[1]): tuple(r[2:6]) for r in jobs.burden_summary(spark, base).collect()}
    b = {(r[0], r[1]): tuple(r[2:6]) for r in jobs.burden_summary(spark, scaled).collect()}
    assert a == b


def test_repartitioning_changes_nothing(spark, small_dir):
    t = load_tables(spark, small_dir)
    norm = clean.normalized_view(t.facts.repartition(3), t.country_year, t.diseases)
    a = {tuple(r) for r in shares.burden_summary(norm).collect()}
    b = {tuple(r) for r in jobs.burden_summary(spark, small_dir).collect()}
    assert a == b


@pytest.mark.parametrize("t_value, df, expected", [
    (0.0, 5.0, 1.0), (2.228139, 10.0, 0.05), (1.959964, 1e7, 0.05), (12.706205, 1.0, 0.05),
    (2.575829, 1e7, 0.01), (3.169273, 10.0, 0.01), (1.959964, 1e10, 0.05)])
def test_t_p_value_matches_tables(t_value, df, expected):
    assert t_two_sided_p(t_value, df) == pytest.approx(expected, rel=1e-4)


@settings(max_examples=50, deadline=None)
@given(st.floats(min_value=-50, max_value=50), st.floats(min_value=0.5, max_value=500))
def test_t_p_value_is_symmetric_and_bounded(t_value, df):
    p = t_two_sided_p(t_value, df)
    assert 0.0 <= p <= 1.0 + 1e-12
    assert p == pytest.approx(t_two_sided_p(-t_value, df), abs=1e-12)
    assert p >= t_two_sided_p(abs(t_value) + 1.0, df) - 1e-12


def test_welch_test_columns(spark, small_dir):
    rows = jobs.welch_test_p_values(spark, small_dir).collect()
    assert rows
    for r in rows:
        if r.t_stat is not None and r.df is not None:
            assert 0.0 <= r.p_value <= 1.0
            assert r.p_value == pytest.approx(t_two_sided_p(r.t_stat, r.df), rel=1e-9)


def test_approx_distinct_units_within_bounds(spark, small_dir):
    exact = {r.disease_name: r.n for r in jobs.star_join(spark, small_dir)
             .groupBy("disease_name").agg(F.count_distinct("country_id").alias("n")).collect()}
    est = {r.disease_name: r.distinct_units
           for r in jobs.approx_distinct_reporting_units(spark, small_dir).collect()}
    assert set(est) == set(exact)
    for name, n in exact.items():
        assert abs(est[name] - n) <= 0.06 * n


def test_approx_quantiles_within_rank_error(spark, small_dir):
    norm = jobs.normalize_shares(spark, small_dir).collect()
    got = {(r.disease_name, r.band): r for r in jobs.approx_band_share_quantiles(spark, small_dir)
           .collect()}
    values: dict = {}
    for r in norm:
        for b in ("0_18", "19_35", "36_60", "61_plus"):
            v = r[f"norm_{b}_pct"]
            if v is not None:
                values.setdefault((r.disease_name, b), []).append(v)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].n == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[key][col]]
            assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= 0.01 * n + 1


def test_clusters_label_every_profiled_disease(spark, small_dir):
    out = jobs.disease_age_profile_clusters(spark, small_dir).collect()
    names = [r.disease_name for r in out]
    assert len(names) == len(set(names)) > 0
    assert {r.cluster_label for r in out} <= {"child-heavy", "young-adult-heavy",
                                              "middle-age-heavy", "elderly-heavy"}


def test_country_ranks_start_at_one(spark, small_dir):
    ranked = jobs.country_rank_within_disease(spark, small_dir)
    firsts = ranked.groupBy("disease_name").agg({"child_share_rank": "min"}).collect()
    assert all(r[1] == 1 for r in firsts)
