"""Hand-worked answers on the 15-record fixture."""

from __future__ import annotations

import pytest

from sharestats import jobs
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def approx_row(row, expected, digits=4):
    assert len(row) == len(expected)
    for got, want in zip(row, expected):
        if want is None:
            assert got is None
        elif isinstance(want, float):
            assert got == pytest.approx(want, abs=10 ** -digits)
        else:
            assert got == want


def test_normalized_shares(spark, golden):
    norm = {r.stat_id: r for r in jobs.normalize_shares(spark, golden).collect()}
    assert sorted(norm) == [1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12, 13, 14]
    expected = {
        1: (60, 20, 10, 10), 2: (50, 25, 12.5, 12.5), 3: (50, 20, 20, 10), 4: (50, 30, 10, 10),
        5: (50, 30, 10, 10), 6: (50, 25, 10, 15), 7: (47.619, 28.5714, 14.2857, 9.5238),
        9: (12.5, 37.5, 50, 0), 10: (12.5, 37.5, 50, 0), 12: (25, 25, 50, 0),
        13: (4.9505, 14.8515, 29.703, 50.495), 14: (5, 15, 30, 50)}
    for sid, shares in expected.items():
        r = norm[sid]
        approx_row((r.norm_0_18_pct, r.norm_19_35_pct, r.norm_36_60_pct, r.norm_61_plus_pct),
                   tuple(float(x) for x in shares))
    r11 = norm[11]
    assert (r11.norm_0_18_pct, r11.norm_19_35_pct, r11.norm_36_60_pct,
            r11.norm_61_plus_pct) == (None, None, None, None)


def test_burden_summary(spark, golden):
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.burden_summary(spark, golden).collect()}
    assert got == {
        ("Cancer", "Male"): (None, None, None, None, 0),
        ("Diabetes", "Female"): (12.5, 12.5, 25.0, 0.0, 2000),
        ("Diabetes", "Male"): (12.5, 37.5, 50.0, 0.0, 1000),
        ("Malaria", None): (48.81, 26.79, 12.14, 12.26, 1000),
        ("Malaria", "Female"): (50.0, 30.0, 10.0, 10.0, 2000),
        ("Malaria", "Male"): (52.0, 23.0, 13.5, 11.5, 5000),
    }
    focus = {(r[0], r[1]) for r in jobs.weighted_shares(spark, golden).collect()}
    assert focus == set(got) - {("Cancer", "Male")}


def test_profile_counts(spark, golden):
    assert jobs.row_count(spark, golden).first()[0] == 15
    assert jobs.distinct_count(spark, golden).first()[0] == 3
    assert [tuple(r) for r in jobs.top_frequencies(spark, golden).collect()] == [
        ("Malaria", 9), ("Diabetes", 4), ("Cancer", 2)]
    assert rows(jobs.distinct_values(spark, golden), "gender") == {("Male",), ("Female",), (None,)}
    assert [r.year for r in jobs.observed_years(spark, golden).collect()] == [2009, 2010, 2020]
    assert tuple(jobs.null_counts(spark, golden).first()) == (3, 1, 0, 4, 2)
    assert tuple(jobs.share_sum_audit(spark, golden).first()) == (15, 76.733, 0.0, 105.0, 9, 10)
    assert [r.stat_id for r in jobs.share_sum_violations(spark, golden).collect()] == [
        2, 3, 4, 5, 6, 9, 10, 11, 12]
    assert tuple(jobs.normalized_sum_check(spark, golden).first()) == (13, 100.0, 100.0, 100.0)


def test_cleaning_chain(spark, golden):
    kept = {r.stat_id for r in jobs.dedup_keep_first(spark, golden).collect()}
    assert kept == set(range(1, 16)) - {10}
    filled = {r.stat_id: r for r in jobs.impute_complete_case(spark, golden).collect()}
    assert [filled[i].ages_0_18_pct for i in (3, 4, 5)] == [pytest.approx(53.0)] * 3
    assert filled[6].ages_19_35_pct == pytest.approx(20.0)
    assert filled[1].ages_0_18_pct == 60.0
    assert all(filled[i].ages_61_plus_pct is None for i in (9, 10, 11, 12))
    rescaled = {r.stat_id: r for r in jobs.rescale_shares(spark, golden).collect()}
    r2 = rescaled[2]
    assert (r2.ages_0_18_pct, r2.ages_19_35_pct, r2.ages_36_60_pct, r2.ages_61_plus_pct,
            r2.total) == (50.0, 25.0, 12.5, 12.5, 80.0)
    for i in (3, 4, 5, 6, 9, 10, 11, 12):
        assert rescaled[i].ages_0_18_pct is None and rescaled[i].ages_61_plus_pct is None


def test_reports(spark, golden):
    means = {(r[0], r[1]): tuple(r[2:]) for r in jobs.mean_shares(spark, golden).collect()}
    assert means[("Malaria", "Male")] == (53.33, 21.67, 14.17, 10.83, 3)
    assert means[("Diabetes", "Female")] == (25.0, 25.0, 50.0, 0.0, 2)
    burden = {(r[0], r[1]): tuple(r[2:]) for r in jobs.absolute_burden(spark, golden).collect()}
    assert burden[("Malaria", "Male")] == (2600, 1150, 675, 575, 5000)
    assert burden[("Malaria", None)] == (488, 268, 121, 123, 1000)
    assert [tuple(r) for r in jobs.rank_by_band(spark, golden).collect()] == [
        ("Malaria", 51.1, 8000), ("Diabetes", 12.5, 3000)]
    assert [tuple(r) for r in jobs.cohort_shares(spark, golden).collect()] == [
        ("Cancer", None, None, 0, 0), ("Diabetes", 12.5, 12.5, 1000, 2000),
        ("Malaria", 52.0, 50.0, 5000, 2000)]
    assert [tuple(r) for r in jobs.share_trend(spark, golden).collect()] == [
        (2010, 51.76, 5000), (2020, 50.0, 3000)]


def test_gender_comparison(spark, golden):
    t = {r.disease_name: r for r in jobs.welch_t(spark, golden).collect()}
    m = t["Malaria"]
    assert (m.mean_prev_male, m.mean_prev_female, m.n_male, m.n_female) == (12.0, 7.0, 3, 2)
    assert m.sd_prev_male == pytest.approx(2.0)
    assert m.sd_prev_female == pytest.approx(1.414214, abs=1e-6)
    assert m.approx_t_stat == pytest.approx(3.273268, abs=1e-6)
    assert t["Diabetes"].approx_t_stat is None and t["Cancer"].approx_t_stat is None
    means = {(r.disease_name, r.gender): r for r in jobs.cohort_means(spark, golden).collect()}
    assert means[("Malaria", None)].mean_prev is None and means[("Malaria", None)].n == 2
    stats = {(r.disease_name, r.gender) for r in jobs.cohort_stats(spark, golden).collect()}
    assert ("Malaria", None) not in stats
