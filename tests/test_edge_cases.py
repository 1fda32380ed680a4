"""Small inputs built for one rule each: empty tables, ties at a limit, zero bands."""

from __future__ import annotations

import pytest

from sharestats import jobs
from sharestats.operators.clusters import BAND_LABELS
from tests.golden import FACTS, write_golden


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("empty")), facts=[])


def test_empty_fact_table(spark, empty):
    assert jobs.row_count(spark, empty).first()[0] == 0
    assert jobs.distinct_count(spark, empty).first()[0] == 0
    assert tuple(jobs.null_counts(spark, empty).first()) == (0, 0, 0, 0, 0)
    assert tuple(jobs.share_sum_audit(spark, empty).first()) == (0, None, None, None, 0, 0)
    assert jobs.burden_summary(spark, empty).count() == 0
    assert jobs.share_sum_violations(spark, empty).count() == 0
    assert tuple(jobs.normalized_sum_check(spark, empty).first()) == (0, None, None, None)


def test_ties_at_a_limit_break_by_name_then_gender(spark, tmp_path):
    # Made-up records: three groups with equal totals.
    facts = [(1, 1, 1, "Male", 25.0, 25.0, 25.0, 25.0, 100, 1.0),
             (2, 1, 2, "Male", 25.0, 25.0, 25.0, 25.0, 100, 1.0),
             (3, 1, 1, None, 25.0, 25.0, 25.0, 25.0, 100, 1.0),
             (4, 1, 1, "Female", 25.0, 25.0, 25.0, 25.0, 100, 1.0)]
    folder = write_golden(spark, str(tmp_path), facts)
    top = [(r.disease_name, r.gender) for r in jobs.top_burden(spark, folder).collect()]
    assert top == [("Diabetes", "Male"), ("Malaria", None), ("Malaria", "Female"),
                   ("Malaria", "Male")]
    ranks = [(r.disease_name, r.pct_children_weighted) for r in
             jobs.rank_by_band(spark, folder).collect()]
    assert ranks == [("Diabetes", 25.0), ("Malaria", 25.0)]


def test_four_zero_bands_rescale_to_null(spark, tmp_path):
    facts = [(1, 1, 1, "Male", 0.0, 0.0, 0.0, 0.0, 100, 1.0),
             (2, 1, 1, "Male", -10.0, 50.0, 30.0, 10.0, 100, 1.0)]
    folder = write_golden(spark, str(tmp_path), facts)
    rows = {r.stat_id: r for r in jobs.rescale_shares(spark, folder).collect()}
    assert rows[1].total == 0.0 and rows[1].ages_0_18_pct is None
    assert rows[2].total == 80.0 and rows[2].ages_0_18_pct == pytest.approx(-12.5)


def test_total_exactly_five_off_counts_only_in_the_wider_check(spark, tmp_path):
    # 40.1 + 30.2 + 20.3 + 14.4 is 105.00000000000001 in binary floating point.
    facts = [(1, 1, 1, "Male", 40.1, 30.2, 20.3, 14.4, 100, 1.0)]
    folder = write_golden(spark, str(tmp_path), facts)
    audit = jobs.share_sum_audit(spark, folder).first()
    assert (audit.num_records_off_by_more_than_5_pct, audit.num_records_off_by_more_than_1_pct) \
        == (0, 1)
    assert audit.max_sum_ages == 105.0
    assert jobs.share_sum_violations(spark, folder).count() == 0


def test_cluster_labels_follow_member_profiles(spark, small_dir):
    out = jobs.disease_age_profile_clusters(spark, small_dir).collect()
    bands = list(BAND_LABELS)
    members: dict = {}
    for r in out:
        members.setdefault(r.cluster_id, []).append(
            [r[f"pct_{b}_weighted"] for b in bands])
    for r in out:
        rows = members[r.cluster_id]
        centre = [sum(v[i] for v in rows) / len(rows) for i in range(len(bands))]
        assert r.cluster_label == BAND_LABELS[bands[centre.index(max(centre))]]


def test_golden_fixture_is_unchanged():
    assert len(FACTS) == 15


def test_stored_share_ties_round_up(spark, tmp_path):
    # Made-up record on the 0-1 scale whose first band sits exactly on a rounding tie.
    facts = [(1, 1, 1, "Male", 0.145, 0.3, 0.4, 0.155, 3, 1.0)]
    folder = write_golden(spark, str(tmp_path), facts)
    weighted = jobs.weighted_shares_zero_fill(spark, folder).first()
    assert weighted.weighted_pct_0_18 == 0.15
    assert jobs.mean_shares_zero_fill(spark, folder).first().avg_0_18 == 0.15
    assert jobs.rank_by_band_zero_fill(spark, folder).first().pct_children == 0.15


def test_disease_subset_keeps_the_full_view_rows(spark, odd_dir):
    from sharestats.functions.columns import FOCUS_DISEASES
    from sharestats.operators.clean import normalized_view
    from sharestats.sources.tables import load_tables

    t = load_tables(spark, odd_dir)
    full = normalized_view(t.facts, t.country_year, t.diseases)
    full = full.filter(full.disease_name.isin(list(FOCUS_DISEASES)))
    subset = normalized_view(t.facts, t.country_year, t.diseases, disease_names=FOCUS_DISEASES)
    assert subset.count() > 0
    assert sorted(map(tuple, subset.collect()), key=repr) == \
        sorted(map(tuple, full.collect()), key=repr)


def test_collation_setting_merges_name_spellings(spark, tmp_path):
    # Made-up records: one disease stored under two spellings, genders in odd case.
    diseases = [(1, "malaria"), (2, "Diabetes"), (4, "MALARIA")]
    facts = [(1, 1, 1, "male", 60.0, 20.0, 10.0, 10.0, 1000, 10.0),
             (2, 1, 4, "Male", 40.0, 20.0, 30.0, 10.0, 1000, 14.0),
             (3, 1, 2, "FEMALE", 40.0, 20.0, 30.0, 10.0, 1000, 14.0)]
    folder = write_golden(spark, str(tmp_path), facts, diseases)
    exact = jobs.weighted_shares(spark, folder).collect()
    assert [(r.disease_name, r.gender) for r in exact] == [("Diabetes", "FEMALE")]
    spark.conf.set(jobs.COLLATION_SETTING, "UNICODE_CI_AI")
    try:
        folded = jobs.weighted_shares(spark, folder).collect()
        cohorts = jobs.cohort_shares(spark, folder).collect()
    finally:
        spark.conf.unset(jobs.COLLATION_SETTING)
    assert [(r.disease_name.lower(), r.gender.lower(), r.weighted_pct_0_18,
             r.total_pop_affected_in_group) for r in folded] == [
        ("diabetes", "female", 40.0, 1000), ("malaria", "male", 50.0, 2000)]
    assert [(r.disease_name.lower(), r.male_pct_0_18, r.female_pct_0_18) for r in cohorts] == [
        ("diabetes", None, 40.0), ("malaria", 50.0, None)]


def test_doctor_density_bands_follow_bounds(spark, tmp_path):
    # Made-up records in three country-years: 2.0 doctors (band 2-3), 3.0 (band 3-5), unknown.
    facts = [(1, 1, 1, "Male", 60.0, 20.0, 10.0, 10.0, 1000, 1.0),
             (2, 2, 1, "Male", 40.0, 20.0, 30.0, 10.0, 3000, 1.0),
             (3, 3, 1, "Male", 20.0, 20.0, 30.0, 30.0, 1000, 1.0),
             (4, 3, 1, "Male", 20.0, 20.0, 30.0, 30.0, None, 1.0)]
    folder = write_golden(spark, str(tmp_path), facts)
    rows = [(r.doctors_from, r.doctors_to, r.unit_years, r.records, r.pct_0_18_weighted,
             r.total_pop_affected)
            for r in jobs.band_share_by_doctor_density(spark, folder).collect()]
    assert rows == [(None, None, 1, 1, 20.0, 1000), (2.0, 3.0, 1, 1, 60.0, 1000),
                    (3.0, 5.0, 1, 1, 40.0, 3000)]


def test_imputation_effect_is_zero_for_complete_rows(spark, tmp_path):
    # Made-up records: Diabetes fully reported, Malaria with one missing band.
    facts = [(1, 1, 2, "Male", 10.0, 20.0, 30.0, 40.0, 100, 1.0),
             (2, 1, 2, "Male", 40.0, 30.0, 20.0, 10.0, 300, 1.0),
             (3, 1, 1, "Male", 50.0, 30.0, 20.0, 0.0, 100, 1.0),
             (4, 1, 1, "Male", None, 30.0, 20.0, 10.0, 100, 1.0)]
    folder = write_golden(spark, str(tmp_path), facts)
    rows = {r.disease_name: r for r in jobs.imputation_effect_on_shares(spark, folder).collect()}
    diabetes = rows["Diabetes"]
    assert diabetes.pct_0_18_imputed == diabetes.pct_0_18_zero_filled == 32.5
    assert (diabetes.shift_0_18, diabetes.shift_19_35, diabetes.shift_36_60,
            diabetes.shift_61_plus) == (0.0, 0.0, 0.0, 0.0)
    malaria = rows["Malaria"]
    # Record 4 takes the Malaria-and-Male mean 50 for its child band, then is scaled to 100.
    assert malaria.pct_0_18_zero_filled == 25.0
    assert malaria.pct_0_18_imputed == round((50.0 + 50.0 / 110 * 100) / 2, 2)
    assert malaria.shift_0_18 == round((50.0 + 50.0 / 110 * 100) / 2 - 25.0, 2)
