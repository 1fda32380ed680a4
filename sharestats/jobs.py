"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the whole fact table and its dimensions from ``location``
(one Parquet file or folder per table) and returns a DataFrame; jobs that
write (tables, exports, histories, merged targets, stream outputs) write
below the lasting output folder of that location (see
:func:`sharestats.session.output_dir`), replacing their own earlier output, and return what they wrote as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharestats.functions.columns import BANDS, FOCUS_DISEASES, TREND_DISEASE, raw_bands
from sharestats.operators import additive, audit, backtest, clean, compare, dashboard, profile, reporting, shares, sketches, uncertainty
from sharestats.operators.clusters import age_profile_clusters
from sharestats.operators.window import star_join as _star_join
from sharestats.plans import bucketed, ingest, live_views, report
from sharestats.plans.daily import DailyReport
from sharestats.plans.incremental import KeepFirstMerger
from sharestats.session import output_dir as output_root
from sharestats.sources.sinks import save_table
from sharestats.sources.tables import load_tables, table_path, typed_facts
from sharestats.streaming import feed


# Session setting naming a collation for the text columns (e.g. UNICODE_CI_AI);
# unset means names compare exactly.
COLLATION_SETTING = "sharestats.collation"


def _tables(spark, location, with_countries=False):
    collation = spark.conf.get(COLLATION_SETTING, None) or None
    return load_tables(spark, location, with_countries, collation=collation)


def _window(spark, location):
    t = _tables(spark, location)
    return _star_join(t.facts, t.country_year, t.diseases)


def _norm(spark, location, disease_names=None):
    t = _tables(spark, location)
    return clean.normalized_view(t.facts, t.country_year, t.diseases,
                                 disease_names=disease_names)


def _zero_filled(spark, location):
    return clean.zero_fill_shares(_window(spark, location))


# Loading and windowing

def load_health_tables(spark: SparkSession, location: str) -> DataFrame:
    """The typed fact table, one row per record, NaN read as NULL (all three tables checked)."""
    return typed_facts(_tables(spark, location))


def star_join(spark: SparkSession, location: str) -> DataFrame:
    """Window rows: 2010-2020 facts with country, year and disease name."""
    return _window(spark, location)


def bucketed_star_join(spark: SparkSession, location: str) -> DataFrame:
    """The star join from facts and country-years that are first stored in matching buckets."""
    t, root = _tables(spark, location), output_root(spark, location)
    name = f"health_{root.rsplit('/', 1)[-1]}"
    return bucketed.bucketed_star_join(*bucketed.save_bucketed(t, name, f"{root}/bucketed"), t.diseases)


# Profiling

def row_count(spark: SparkSession, location: str) -> DataFrame:
    return profile.row_count(_tables(spark, location).facts)


def distinct_count(spark: SparkSession, location: str) -> DataFrame:
    return profile.distinct_count(_tables(spark, location).facts)


def top_frequencies(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return profile.top_frequencies(t.facts, t.diseases)


def distinct_values(spark: SparkSession, location: str) -> DataFrame:
    return profile.distinct_values(_tables(spark, location).facts)


def observed_years(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return profile.observed_years(t.facts, t.country_year)


def null_counts(spark: SparkSession, location: str) -> DataFrame:
    return profile.null_counts(_tables(spark, location).facts)


def share_sum_audit(spark: SparkSession, location: str) -> DataFrame:
    return profile.share_sum_audit(_tables(spark, location).facts)


def share_sum_violations(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return profile.share_sum_violations(t.facts, t.country_year, t.diseases)


def normalized_sum_check(spark: SparkSession, location: str) -> DataFrame:
    return profile.normalized_sum_check(_norm(spark, location))


def data_quality_profile(spark: SparkSession, location: str) -> DataFrame:
    return report.data_quality_profile(_tables(spark, location),
                                       f"{output_root(spark, location)}/quality_profile_history")


# How units report

def submission_history(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return reporting.submission_history(t.facts, t.country_year)


def reporting_continuity(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    window = _star_join(t.facts, t.country_year, t.diseases, columns=["gender", "country_id", "year", *raw_bands()],
                        dedup=False)
    return reporting.reporting_continuity(window)


# Audits

def orphan_reference_audit(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return audit.orphan_reference_audit(t.facts, t.country_year, t.diseases)


def duplicate_key_audit(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return audit.duplicate_key_audit(t.facts, t.country_year)


def disease_name_collision_audit(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return audit.disease_name_collision_audit(t.facts, t.diseases)


def invalid_row_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Writes flagged records with their flags to one table and all others, unchanged, to another."""
    root = f"{output_root(spark, location)}/validity"
    return ingest.quarantine_invalid(spark, location, f"{root}/accepted", f"{root}/quarantine")


def late_report_audit(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return audit.late_report_audit(t.facts, t.country_year, t.diseases)


def band_completeness_by_year(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    window = _star_join(t.facts, t.country_year, t.diseases,
                        columns=["disease_id", *raw_bands(), "pop_affected"])
    return audit.band_completeness(window)


def gender_spelling_audit(spark: SparkSession, location: str) -> DataFrame:
    return audit.gender_spelling_audit(_tables(spark, location).facts)


# Cleaning and imputation

def dedup_keep_first(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return clean.dedup_keep_first(t.facts, t.country_year)


def impute_complete_case(spark: SparkSession, location: str) -> DataFrame:
    return clean.impute_complete_case(typed_facts(_tables(spark, location)))


def rescale_shares(spark: SparkSession, location: str) -> DataFrame:
    return clean.rescale_shares(typed_facts(_tables(spark, location)))


def group_means_fine(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return clean.group_means_fine(t.facts, t.country_year)


def group_means_coarse(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return clean.group_means_coarse(t.facts, t.country_year)


def top_supported_groups(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return clean.top_supported_groups(clean.group_means_fine(t.facts, t.country_year), t.diseases)


def impute_hierarchical(spark: SparkSession, location: str) -> DataFrame:
    return clean.impute_hierarchical(_window(spark, location))


def normalize_shares(spark: SparkSession, location: str) -> DataFrame:
    return _norm(spark, location)


def zero_fill_shares(spark: SparkSession, location: str) -> DataFrame:
    return _zero_filled(spark, location)


def imputation_source_counts(spark: SparkSession, location: str) -> DataFrame:
    return clean.imputation_source_counts(_window(spark, location))


def clean_disease_statistics(spark: SparkSession, location: str) -> DataFrame:
    return report.clean_disease_statistics(_tables(spark, location),
                                           f"{output_root(spark, location)}/clean_disease_statistics")


# Weighted shares and rankings

def mean_shares(spark: SparkSession, location: str) -> DataFrame:
    return shares.mean_shares(_norm(spark, location, FOCUS_DISEASES))


def weighted_shares(spark: SparkSession, location: str) -> DataFrame:
    return shares.weighted_shares(_norm(spark, location, FOCUS_DISEASES))


def absolute_burden(spark: SparkSession, location: str) -> DataFrame:
    return shares.absolute_burden(_norm(spark, location, FOCUS_DISEASES))


def rank_by_band(spark: SparkSession, location: str) -> DataFrame:
    return shares.rank_by_band(_norm(spark, location))


def cohort_shares(spark: SparkSession, location: str) -> DataFrame:
    return shares.cohort_shares(_norm(spark, location))


def cohort_shares_all_bands(spark: SparkSession, location: str) -> DataFrame:
    return shares.cohort_shares(_norm(spark, location), bands=BANDS)


def gender_gap_by_band(spark: SparkSession, location: str) -> DataFrame:
    return shares.gender_gap_by_band(_norm(spark, location))


def share_trend(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    norm = clean.normalized_view(t.facts, t.country_year, t.diseases,
                                 disease_names=[TREND_DISEASE])
    return shares.share_trend(norm, t.country_year, disease=TREND_DISEASE)


def share_trend_all(spark: SparkSession, location: str) -> DataFrame:
    return shares.share_trend_all(_norm(spark, location))


def late_filing_trend_revision(spark: SparkSession, location: str) -> DataFrame:
    return shares.late_filing_revision(_norm(spark, location), _tables(spark, location).facts)


def year_over_year_child_share_change(spark: SparkSession, location: str) -> DataFrame:
    return shares.year_over_year_change(shares.share_trend_all(_norm(spark, location)))


def child_share_trend_slope(spark: SparkSession, location: str) -> DataFrame:
    return shares.share_trend_slope(_norm(spark, location))


def child_share_change_drivers(spark: SparkSession, location: str) -> DataFrame:
    return uncertainty.share_change_drivers(_norm(spark, location))


def share_trend_by_gender(spark: SparkSession, location: str) -> DataFrame:
    return shares.share_trend_by_gender(_norm(spark, location))


def weighted_prevalence_by_region(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, with_countries=True)
    window = _star_join(t.facts, t.country_year, t.diseases,
                        columns=["disease_id", "country_id", "pop_affected", "prevalence_pct"])
    return shares.weighted_prevalence_by_region(window, t.countries)


def burden_summary(spark: SparkSession, location: str) -> DataFrame:
    return shares.burden_summary(_norm(spark, location))


def weighted_share_confidence(spark: SparkSession, location: str) -> DataFrame:
    return uncertainty.weighted_share_confidence(_norm(spark, location))


def top_burden(spark: SparkSession, location: str) -> DataFrame:
    return shares.top_burden(shares.burden_summary(_norm(spark, location)))


def country_child_burden(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, with_countries=True)
    norm = clean.normalized_view(t.facts, t.country_year, t.diseases)
    return shares.country_child_burden(norm, t.countries)


def country_rank_within_disease(spark: SparkSession, location: str) -> DataFrame:
    return shares.country_rank_within_disease(country_child_burden(spark, location))


def unit_share_outliers(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, with_countries=True)
    norm = clean.normalized_view(t.facts, t.country_year, t.diseases)
    return shares.unit_share_outliers(norm, t.countries)


def region_child_burden(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, with_countries=True)
    norm = clean.normalized_view(t.facts, t.country_year, t.diseases)
    return shares.region_burden(norm, t.countries)


def region_share_trend(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, with_countries=True)
    norm = clean.normalized_view(t.facts, t.country_year, t.diseases)
    return shares.region_share_trend(norm, t.countries)


def doctors_vs_child_share(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    norm = clean.normalized_view(t.facts, t.country_year, t.diseases)
    return shares.doctors_vs_child_share(norm, t.country_year)


def band_share_by_doctor_density(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    norm = clean.normalized_view(t.facts, t.country_year, t.diseases)
    return shares.band_share_by_doctor_density(norm, t.country_year)


def imputation_effect_on_shares(spark: SparkSession, location: str) -> DataFrame:
    return shares.imputation_effect(_norm(spark, location))


def disease_age_profile_clusters(spark: SparkSession, location: str) -> DataFrame:
    return age_profile_clusters(_norm(spark, location))


# The write-up's zero-fill reports

def mean_shares_zero_fill(spark: SparkSession, location: str) -> DataFrame:
    return shares.mean_shares_zero_fill(_zero_filled(spark, location))


def weighted_shares_zero_fill(spark: SparkSession, location: str) -> DataFrame:
    return shares.weighted_shares_zero_fill(_zero_filled(spark, location))


def rank_by_band_zero_fill(spark: SparkSession, location: str) -> DataFrame:
    return shares.rank_by_band_zero_fill(_zero_filled(spark, location))


def share_trend_zero_fill(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    zero_filled = clean.zero_fill_shares(_star_join(t.facts, t.country_year, t.diseases))
    return shares.share_trend_zero_fill(zero_filled, t.country_year)


# Gender comparison

def cohort_stats(spark: SparkSession, location: str) -> DataFrame:
    return compare.cohort_stats(_window(spark, location))


def welch_t(spark: SparkSession, location: str) -> DataFrame:
    return compare.welch_t(compare.cohort_stats(_window(spark, location)))


def welch_test_p_values(spark: SparkSession, location: str) -> DataFrame:
    return compare.welch_test(compare.cohort_stats(_window(spark, location)))


def cohort_means(spark: SparkSession, location: str) -> DataFrame:
    return compare.cohort_means(_window(spark, location))


# Sketches

def approx_distinct_reporting_units(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    window = _star_join(t.facts, t.country_year, t.diseases, columns=["disease_id"], dedup=False)
    return sketches.approx_distinct_units(window)


def approx_band_share_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return sketches.approx_band_quantiles(_norm(spark, location))


# Dashboards, findings and checks of the method

def dashboard_cube(spark: SparkSession, location: str) -> DataFrame:
    """Writes table ``dashboard_cube``: shares for every combination of the dashboard's filters."""
    countries = _tables(spark, location, with_countries=True).countries
    cube = dashboard.dashboard_cube(_norm(spark, location), countries)
    return save_table(cube, "dashboard_cube", f"{output_root(spark, location)}/dashboard_cube")


def disease_findings(spark: SparkSession, location: str) -> DataFrame:
    """Who carries each disease, and where its child share is heading."""
    imputed = clean.impute_hierarchical(_window(spark, location), extra=["prevalence_pct"])
    return dashboard.disease_findings(clean.normalize_shares(imputed))


def gap_filled_trend(spark: SparkSession, location: str) -> DataFrame:
    """Yearly shares that don't jump when units skip years."""
    return dashboard.gap_filled_trend(_norm(spark, location))


def imputation_backtest(spark: SparkSession, location: str) -> DataFrame:
    """Error of the three rules for missing bands, measured on known values."""
    return backtest.imputation_backtest(_window(spark, location), _tables(spark, location).facts)


def summary_editions(spark: SparkSession, location: str) -> DataFrame:
    """The summary as it stood at each turn of the year."""
    return additive.summary_editions(submission_history(spark, location), _tables(spark, location).diseases)


# Sinks and end-to-end runs

def register_views(spark: SparkSession, location: str) -> DataFrame:
    """Publishes the three reporting views; returns the rows that each gives."""
    return live_views.read_views(spark, _publish(spark, location)).select("view_name", "rows")


def _publish(spark, location):
    return live_views.publish_views(spark, location, collation=spark.conf.get(COLLATION_SETTING, None) or None)


def save_summary(spark: SparkSession, location: str) -> DataFrame:
    return report.save_summary(shares.burden_summary(_norm(spark, location)),
                               f"{output_root(spark, location)}/{report.SUMMARY_TABLE}")


def export_csv(spark: SparkSession, location: str) -> DataFrame:
    return report.export_summary(shares.burden_summary(_norm(spark, location)),
                                 f"{output_root(spark, location)}/{report.SUMMARY_TABLE}_csv")


def full_burden_report(spark: SparkSession, location: str) -> DataFrame:
    """Publishes the views, then saves and exports the summary."""
    _publish(spark, location)
    return report.full_burden_report(_tables(spark, location), f"{output_root(spark, location)}/report")


def cleaned_burden_report(spark: SparkSession, location: str) -> DataFrame:
    """Writes a cleaned copy of the facts and the five analyses of it."""
    return report.cleaned_burden_report(_tables(spark, location), f"{output_root(spark, location)}/cleaned_report")


def incremental_burden_report(spark: SparkSession, location: str) -> DataFrame:
    """Takes in the feed's new or changed files and brings the published summary up to date."""
    t = _tables(spark, location)
    daily = DailyReport(spark, f"{output_root(spark, location)}/daily", t.country_year, t.diseases)
    return daily.run(table_path(location, "disease_statistics"))


def report_suite(spark: SparkSession, location: str) -> DataFrame:
    """Writes the normalized facts once and every share report from them; returns row counts."""
    return report.report_suite(_tables(spark, location), f"{output_root(spark, location)}/reports")


def save_normalized_facts(spark: SparkSession, location: str) -> DataFrame:
    return report.save_normalized_facts(_norm(spark, location),
                                        f"{output_root(spark, location)}/normalized_facts")


def ingest_disease_statistics(spark: SparkSession, location: str) -> DataFrame:
    root = output_root(spark, location)
    return ingest.ingest_disease_statistics(spark, location, f"{root}/typed_facts",
                                            f"{root}/quarantine")


def incremental_dedup_merge(spark: SparkSession, location: str) -> DataFrame:
    """Merges the feed's new or changed files into the keep-first table; earlier ones are done."""
    t = _tables(spark, location)
    merger = KeepFirstMerger(spark, f"{output_root(spark, location)}/dedup_merge", t.country_year)
    return merger.merge_files(table_path(location, "disease_statistics"))


def _feed_source(location: str) -> str:
    """The fact table as a stream source: a one-name glob, so a single file works too."""
    return f"{location.rstrip('/')}/{{disease_statistics.parquet}}"


def stream_ingest_disease_statistics(spark: SparkSession, location: str) -> DataFrame:
    root = f"{output_root(spark, location)}/stream_ingest"
    return feed.stream_ingest(spark, _feed_source(location), f"{root}/table", f"{root}/checkpoint")


def stream_dedup_keep_first(spark: SparkSession, location: str) -> DataFrame:
    root = f"{output_root(spark, location)}/stream_dedup"
    t = _tables(spark, location)
    return feed.stream_dedup_keep_first(spark, _feed_source(location), t.country_year,
                                        f"{root}/table", f"{root}/checkpoint")


def stream_burden_summary(spark: SparkSession, location: str) -> DataFrame:
    root = f"{output_root(spark, location)}/stream_summary_sums"
    t = _tables(spark, location)
    return feed.stream_burden_summary(spark, _feed_source(location), t.country_year, t.diseases,
                                      f"{root}/state", f"{root}/checkpoint")


def stream_share_sum_audit(spark: SparkSession, location: str) -> DataFrame:
    root = f"{output_root(spark, location)}/stream_audit"
    return feed.stream_share_sum_audit(spark, _feed_source(location), f"{root}/results",
                                       f"{root}/checkpoint")
