"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from sharestats import jobs
from sharestats.operators.reference_sql import REFERENCE_SQL
from tests.compare import diff_rows, duckdb_on

# Queries whose run writes or streams: checked once on the odd tables.
WRITERS = {"save_summary", "export_csv", "full_burden_report", "save_normalized_facts",
           "clean_disease_statistics", "data_quality_profile", "ingest_disease_statistics",
           "incremental_dedup_merge", "stream_ingest_disease_statistics",
           "stream_dedup_keep_first", "stream_burden_summary", "stream_share_sum_audit",
           "register_views", "dashboard_cube", "cleaned_burden_report", "incremental_burden_report"}
READERS = sorted(set(REFERENCE_SQL) - WRITERS)


@pytest.mark.parametrize("name", READERS)
def test_query_matches_reference_on_odd_tables(spark, odd_dir, name):
    rows = getattr(jobs, name)(spark, odd_dir).collect()
    ref = duckdb_on(odd_dir).execute(REFERENCE_SQL[name]).fetchall()
    assert diff_rows(rows, ref) == []


@pytest.mark.parametrize("name", sorted(WRITERS))
def test_writing_query_matches_reference(spark, small_dir, name):
    rows = getattr(jobs, name)(spark, small_dir).collect()
    ref = duckdb_on(small_dir).execute(REFERENCE_SQL[name]).fetchall()
    assert diff_rows(rows, ref) == []
