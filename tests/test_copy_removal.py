"""Copies and repeated records are removed after one shuffle, with no table of all records before it."""

from __future__ import annotations

import datetime as dt

import pytest

from sharestats import jobs
from sharestats.sources.tables import COUNTRY_YEAR_SCHEMA, DISEASE_SCHEMA, FACT_SCHEMA


def _location(spark, folder: str) -> str:
    filed = dt.datetime(2016, 5, 1)
    rows = [(i, 1, 1, "Male", 10.0, 20.0, 30.0, 40.0, 5, 0.1, filed) for i in (2, 1, 1)]
    rows += [(i, 1, 1, None, 10.0, None, 30.0, 40.0, 5, 0.1, filed) for i in (3, 4, 4)]
    for name, data, schema in (("disease_statistics", rows, FACT_SCHEMA),
                               ("country_year_stats", [(1, 7, 2015, 2.0)], COUNTRY_YEAR_SCHEMA),
                               ("diseases", [(1, "Malaria")], DISEASE_SCHEMA)):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, kept", [
    ("dedup_keep_first", [1, 3, 4]),
    ("load_health_tables", [1, 2, 3, 4]),
    ("rescale_shares", [1, 2, 3, 4]),
    ("impute_complete_case", [1, 2, 3, 4]),
])
def test_keeps_one_row_and_gathers_none_before_the_shuffle(spark, scratch_dir, job, kept):
    found = getattr(jobs, job)(spark, _location(spark, scratch_dir))
    assert sorted(r.stat_id for r in found.collect()) == kept
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "partial_first" not in plan and "partial_min" not in plan
