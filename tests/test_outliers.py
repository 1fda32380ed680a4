"""Unit share outliers against a brute-force computation in pandas."""

from __future__ import annotations

import math

import pandas as pd

from sharestats import jobs
from sharestats.operators import shares
from sharestats.operators.shares import MAD_SCALE, OUTLIER_Z


def _lower_median(values: pd.Series) -> float:
    ordered = sorted(values)
    return ordered[math.ceil(0.5 * len(ordered)) - 1]


def test_unit_share_outliers_match_brute_force(spark, odd_dir):
    norm = jobs.normalize_shares(spark, odd_dir).select(
        "disease_name", "country_id", "pop_affected", "norm_0_18_pct").toPandas()
    norm = norm[norm.pop_affected.notna()]
    norm["num"] = norm.pop_affected * norm.norm_0_18_pct.fillna(0) / 100
    cells = norm.groupby(["disease_name", "country_id"], dropna=False).agg(
        num=("num", "sum"), w=("pop_affected", "sum"),
        any_share=("norm_0_18_pct", lambda s: s.notna().any())).reset_index()
    cells = cells[(cells.w != 0) & cells.any_share]
    cells["s"] = cells.num / cells.w * 100
    expected = {}
    for name, group in cells.groupby("disease_name"):
        median = _lower_median(group.s)
        mad = _lower_median((group.s - median).abs())
        if mad <= 0:
            continue
        for row in group.itertuples():
            z = MAD_SCALE * (row.s - median) / mad
            if abs(z) > OUTLIER_Z:
                expected[(name, row.country_id)] = round(z, 2)
    got = {(r.disease_name, r.country_id): r.modified_z
           for r in jobs.unit_share_outliers(spark, odd_dir).collect()}
    assert expected
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) <= 0.011 for k in got)


def test_late_filing_revision(spark, small_dir):
    got = {(r.disease_name, r.year): r for r in jobs.late_filing_trend_revision(spark, small_dir).collect()}
    norm = jobs.normalize_shares(spark, small_dir)
    filed = spark.read.parquet(f"{small_dir}/disease_statistics.parquet").select("stat_id", "reported_at").distinct()
    early = norm.join(filed, "stat_id").filter("reported_at < make_timestamp(year + 2, 1, 1, 0, 0, 0, 'UTC')")
    for rows, name in ((norm, "pct_0_18_all"), (early, "pct_0_18_timely")):
        trend = {(r.disease_name, r.year): r.pct_0_18_weighted for r in shares.share_trend_all(rows).collect()}
        assert {k: r[name] for k, r in got.items() if r[name] is not None} == {
            k: v for k, v in trend.items() if v is not None}
    assert all(not r.revision_pct_points for r in got.values() if r.records_all == r.records_timely)
    assert any(r.revision_pct_points for r in got.values())
