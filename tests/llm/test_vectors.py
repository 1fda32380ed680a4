"""Nearest neighbours and hard negatives against exhaustive search on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sharestats.llm import vectors
from sharestats.llm.negatives import hard_negatives, spanning_tree, window_scores
from sharestats.llm.nearest import nearest, rotation, survivors

SCHEMA = "vec_id long, embedding array<float>, label int, cell string, id int"


def frame(spark, rows):
    """Rows of (vec_id, vector, label) with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, "x", 0)
                                  for i, v, label in rows], SCHEMA)


def clustered(count, size=8, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    rows = centres[rng.integers(12, size=count)] + 0.3 * rng.normal(size=(count, size))
    return rows.astype(np.float32)


ODD = [(9000, None, 1), (9050, [], 1), (9100, [0.0] * 8, 1), (9150, [float("nan")] + [1.0] * 7, 1),
       (9200, [None] + [1.0] * 7, 1), (9250, [1.0, 2.0], 1), (None, [1.0] * 8, 1), (9300, [float("inf")] * 8, 1)]


def test_nearest_in_many_cells(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 150)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 100)
    points = clustered(3000)
    points[100:400] = points[50]  # many equal vectors: ties go to the smaller id
    got = nearest(frame(spark, [(i, v, 0) for i, v in enumerate(points)] + ODD), F.col("vec_id") % 50 == 0).toPandas()
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    found = 0
    for query, rows in got.groupby("query_id"):
        rows = rows.sort_values("rank")
        assert list(rows["rank"]) == [1, 2, 3, 4, 5] and query not in set(rows.vec_id)
        near = unit @ unit[query]
        assert np.allclose(near[rows.vec_id], rows.score, atol=1e-12)
        near[query] = -2
        found += len(set(rows.vec_id) & set(np.lexsort((np.arange(3000), -near.round(12)))[:5]))
    assert got.query_id.nunique() == 60 and found >= 0.9 * 300
    assert list(got[got.query_id == 50].sort_values("rank").vec_id) == [100, 101, 102, 103, 104]


def test_nearest_of_few_rows(spark):
    rows = [(0, [1, 0], 0), (1, [1, 1], 0), (1, [1, 1], 0), (50, [3e38, 0], 0), (2, [0, 0], 0)]
    got = nearest(frame(spark, rows), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, round(r.score, 9)) for r in got] == [
        (0, 50, 1.0), (0, 1, 0.707106781), (0, 1, 0.707106781), (50, 0, 1.0), (50, 1, 0.707106781), (50, 1, 0.707106781)]
    assert nearest(frame(spark, []), F.lit(True)).count() == 0


def test_scan_keeps_what_lies_within_the_bound():
    points = clustered(500, 64)
    unit = (points / np.linalg.norm(points, axis=1)[:, None] @ rotation(64)).astype(np.float32)
    groups = [unit[:, i:i + 16] for i in range(0, 64, 16)]
    exact = ((unit[:20, None] - unit) ** 2).sum(axis=2)
    bounds = np.sort(exact, axis=1)[:, 5]
    query, row = survivors(unit[:20], bounds, groups)
    within = set(zip(*np.nonzero(exact <= bounds[:, None])))
    assert len(within & set(zip(query, row))) >= 0.97 * len(within)
    assert len(row) <= 1.05 * len(within)


def test_tree_bounds_lose_nothing():
    rng = np.random.default_rng(5)
    rows = rng.integers(-50, 50, size=(300, 6))
    anchors = rows[:40] + rng.integers(-2, 2, size=(40, 6))
    order, parent, length = spanning_tree(anchors.astype(float))
    assert sorted(order) == list(range(40)) and parent[0] == -1 and length[0] == 0
    low, high = np.full(40, 2000), np.full(40, 4000)
    for factor in (1, 1 << 20):  # the second needs whole-number arithmetic
        for a, near, score in window_scores(anchors * factor, low * factor ** 2, high * factor ** 2, rows * factor):
            exact = rows @ anchors[a]
            assert list(near) == list(np.flatnonzero((exact >= 2000) & (exact <= 4000)))
            assert list(score) == list(exact[near] * factor ** 2)


def mined(rows):
    ids = np.array([r[0] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows], float)).astype(np.int64)
    labels = np.array([r[2] for r in rows])
    out = set()
    for a in np.flatnonzero(ids % 50 == 0):
        score = whole @ whole[a]
        order = [r for r in np.lexsort((ids, -score)) if r != a]
        for p in [r for r in order if labels[r] == labels[a]][:5]:
            fits = [r for r in order if labels[r] != labels[a] and 50 * score[p] <= 100 * score[r] <= 95 * score[p]]
            out |= {(ids[a], ids[p], n + 1, ids[r], score[p], score[r]) for n, r in enumerate(fits[:3])}
    return out


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 200)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 90)
    points = clustered(1000)
    points[200:300] = points[100]
    rows = [(i, v, i % 3) for i, v in enumerate(points)]
    odd = [r for r in ODD if r[0] != 9100] + [(9350, [1.0] * 8, None)]
    got = hard_negatives(frame(spark, rows + odd), F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in got.collect()} == mined(rows)
    assert hard_negatives(frame(spark, []), F.lit(True)).count() == 0
