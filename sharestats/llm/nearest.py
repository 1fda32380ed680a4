"""Approximate nearest neighbours by an adaptive dimension scan over inverted lists.

Vectors are put into cells of similar direction, and each cell's rows are kept
in blocks.  A block holds its vectors at length 1, turned by one random
rotation and cut into groups of ``WIDTH`` columns.  After a rotation any few
columns are a fair sample of the whole distance.  So a scan adds up the squared
distance column group by column group and after each one tests whether the
candidate can still be among the nearest: it is given up once its estimate
exceeds the query's bound by more than chance allows.  What survives is scored
on the original vectors in double precision.

The bound is the k-th distance within the query's own block.  How many cells a
query visits is measured, not guessed: exact searches for up to ``TRIALS``
queries show in which cells their neighbours lie, and the number covers
``RECALL`` of them.  Directions without any structure need most cells.

Rows without an id, and vectors that are null, empty, zero, not finite or not of the
most common length take no part.  Repeated rows are rows of their own: each finds
the others.  An empty table or no query gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharestats.llm.tables import store
from sharestats.llm.vectors import Cells, best_rows, cell_order, into_cells, matrix, scaled, units, usable

WIDTH = 16
CHANCE = 2.1
RECALL = 0.97
TRIALS = 200
AT_ONCE = 64
_SLACK = 1e-5


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same for every run."""
    turned, r = np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))
    return turned * np.sign(np.diag(r))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, in double precision; equal rows give equal values wherever they stand."""
    a, b = scaled(a), scaled(b)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def survivors(queries: np.ndarray, bounds: np.ndarray, groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) not given up; ``bounds`` are squared distances, ``groups`` rotated columns."""
    size, seen = queries.shape[1], 0
    query = row = distance = None
    for columns in groups:
        own = queries[:, seen:seen + columns.shape[1]]
        seen += columns.shape[1]
        limit = bounds * seen / size * ((1 + CHANCE / np.sqrt(seen)) ** 2 if seen < size else 1) + _SLACK
        if query is None:
            full = (own * own).sum(axis=1)[:, None] + (columns * columns).sum(axis=1) - 2 * own @ columns.T
            query, row = np.nonzero(full <= limit[:, None])
            distance = full[query, row]
        else:
            distance = distance + ((columns[row] - own[query]) ** 2).sum(axis=1)
            keep = distance <= limit[query]
            query, row, distance = query[keep], row[keep], distance[keep]
    return query, row


def _index(cells: Cells) -> DataFrame:
    """One row per block: cell, part, ids, asks, vectors, and the rotated columns in groups."""
    def build(block: pa.Table) -> pa.Table:
        rows = matrix(block.column("vector"))
        turned = (units(rows) @ rotation(rows.shape[1])).astype(np.float32)
        groups = [turned[:, i:i + WIDTH].tobytes() for i in range(0, rows.shape[1], WIDTH)]
        one = lambda column: pa.array([block.column(column).to_numpy()])
        return pa.table({"cell": block.column("cell")[:1], "part": block.column("part")[:1], "ids": one("id"),
                         "asks": one("asks"), "vectors": pa.array([rows.tobytes()]), "groups": pa.array([groups])})
    return store(cells.rows.groupBy("cell", "part").applyInArrow(
        build, "cell int, part int, ids array<long>, asks array<boolean>, vectors binary, groups array<binary>"))


def _groups(column: pa.ListScalar, rows: int) -> list[np.ndarray]:
    return [np.frombuffer(g.as_buffer(), np.float32).reshape(rows, -1) for g in column.values]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each row of ``batches`` with its ids, vectors and column groups as arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            get = lambda name: batch.column(name)[i]
            ids = get("ids").values.to_numpy()
            vectors = np.frombuffer(get("vectors").as_buffer()).reshape(len(ids), -1)
            yield get, ids, vectors, _groups(get("groups"), len(ids))


def _probes(cells: Cells, index: DataFrame, k: int) -> int:
    """How many of its nearest cells a query visits, from exact searches for some queries."""
    if len(cells.centres) == 1:
        return 1
    asking = cells.rows.where("asks")
    part = min(1.0, 1.5 * TRIALS / max(asking.count(), 1))
    tried = asking.select("id", "vector").sample(part, seed=5).limit(TRIALS).toArrow()
    if not tried.num_rows:
        return 1
    own, queries = tried.column("id").to_numpy(), units(matrix(tried.column("vector")))
    turned = (queries @ rotation(queries.shape[1])).astype(np.float32)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for get, ids, _, groups in _blocks(batches):
            near = turned @ np.concatenate(groups, axis=1).T
            near[own[:, None] == ids] = -2
            query, row = np.indices(near.shape).reshape(2, -1)
            best = best_rows(query, near.ravel(), ids[row], k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query[best]), pa.array(near.ravel()[best].astype(float)),
                 pa.array(np.full(len(best), get("cell").as_py(), np.int32))], names=["query", "near", "cell"])
    order = Window.partitionBy("query").orderBy(F.desc("near"), "cell")
    found = (index.mapInArrow(exact, "query long, near double, cell int").withColumn("rank", F.row_number().over(order))
             .where(F.col("rank") <= k).select("query", "cell").toArrow())  # at most TRIALS * k rows
    ranks = np.argsort(cell_order(queries, cells.centres), axis=1)
    needed = np.sort(ranks[found.column("query").to_numpy(), found.column("cell").to_numpy()])
    return int(needed[int(np.ceil(RECALL * len(needed))) - 1]) + 1


def nearest(df: DataFrame, asks: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """For each row where ``asks`` holds its ``k`` nearest other rows by cosine, nearest first.

    Returns query_id, rank (from 1), the neighbour's id as ``id_col`` and score; ties go to the smaller id.
    """
    rows = usable(df, id_col, vector_col, asks=F.coalesce(asks, F.lit(False)))
    cells = into_cells(rows.where(F.exists("vector", lambda x: x != 0)))
    index = _index(cells)
    probes, centres, sizes, parts = _probes(cells, index, k), cells.centres, cells.sizes, cells.parts

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for get, ids, vectors, groups in _blocks(batches):
            at = np.flatnonzero(get("asks").values.to_numpy(zero_copy_only=False))
            if not len(at):
                continue
            turned = np.concatenate(groups, axis=1)
            bounds = np.full(len(at), np.inf)
            if len(ids) > k:
                near = turned[at] @ turned.T
                near[np.arange(len(at)), at] = -2
                bounds = 2 - 2 * np.partition(near, -k, axis=1)[:, -k].astype(float)
            home = get("cell").as_py()
            order = cell_order(units(vectors[at]), centres) if len(centres) > 1 else np.zeros((len(at), 1), int)
            # Cells enough for k others, however small they are.
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            visits = np.zeros((len(at), len(centres)), bool)
            np.put_along_axis(visits, order, (np.arange(len(centres)) < probes) | (before <= k), axis=1)
            visits[:, home] = True
            for cell in np.flatnonzero(visits.any(axis=0)):
                few = np.flatnonzero(visits[:, cell])
                for part in range(parts[cell]):
                    yield pa.RecordBatch.from_arrays(
                        [*[pa.array([int(v)], pa.int32()) for v in (cell, part, home, get("part").as_py())],
                         *[pa.array([v]) for v in (at[few], ids[at[few]], bounds[few], vectors[at[few]].tobytes())]],
                        names=["cell", "part", "home", "home_part", "at", "asking", "bounds", "queries"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for get, ids, vectors, groups in _blocks(batches):
            asking, at, bounds = (get(c).values.to_numpy() for c in ("asking", "at", "bounds"))
            queries = np.frombuffer(get("queries").as_buffer()).reshape(len(asking), -1)
            turned = (units(queries) @ rotation(queries.shape[1])).astype(np.float32)
            own = all(get(a).as_py() == get(b).as_py() for a, b in (("cell", "home"), ("part", "home_part")))
            for first in range(0, len(asking), AT_ONCE):
                few = slice(first, first + AT_ONCE)
                query, row = survivors(turned[few], bounds[few], groups)
                query += first
                if own:
                    other = at[query] != row
                    query, row = query[other], row[other]
                score = cosines(queries[query], vectors[row])
                best = best_rows(query, score, ids[row], k)
                query, row = query[best], row[best]
                same = lambda name: pa.array(np.full(len(best), get(name).as_py(), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [same("home"), same("home_part"), pa.array(at[query]), pa.array(asking[query]), pa.array(ids[row]),
                     pa.array(score[best])], names=["home", "home_part", "at", "query_id", "id", "score"])

    asked = index.mapInArrow(ask, "cell int, part int, home int, home_part int, at array<long>, asking array<long>, "
                             "bounds array<double>, queries binary")
    found = asked.join(index.drop("asks"), ["cell", "part"]).mapInArrow(
        scan, "home int, home_part int, at long, query_id long, id long, score double")
    order = Window.partitionBy("home", "home_part", "at").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
