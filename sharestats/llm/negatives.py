"""Hard negatives for contrastive training, found through spanning-tree score bounds.

Anchors of similar direction are grouped, up to ``GROUP`` at a time, and joined
into a minimum spanning tree.  A group scores a block of candidates from the
tree's root outwards.  With the scores s of the parent anchor known, or bounded,
each candidate x scores within s +- |edge| * |x| for the child.  Only candidates
whose bounds overlap the score window that the child is looking for are scored
themselves; all others are out without having been touched.

Scores are inner products of whole numbers: each component x counts as
floor(``SCALE`` * x).  So bounds and windows are exact and ties are real.

An anchor's positives are its best other rows of the same label: the window
starts at the score of the last of those in the anchor's own block.  For each
positive, negatives are the best rows of other labels within a share of the
positive's score, so near misses count and unlabelled copies don't.

Rows without an id or label, and vectors that are null, empty, not finite or not of the
most common length take no part.  Components beyond a million count as a million.
Repeated rows are rows of their own.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharestats.llm.tables import freeze, store
from sharestats.llm.vectors import Cells, into_cells, matrix, usable

SCALE = 256
GROUP = 256
_MOST = 1 << 28
_LOW, _HIGH = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree: points in the order they join it, their parents and edge lengths (root: -1, 0)."""
    order, parent = np.zeros(len(points), np.int64), np.full(len(points), -1)
    length = np.full(len(points), np.inf)
    length[0] = 0
    waiting = np.ones(len(points), bool)
    for step in range(len(points)):
        at = order[step] = np.argmin(np.where(waiting, length, np.inf)) if step else 0
        waiting[at] = False
        distance = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
        closer = waiting & (distance < length)
        parent[closer], length[closer] = at, distance[closer]
    return order, parent, length


def window_scores(anchors: np.ndarray, low: np.ndarray, high: np.ndarray,
                  rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the rows that score within [low, high], and their scores.

    Arrays hold whole numbers.  Rows that bounds rule out are not scored.
    """
    width = np.sqrt((rows.astype(float) ** 2).sum(axis=1)) * (1 + 1e-9) + 1e-9
    most = np.abs(anchors).max(initial=0) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    # The smallest type that holds all scores exactly.
    kind = np.float32 if most < 2 ** 24 else float if most < 2 ** 53 else np.int64
    anchors, rows = anchors.astype(kind), rows.astype(kind)
    order, parent, length = spanning_tree(anchors.astype(float))
    floor, ceiling = np.empty((2, len(anchors), len(rows)))
    for a in order:
        if parent[a] < 0:
            at = np.arange(len(rows))
        else:
            reach = length[a] * width
            floor[a], ceiling[a] = floor[parent[a]] - reach, ceiling[parent[a]] + reach
            at = np.flatnonzero((ceiling[a] >= low[a]) & (floor[a] <= high[a]))
        # Scoring all rows is cheaper than copying many of them.
        score = rows[at] @ anchors[a] if 8 * len(at) < len(rows) else (rows @ anchors[a])[at]
        floor[a, at] = ceiling[a, at] = score
        score = score.astype(np.int64)
        inside = (score >= low[a]) & (score <= high[a])
        yield int(a), at[inside], score[inside]


def _whole(column: pa.ChunkedArray) -> np.ndarray:
    return np.clip(np.floor(SCALE * matrix(column)), -_MOST, _MOST).astype(np.int32)


def _index(cells: Cells) -> DataFrame:
    """One row per block: cell, part, ids, labels, anchors and vectors as whole numbers."""
    def build(block: pa.Table) -> pa.Table:
        one = lambda column: pa.array([block.column(column).to_numpy()])
        return pa.table({"cell": block.column("cell")[:1], "part": block.column("part")[:1], "ids": one("id"),
                         "labels": one("label"), "anchors": one("anchor"),
                         "vectors": pa.array([_whole(block.column("vector")).tobytes()])})
    return store(cells.rows.groupBy("cell", "part").applyInArrow(
        build, "cell int, part int, ids array<long>, labels array<long>, anchors array<boolean>, vectors binary"))


def _values(row: dict[str, pa.Scalar], name: str) -> np.ndarray:
    return row[name].values.to_numpy(zero_copy_only=False)


def _vectors(row: dict[str, pa.Scalar], name: str, rows: int) -> np.ndarray:
    return np.frombuffer(row[name].as_buffer(), np.int32).reshape(rows, -1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _anchor_groups(index: DataFrame, positives: int) -> DataFrame:
    """Groups of up to about ``GROUP`` anchors of a cell, each with its place and the score its positives need."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            at, ids, labels = np.flatnonzero(_values(row, "anchors")), _values(row, "ids"), _values(row, "labels")
            vectors = _vectors(row, "vectors", len(ids))
            for first in range(0, len(at), GROUP):
                few = at[first:first + GROUP]
                least = np.full(len(few), _LOW)
                for a, near, score in window_scores(vectors[few], least, np.full(len(few), _HIGH), vectors):
                    score = score[(labels[near] == labels[few[a]]) & (near != few[a])]
                    if len(score) >= positives:
                        least[a] = np.partition(score, -positives)[-positives]
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array([row[c].as_py()], pa.int32()) for c in ("cell", "part")], pa.array([first]),
                     *[pa.array([v]) for v in (few, ids[few], labels[few], least, vectors[few].tobytes())]],
                    names=["home", "home_part", "nth", "at", "anchor_ids", "anchor_labels", "least", "points"])
    return freeze(index.mapInArrow(find, "home int, home_part int, nth long, at array<long>, anchor_ids array<long>, "
                                   "anchor_labels array<long>, least array<long>, points binary"))


def hard_negatives(df: DataFrame, is_anchor: Column, label: Column | None = None, positives: int = 5,
                   negatives: int = 3, least_percent: int = 50, most_percent: int = 95, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its positives the best rows of other labels within the score window.

    The window reaches from ``least_percent`` to ``most_percent`` of the positive's score.  Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score; ties go to
    the smaller id.
    """
    label = F.col("label") if label is None else label
    rows = usable(df, id_col, vector_col, label=label.cast("long"), anchor=F.coalesce(is_anchor, F.lit(False)))
    cells = into_cells(rows.where(F.col("label").isNotNull()))
    index = _index(cells)
    groups = _anchor_groups(index, positives)
    key = ["home", "home_part", "nth"]
    # Every group meets every block: all rows are candidates.
    blocks = F.explode(F.array(*[F.struct(F.lit(c).alias("cell"), F.lit(int(n)).alias("parts"))
                                 for c, n in enumerate(cells.parts)]))

    def against_all(asking: DataFrame) -> DataFrame:
        spread = (asking.withColumn("b", blocks).where("b.parts > 0")
                  .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("b.parts") - 1)))
                  .withColumn("cell", F.col("b.cell")).drop("b"))
        return spread.join(index.drop("anchors"), ["cell", "part"])

    def found(row: dict, names: list[str], parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        """One batch of the parts (numbers, ids, scores) found for a group in a block."""
        if parts:
            *numbers, ids, score = zip(*parts)
            sizes = [len(part) for part in ids]
            same = {c: np.full(sum(sizes), row[c].as_py(), np.int64) for c in key}
            same |= {name: np.repeat(np.array(n, np.int64), sizes) for name, n in zip(names, numbers)}
            yield pa.record_batch({**same, "id": np.concatenate(ids), "score": np.concatenate(score)})

    def score_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, labels = _values(row, "ids"), _values(row, "labels")
            own, at, least = _values(row, "anchor_labels"), _values(row, "at"), _values(row, "least")
            home = all(row[a].as_py() == row[b].as_py() for a, b in (("cell", "home"), ("part", "home_part")))
            points, parts = _vectors(row, "points", len(at)), []
            for a, near, score in window_scores(points, least, np.full(len(at), _HIGH), _vectors(row, "vectors", len(ids))):
                keep = (labels[near] == own[a]) & ((near != at[a]) if home else True)
                near, score = near[keep], score[keep]
                best = np.lexsort((ids[near], -score))[:positives]
                parts.append((a, ids[near[best]], score[best]))
            yield from found(row, ["slot"], parts)

    def score_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            ids, labels, own = _values(row, "ids"), _values(row, "labels"), _values(row, "anchor_labels")
            wanted = row["wanted"].values
            slot, nth, low, high = (wanted.field(c).to_numpy() for c in ("slot", "nth", "low", "high"))
            least, most = np.full(len(own), _HIGH), np.full(len(own), _LOW)
            np.minimum.at(least, slot, low)
            np.maximum.at(most, slot, high)
            points, parts = _vectors(row, "points", len(own)), []
            for a, near, score in window_scores(points, least, most, _vectors(row, "vectors", len(ids))):
                other = np.flatnonzero(labels[near] != own[a])
                other = other[np.lexsort((ids[near[other]], -score[other]))]
                near, score = ids[near[other]], score[other]
                for w in np.flatnonzero(slot == a):
                    first = np.searchsorted(-score, -high[w])
                    last = min(first + negatives, np.searchsorted(-score, -low[w], "right"))
                    parts.append((a, nth[w], near[first:last], score[first:last]))
            yield from found(row, ["slot", "nth_positive"], parts)

    place = "home long, home_part long, nth long, slot long"
    order = Window.partitionBy(*key, "slot").orderBy(F.desc("score"), "id")
    # In whole numbers, a score n is in the window if least * p <= 100 * n <= most * p.
    share = lambda percent: F.col("score").cast("decimal(25,0)") * percent / 100
    chosen = freeze(against_all(groups).mapInArrow(score_positives, f"{place}, id long, score long")
                    .withColumn("nth_positive", F.row_number().over(order)).where(F.col("nth_positive") <= positives)
                    .withColumns({"low": F.ceil(share(least_percent)).cast("long"),
                                  "high": F.floor(share(most_percent)).cast("long")}))
    wanted = (chosen.where("low <= high").groupBy(*key)
              .agg(F.collect_list(F.struct("slot", F.col("nth_positive").alias("nth"), "low", "high")).alias("wanted")))
    near = against_all(groups.join(wanted, key)).mapInArrow(
        score_negatives, f"{place}, nth_positive long, id long, score long")
    order = Window.partitionBy(*key, "slot", "nth_positive").orderBy(F.desc("score"), "id")
    best = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    names = groups.select(*key, F.posexplode("anchor_ids").alias("slot", "anchor_id"))
    return (best.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
            .join(chosen.withColumnsRenamed({"id": "positive_id", "score": "positive_score"}),
                  [*key, "slot", "nth_positive"])
            .join(names, [*key, "slot"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
