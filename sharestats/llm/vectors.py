"""Vectors in blocks: usable rows, cells of near vectors, and numpy views of Arrow lists."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharestats.llm.bytetext import mix
from sharestats.llm.tables import freeze, store

CELL_ROWS = 2000
BLOCK_ROWS = 4000
MAX_CELLS = 1024
SAMPLED_PER_CELL = 64


def usable(df: DataFrame, id_col: str, vector_col: str, **others: Column) -> DataFrame:
    """Rows (id, vector, ...) that have an id and a finite vector of the most common length."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                     *[c.alias(name) for name, c in others.items()])
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~bad)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    most = sizes.agg(F.max(F.struct("n", "size"))["size"]).first()[0]
    return rows.where(F.size("vector") == (most or 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column without nulls and with lists of one length, as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def scaled(rows: np.ndarray) -> np.ndarray:
    """Rows times a power of two, exactly, so that squares neither overflow nor vanish."""
    _, power = np.frexp(np.abs(rows).max(axis=1, initial=0))
    return np.ldexp(rows, -power[:, None])


def units(rows: np.ndarray) -> np.ndarray:
    """Rows at length 1; zero rows stay."""
    rows = scaled(rows)
    length = np.sqrt((rows * rows).sum(axis=1))
    return rows / np.where(length > 0, length, 1)[:, None]


def cell_order(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each point the cells, nearest first."""
    return np.argsort((centres * centres).sum(axis=1) - 2 * points @ centres.T, axis=1, kind="stable")


@dataclass
class Cells:
    """Rows with their cell and part, the cells' centres, and rows and parts of each cell."""

    rows: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    parts: np.ndarray


def _centres(vectors: DataFrame, rows: int) -> np.ndarray:
    cells = min(max(rows // CELL_ROWS, 1), MAX_CELLS)
    if cells == 1:
        return np.zeros((1, 1))

    def direct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(units(matrix(batch.column(0)))))], names=["unit"])
    sample = vectors.select("vector").sample(min(1.0, cells * SAMPLED_PER_CELL / rows), seed=7)
    points = freeze(sample.mapInArrow(direct, "unit array<double>")).select(array_to_vector("unit").alias("features"))
    fitted = KMeans(k=cells, seed=7, maxIter=8, initMode="random").fit(points)
    return np.array(fitted.clusterCenters())


def into_cells(vectors: DataFrame) -> Cells:
    """Put every row of ``usable`` into the cell of its direction, in parts of about ``BLOCK_ROWS`` rows.

    The centres are fitted on a sample of about ``SAMPLED_PER_CELL`` rows for each cell.
    Parts are drawn by row, so many equal vectors spread over many parts.
    """
    vectors = store(vectors)
    centres = _centres(vectors, vectors.count())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            cell = np.zeros(batch.num_rows, np.int32)
            for first in range(0, batch.num_rows if len(centres) > 1 else 0, 2048):
                few = units(matrix(batch.column("vector").slice(first, 2048)))
                cell[first:first + 2048] = cell_order(few, centres)[:, 0]
            number = np.arange(seen, seen + batch.num_rows, dtype=np.uint64)
            seen += batch.num_rows
            spread = mix(batch.column("id").to_numpy().view(np.uint64) + mix(number)) >> np.uint64(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(spread.view(np.int64))],
                                             names=[*batch.schema.names, "cell", "spread"])
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    placed = store(vectors.mapInArrow(place, f"{kinds}, cell int, spread long"))
    sizes = np.zeros(len(centres), np.int64)
    for cell, n in placed.groupBy("cell").count().collect():  # at most MAX_CELLS rows
        sizes[cell] = n
    parts = -(-sizes // BLOCK_ROWS)
    of_cell = F.element_at(F.array(*[F.lit(max(int(n), 1)) for n in parts]), F.col("cell") + 1)
    return Cells(placed.withColumn("part", F.pmod("spread", of_cell).cast("int")).drop("spread"),
                 centres, sizes, parts)


def best_rows(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of each group's ``most`` highest scores, ties by smaller id."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    start = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - start < most]
