"""A Merkle manifest of a dataset, with a witness for every row.

Each row is a leaf.  The leaves of a source, in order of their ids, are hashed in
runs of ``FANOUT`` until one digest is left; the digests of all sources, in
order, are hashed the same way into the root.  A row's witness are the digests
beside it on its way up.  With row, witness and root anyone can check that the
row belongs to the dataset unchanged, without any other row.

Leaves are appended as a stream.  A subtree is open until its run is complete;
then it gets its siblings as a further step of its witness, and all leaves
below share that step.  Tasks append blocks of ``FANOUT ** LEVELS`` leaves that
start at whole subtrees.  The blocks' digests are appended in turn, as leaves of
the next round, and their witnesses continue those of the rows.  So no task
holds more than a block, and no round more than a small part of the one before.

Rows of equal id stand in the order of their digests.  A null id comes first, a null
source is the first source, and null fields have a digest of their own.  An empty
table gives an empty result.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharestats.llm.tables import freeze

FANOUT = 3
LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<left:binary,right:binary>>"


def leaf_digest(*fields: Column | str) -> Column:
    """Hex SHA-256 of the fields, each as its byte count, a colon and its value, or ``-`` if null."""
    def written(field: Column | str) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string").cast("binary")
        size = F.concat(F.octet_length(value).cast("string"), F.lit(":")).cast("binary")
        return F.coalesce(F.concat(size, value), F.lit("-").cast("binary"))
    return F.sha2(F.concat(*map(written, fields)), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(witness, leaf, lambda below, step: F.sha2(
        F.concat(_hex(step["left"]), below, _hex(step["right"])).cast("binary"), 256))


def witness_digest(witness: Column) -> Column:
    """Hex SHA-256 of all digests of a witness, from the leaf up and left to right."""
    steps = F.transform(witness, lambda s: F.concat(_hex(s["left"]), _hex(s["right"])))
    return F.sha2(F.array_join(steps, "").cast("binary"), 256)


def append_leaves(leaves: list[bytes], levels: int) -> tuple[bytes, list[tuple[bytes, bytes]], np.ndarray]:
    """The digest over ``leaves``, ``levels`` up; all witness steps; and each leaf's steps by number."""
    open_runs: list[list[tuple[bytes, int, int]]] = [[] for _ in range(levels + 1)]
    steps: list[tuple[bytes, bytes]] = []
    taken = np.empty((len(leaves), levels), np.int64)

    def complete(level: int) -> None:
        run = open_runs[level]
        digests = [digest for digest, _, _ in run]
        for i, (_, first, last) in enumerate(run):
            taken[first:last, level] = len(steps)
            steps.append((b"".join(digests[:i]), b"".join(digests[i + 1:])))
        parent = sha256(b"".join(digests).hex().encode()).digest()
        open_runs[level + 1].append((parent, run[0][1], run[-1][2]))
        run.clear()

    for n, leaf in enumerate(leaves):
        open_runs[0].append((leaf, n, n + 1))
        for level in range(levels):
            if len(open_runs[level]) < FANOUT:
                break
            complete(level)
    for level in range(levels):
        if open_runs[level]:
            complete(level)
    return open_runs[levels][0][0], steps, taken


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``place``, counting from 0 within each ``tree``, and the tree's ``total``.

    Rows are dealt by ranges, numbered within these, and moved on by what lies before.
    """
    dealt = freeze(nodes.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()))
    counts = dealt.groupBy("tree", "range").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("tree", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
                            F.sum("n").over(tree).alias("total"))
    own = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    return (dealt.withColumn("place", own - 1).join(offsets, ["tree", "range"])
            .withColumn("place", F.col("place") + F.col("offset")).drop("range", "offset"))


def _levels(total: int) -> int:
    levels = 0
    while total > 1 and levels < LEVELS:
        total, levels = -(-total // FANOUT), levels + 1
    return levels


def _grown(nodes: DataFrame, kept: str = "") -> DataFrame:
    """Rows (tree, place, total, digest) with their ``witness`` and their tree's digest ``top``.

    ``kept`` declares further columns of ``nodes`` to carry along.
    """
    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        top, steps, taken = append_leaves(block.column("digest").to_pylist(), _levels(block.column("total")[0].as_py()))
        kinds = pa.struct([("left", pa.binary()), ("right", pa.binary())])
        bounds = np.arange(len(taken) + 1, dtype=np.int32) * taken.shape[1]
        witness = pa.ListArray.from_arrays(pa.array(bounds), pa.array(
            [{"left": a, "right": b} for a, b in steps], kinds).take(pa.array(taken.ravel())))
        return block.append_column("witness", witness).append_column("top", pa.array([top] * len(taken), pa.binary()))

    size = FANOUT ** LEVELS
    grown = freeze(nodes.withColumn("block", F.floor(F.col("place") / size)).select(
        "tree", "place", "total", "digest", "block", *[c.split()[0] for c in kept.split(", ") if c])
        .groupBy("tree", "block").applyInArrow(grow, "tree string, place long, total long, digest binary, block long, "
                                               f"{kept + ', ' if kept else ''}witness {_STEPS}, top binary"))
    if grown.where(F.col("total") > size).isEmpty():
        return grown.drop("block")
    blocks = (grown.where(F.col("place") % size == 0)
              .select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / size).alias("total"),
                      F.col("top").alias("digest")))
    above = _grown(blocks).select("tree", F.col("place").alias("block"), F.col("witness").alias("further"),
                                  F.col("top").alias("tree_top"))
    return (grown.join(above, ["tree", "block"])
            .withColumns({"witness": F.concat("witness", "further"), "top": F.col("tree_top")})
            .drop("block", "further", "tree_top"))


def manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id", source_col: str = "source",
             **beside: Column) -> DataFrame:
    """One row per row of ``docs``: its id, source, leaf, subroot (of its source), root and witness.

    Digests are hex, but binary within the witness.  ``beside`` are string columns to keep beside them.
    """
    # A letter before the name puts a null source before the empty one.
    tree = F.coalesce(F.concat(F.lit("s"), F.col(source_col).cast("string")), F.lit(""))
    leaves = docs.select(F.col(id_col).cast("long").alias("id"), tree.alias("tree"),
                         F.unhex(leaf_digest(*fields)).alias("digest"),
                         *[c.alias(f"beside_{name}") for name, c in beside.items()])
    kept = ["id long", *[f"beside_{name} string" for name in beside]]
    rows = freeze(_grown(_numbered(leaves, ["id", "digest"]), ", ".join(kept)))
    tops = (rows.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest")))
    sources = _grown(_numbered(tops, ["name"]), "name string").select(
        F.col("name").alias("tree"), F.col("witness").alias("further"), F.col("top").alias("root"))
    # The table of sources is small beside the rows; a source may hold many of these, so they are not dealt by it
    # unless Spark finds the table too large to broadcast.
    return rows.join(sources, "tree").select(
        F.col("id").alias(id_col), F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias(source_col),
        _hex(F.col("digest")).alias("leaf"), _hex(F.col("top")).alias("subroot"), _hex(F.col("root")).alias("root"),
        F.concat("witness", "further").alias("witness"),
        *[F.col(f"beside_{name}").alias(name) for name in beside])
