"""Near-duplicate classes by Order MinHash and banded alignment.

A text is the sequence of its runs of ``GRAM`` words, each labelled with how
often it occurred before in the text.  One sketch hashes the labelled runs
anew, takes the ``KEPT`` smallest and joins them in text order: two texts
share a sketch with about the probability that they hold the same runs in the
same order.  ``SKETCHES`` sketches miss a pair of similarity 0.8 about once in
100,000 times.

Texts with a common sketch are candidates.  Within each group of equal
sketches a text is paired with its neighbour in the order of the following
sketches (which puts the most similar texts side by side) and with the
group's hub, the text whose sketches are the most common; so pairs grow with
the number of texts however large a group is.  A pair is confirmed by
aligning the two sequences: the longest chain of common runs in the same
order, within the band that the threshold leaves, divided by all runs of
both.  Confirmed links form the classes.

In groups of more than two, often texts on one template, that leaves pairs
out, and an exact join of their runs finds the rest.  With the runs of each text
in order from the rarest to the most common, two texts of the wanted similarity
have one in common near the front of both, and enough runs are left behind it.
All such pairs between different classes are compared: first one for each two
classes, then those whose classes are still apart.

Exact copies are one text from the start.  A text of fewer words than a run
is one run; null texts and texts without words are each alone.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharestats.llm.bytetext import grams, mix, slices, words
from sharestats.llm.components import components, merge_classes
from sharestats.llm.tables import freeze

GRAM = 5
KEPT = 3
SKETCHES = 16
SHARED = 2
SIMILARITY = 0.8
RUN_PART = 1000
SLACK = 1e-6


def labelled_runs(part) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs with their occurrence number, and where each row's runs start."""
    hashes, firsts = grams(words(part), GRAM)
    row = np.repeat(np.arange(len(firsts) - 1, dtype=np.uint64), np.diff(firsts))
    keyed = mix(hashes + row * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keyed, kind="stable")
    ordered = keyed[order]
    fresh = np.ones(len(ordered), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    start = np.maximum.accumulate(np.where(fresh, np.arange(len(ordered)), 0))
    seen = np.empty(len(ordered), np.uint64)
    seen[order] = np.arange(len(ordered)) - start
    return mix(hashes + seen * np.uint64(0xD1342543DE82EF95)), firsts


def sketches(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """An int64 array (rows with runs, SKETCHES)."""
    starts = firsts[:-1][np.diff(firsts) > 0]
    out = np.empty((len(starts), SKETCHES), np.int64)
    if not len(starts):
        return out
    low = np.uint64((1 << max(1, len(hashes).bit_length())) - 1)
    place = np.arange(len(hashes), dtype=np.uint64)
    for s in range(SKETCHES):
        seed = mix(np.array([s + 1], np.uint64))[0]
        # The place in the text rides in the low bits of each hash.
        drawn = ((hashes ^ seed) * (seed | np.uint64(1)) & ~low) | place
        least = []
        for _ in range(KEPT):
            best = np.minimum.reduceat(drawn, starts)
            at = best & low
            used = best == np.uint64(2**64 - 1)  # fewer runs than KEPT
            least.append(np.where(used, low, at))
            drawn[at[~used].astype(np.int64)] = np.uint64(2**64 - 1)
        code = np.zeros(len(starts), np.uint64)
        for at in np.sort(np.stack(least), axis=0):
            run = hashes[np.minimum(at, np.uint64(len(hashes) - 1)).astype(np.int64)]
            code = mix(code + np.where(at == low, np.uint64(0), run))
        out[:, s] = code.view(np.int64)
    return out


def _sketch(texts: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                hashes, firsts = labelled_runs(part)
                found = sketches(hashes, firsts)
                row = np.flatnonzero(np.diff(firsts) > 0)
                own = batch.column("node").slice(part.rows.start).take(pa.array(row))
                codes = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), SKETCHES)
                yield pa.RecordBatch.from_arrays([own, codes.cast(pa.list_(pa.int64()))],
                                                 names=["node", "codes"])
    return texts.mapInArrow(scan, "node long, codes array<long>")


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Common labelled runs in the same order over all runs of both; 0 if surely below ``least``."""
    total = len(a) + len(b)
    needed = least * total / (1 + least)
    if min(len(a), len(b)) < needed:
        return 0.0
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    place = order[at]
    # Common runs further apart than the unmatched ones allow can't be in the chain.
    band = total - 2 * needed
    chain = place[(b[place] == a) & (np.abs(place - np.arange(len(a))) <= band)]
    if len(chain) < needed:
        return 0.0
    if np.any(chain[1:] < chain[:-1]):
        tails: list[int] = []
        for x in chain.tolist():
            at = bisect_left(tails, x)
            tails[at:at + 1] = [x]
        return len(tails) / (total - len(tails))
    return len(chain) / (total - len(chain))


def _confirm(pairs: DataFrame, least: float) -> DataFrame:
    def runs(column) -> list[np.ndarray]:
        out = []
        for part in slices(column):
            hashes, firsts = labelled_runs(part)
            out += np.split(hashes, firsts[1:-1])
        return out

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                few = batch.slice(first, 256)
                keep = [similarity(a, b, least) >= least
                        for a, b in zip(runs(few.column("text_a")), runs(few.column("text_b")))]
                yield few.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return pairs.mapInArrow(scan, "a long, b long")


def _groups(codes: DataFrame) -> DataFrame:
    """A row for each node and sketch that another node shares, with the group's size."""
    nth = F.col("band")
    rows = codes.select("node", "codes", F.posexplode("codes").alias("band", "code")).select(
        "node", "band", "code",
        F.hash(F.element_at("codes", (nth + 1) % SKETCHES + 1)).alias("next"),
        F.hash(F.element_at("codes", (nth + 2) % SKETCHES + 1)).alias("later"))
    size = rows.groupBy("band", "code").agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(size, ["band", "code"])


def _sharing(pairs: DataFrame, codes: DataFrame, sketches: int) -> DataFrame:
    """The pairs that are ``alone`` or have at least so many common sketches."""
    of_a, of_b = (codes.select(F.col("node").alias(c), F.col("codes").alias(f"codes_{c}")) for c in "ab")
    same = F.zip_with("codes_a", "codes_b", lambda x, y: x == y)
    return (pairs.join(of_a, "a").join(of_b, "b")
            .where(F.col("alone") | (F.size(F.filter(same, lambda x: x)) >= sketches)).select("a", "b"))


def _candidates(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that share a sketch, at most two for each node and sketch."""
    weight = rows.groupBy("node").agg(F.sum(F.log2("size")).alias("weight"))
    hubs = (rows.join(weight, "node").groupBy("band", "code")
            .agg(F.max(F.struct("weight", "node"))["node"].alias("hub")))
    to_hub = rows.join(hubs, ["band", "code"]).select("node", F.col("hub").alias("other"), "size")
    # The second key spreads a large group over tasks; its members differ in the next sketch.
    near = Window.partitionBy("band", "code", F.pmod("next", F.lit(64))).orderBy("next", "later", "node")
    to_near = rows.select("node", F.lag("node").over(near).alias("other"), "size")
    pairs = (to_hub.union(to_near).where("node != other")
             .groupBy(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
             .agg((F.min("size") == 2).alias("alone")))
    # A pair of similarity 0.8 shares 8 of 16 sketches on average: most chance meetings in
    # larger groups end here, without their texts.  The exact join covers all pairs of those
    # groups, but not two texts that meet alone, so these are always compared.
    return _sharing(pairs, codes, SHARED)


def _runs(texts: DataFrame) -> DataFrame:
    """Rows (run, node, size): all labelled runs of each text, and how many it has."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                hashes, firsts = labelled_runs(part)
                count = np.diff(firsts)
                row = np.repeat(np.arange(len(count)), count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch.column("node").take(pa.array(row + part.rows.start)),
                     pa.array(count[row].astype(np.int32))], names=["run", "node", "size"])
    return texts.select("node", "text").mapInArrow(scan, "run long, node long, size int")


def _rarest(texts: DataFrame, least: float) -> DataFrame:
    """Rows (run, node, size, place): the rarest runs of each text, one of which any similar text has too.

    ``place`` is the number of runs of the text that are rarer.  Runs of a single
    text come first of all and have no row.
    """
    runs = _runs(texts)
    held = runs.groupBy("run").agg(F.count("*").alias("held")).where("held > 1")
    text = Window.partitionBy("node")
    place = F.col("size") - F.count("*").over(text) + F.row_number().over(text.orderBy("held", "run")) - 1
    return (runs.join(held, "run").select("run", "node", "size", place.cast("int").alias("place"))
            .where(F.col("place") <= F.col("size") * (1 - least) + SLACK))


def _across_classes(rarest: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) of different classes that can be similar by their rarest common run.

    Also their classes, and ``shared``, the number of such runs.  The members of a run's
    largest class only meet those of others, so a large class costs no pairs of its own.
    """
    keyed = rarest.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = (keyed.groupBy("run", "root").agg(F.count("*").alias("n")).groupBy("run")
               .agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.sum("n").alias("held"),
                    F.count("*").alias("classes")).where("classes > 1"))
    rows = freeze(keyed.join(classes, "run").select(
        "run", "node", "size", "place", "root", (F.col("root") == F.col("largest")).alias("in_largest"),
        F.ceil(F.col("held") / RUN_PART).cast("int").alias("parts")))

    def side(name: str, rows: DataFrame) -> DataFrame:
        return rows.select("run", "in_largest", "part", F.col("node").alias(name),
                           *[F.col(c).alias(f"{c}_{name}") for c in ("size", "place", "root")])
    # The shorter text of a pair has the run even nearer to its front.  It goes to all parts of a common run.
    shorter = (rows.where(F.col("place") <= F.col("size") * ((1 - least) / (1 + least)) + SLACK)
               .withColumn("in_largest", F.explode(F.when(F.col("in_largest"), F.array(F.lit(False)))
                                                   .otherwise(F.array(F.lit(False), F.lit(True)))))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    longer = rows.withColumn("part", F.pmod(F.hash("node"), "parts"))
    behind = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    met = (side("a", shorter).join(side("b", longer), ["run", "in_largest", "part"])
           .where("root_a != root_b and (size_a < size_b or size_a = size_b and a < b)")
           .where(behind >= (F.col("size_a") + F.col("size_b")) * (least / (1 + least)) - SLACK))
    return (met.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.count("*").alias("shared"), F.min(F.least("root_a", "root_b")).alias("root_a"),
                 F.min(F.greatest("root_a", "root_b")).alias("root_b")))


def _still_apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose classes (root_a, root_b) are not one by ``roots``."""
    now_a, now_b = (roots.select(F.col("node").alias(f"root_{c}"), F.col("root").alias(f"now_{c}")) for c in "ab")
    return (pairs.join(now_a, "root_a", "left").join(now_b, "root_b", "left")
            .where(F.coalesce("now_a", "root_a") != F.coalesce("now_b", "root_b")).select(pairs.columns))


def text_node(text: Column) -> Column:
    """The hash that stands for a text with words."""
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(text))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           least: float = SIMILARITY) -> DataFrame:
    """One row per document: its id, the smallest id of its class, its text's node and the class's root.

    ``node`` identifies the text and ``root`` the class (null for texts without words);
    ``class_id`` is the smallest id among all documents of the class, null if none has an id.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       text_node(F.col(text_col)).alias("node"))
    codes = freeze(_sketch(docs.where("node is not null").select("node", "text"))
                   .groupBy("node").agg(F.first("codes").alias("codes")))
    groups = freeze(_groups(codes))
    pairs = freeze(_candidates(groups, codes))
    crowded = groups.where("size > 2").select("node").distinct()
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(crowded).distinct()
    texts = (docs.join(nodes, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")))
    texts = freeze(texts)

    def confirmed(pairs: DataFrame) -> DataFrame:
        return freeze(_confirm(
            pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"), least))

    def merging(pairs: DataFrame) -> DataFrame:
        """Links between the classes of those pairs that are confirmed."""
        return (confirmed(pairs.select("a", "b")).join(pairs, ["a", "b"])
                .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    roots = components(confirmed(pairs))
    rest = freeze(_across_classes(_rarest(texts.join(crowded, "node", "left_semi"), least), roots, least)
                  .join(pairs, ["a", "b"], "left_anti"))
    if rest.head(1):
        first = freeze(rest.groupBy("root_a", "root_b").agg(F.max(F.struct("shared", "a", "b")).alias("m"))
                       .select("m.a", "m.b", "root_a", "root_b"))
        merges = freeze(merging(first))
        apart = freeze(_still_apart(rest.join(first, ["a", "b"], "left_anti"), components(merges)))
        roots = merge_classes(roots, merges.union(merging(apart)))
    members = freeze(docs.select("id", "node").join(roots, "node", "left")
                     .select("id", "node", F.coalesce("root", "node").alias("root")))
    classes = members.where("root is not null").groupBy("root").agg(F.min("id").alias("class_id"))
    return (members.join(classes, "root", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
                    "node", "root"))


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       least: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the document of the smallest id of each near-duplicate class.

    Documents without words all stay.
    """
    chosen = (near_duplicate_classes(docs, id_col, text_col, least).where("root is not null")
              .groupBy("root").agg(F.min(F.struct(F.col(id_col).isNull(), id_col, "node")).alias("first"))
              .select(F.col("first.node").alias("_node"), F.col(f"first.{id_col}").alias("_id")))
    node = text_node(F.col(text_col))
    copy = F.row_number().over(Window.partitionBy("_node").orderBy(id_col))
    kept = (docs.withColumn("_node", node).join(chosen, "_node").where(F.col(id_col).eqNullSafe(F.col("_id")))
            .withColumn("_copy", copy).where("_copy = 1"))
    return kept.select(docs.columns).union(docs.where(node.isNull()))
