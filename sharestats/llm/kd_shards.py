"""Sharding by a K-d tree over document metadata.

The tree starts with all documents and splits its leaves at the weighted
median of their widest metadata dimension until each leaf holds the target
bytes.  Documents with like metadata end up together, and shards have nearly
equal sizes.

The unit that is placed is a text: its exact copies stay in one shard.  Texts
that weigh more than ``HEAVY`` of a shard with all their copies are placed first,
each whole, the heaviest in the emptiest shard; the tree then fills what is left of
every shard.  Only copies that no shard can hold are placed one by one.

A coordinate is a whole number: 31 bits for the value within the dimension's
range, then 31 bits of the text's hash, so that a median can fall inside one
common value.  A median is found by narrowing an interval with histograms of
``BINS`` bins, for all leaves of a level at once.  The driver holds one row
per leaf and never a document.

A null text has size 1 and counts as a text of its own document; null metadata
sorts first.  Without metadata the texts' hashes are split.  An empty table gives an
empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharestats.llm.tables import freeze

DIMENSIONS = ("lang", "source", "n_chars")
BINS = 4096
HEAVY = 0.05
_HALF = 1 << 31
SLOT_ROWS = 100_000


def _scaled(units: DataFrame, dimensions: list[str]) -> DataFrame:
    """Replace each dimension by a coordinate; texts by the four bytes after their common prefix."""
    ends = units.agg(*[f(d).alias(f"{n}_{d}") for d in dimensions for n, f in (("lo", F.min), ("hi", F.max))])
    ends = ends.first()
    for d in dimensions:
        low, high = ends[f"lo_{d}"], ends[f"hi_{d}"]
        value = F.col(d)
        if isinstance(low, str):
            same = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))

            def number(text: Column, start: int = same) -> Column:
                code = F.rpad(F.hex(F.substring(text, start + 1, 4).cast("binary")), 8, "0")
                return F.conv(F.substring(code, 1, 8), 16, 10).cast("double")
            value = number(value)
            span = units.sparkSession.range(1).select(
                number(F.lit(low)).alias("lo"), number(F.lit(high)).alias("hi")).first()
            low, high = span.lo, span.hi
        width = float(high - low) if low is not None and high > low else 1.0
        place = F.coalesce(((value.cast("double") - F.lit(float(low or 0))) / width * (_HALF - 1)).cast("long"),
                           F.lit(0).cast("long"))
        units = units.withColumn(d, place * _HALF + F.pmod(F.xxhash64("unit"), F.lit(_HALF)))
    return units


def _medians(units: DataFrame, leaves: dict[int, tuple[str, float]], dimensions: list[str]) -> dict[int, int]:
    """For each leaf (dimension, bytes wanted below the cut) the coordinate of the cut."""
    spark = units.sparkSession
    low, below = dict.fromkeys(leaves, 0), dict.fromkeys(leaves, 0)
    width = 1 << 62
    while width > 1:
        width = max(1, width // BINS)
        state = spark.createDataFrame(
            [(leaf, low[leaf], float(leaves[leaf][1] - below[leaf]), leaves[leaf][0]) for leaf in leaves],
            "leaf int, low long, wanted double, axis string")
        at = reduce(lambda e, d: F.when(F.col("axis") == d, F.col(d)).otherwise(e), dimensions, F.lit(None))
        bins = (units.join(F.broadcast(state), "leaf")  # one row per leaf
                .withColumn("bin", F.floor((at - F.col("low")) / F.lit(width)))
                .where((at >= F.col("low")) & (F.col("bin") < BINS))
                .groupBy("leaf", "wanted", "bin").agg(F.sum("size").alias("size")))
        upto = F.sum("size").over(Window.partitionBy("leaf").orderBy("bin"))
        cut = (bins.withColumn("upto", upto).where("upto >= wanted").groupBy("leaf")
               .agg(F.min(F.struct("bin", F.col("upto") - F.col("size"), "size")).alias("cut")).collect())
        if not cut:
            break
        for leaf, (bin_, before, _) in cut:
            low[leaf] += bin_ * width
            below[leaf] += before
        if max(row.cut["size"] for row in cut) <= 0.001 * min(wanted for _, wanted in leaves.values()):
            break
    return {leaf: low[leaf] + width for leaf in leaves}


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
              dimensions: tuple[str, ...] = DIMENSIONS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with size, text_crc32, shard and slot.

    Give the number of shards, or the bytes a shard may hold.  Slots count from 0
    within a shard without gaps.  Existing columns of the added names are replaced.
    """
    text = F.col(text_col)
    added = {"size", "text_crc32", "unit", "shard", "slot", "part"}
    docs = docs.select(*[c for c in docs.columns if c in {id_col, text_col, *dimensions} or c not in added])
    rows = freeze(docs.withColumns({
        "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1,
        "text_crc32": F.crc32(text.cast("binary")),
        "unit": F.when(text.isNotNull(), F.xxhash64(text)).otherwise(F.xxhash64(F.col(id_col), F.lit(1))),
    }).drop(text_col))
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, -(-total // (target_bytes or (1 << 30))))
    target = total / shards
    # At most shards / HEAVY texts can be that heavy.
    heavy = rows.groupBy("unit").agg(F.sum("size").alias("all")).where(F.col("all") > HEAVY * target).collect()
    room, whole = [target] * shards, []
    for unit, size in sorted(heavy, key=lambda r: (-r["all"], r["unit"])):
        emptiest = max(range(shards), key=lambda n: (room[n], -n))
        if size <= room[emptiest]:
            room[emptiest] -= size
            whole.append((unit, emptiest, True))
        else:
            whole.append((unit, None, False))
    rows = rows.join(F.broadcast(rows.sparkSession.createDataFrame(whole, "unit long, _own int, _whole boolean")),
                     "unit", "left")
    rows = rows.withColumn("unit", F.when(~F.col("_whole"), F.xxhash64("unit", id_col)).otherwise(F.col("unit")))
    dims = [d for d in dimensions if d in docs.columns]
    units = (rows.where("_own IS NULL").groupBy("unit")
             .agg(F.sum("size").alias("size"), *[F.min(d).alias(d) for d in dims] or [F.lit(0).alias("none")]))
    dims = dims or ["none"]
    units = freeze(_scaled(freeze(units), dims).withColumn("leaf", F.lit(0)))
    span = {0: (0, shards)}  # leaf: first shard, number of shards
    while any(n > 1 for _, n in span.values()):
        stats = {r.leaf: r for r in units.groupBy("leaf").agg(
            F.sum("size").alias("size"), *[(F.max(d) - F.min(d)).alias(d) for d in dims]).collect()}
        splits = {leaf: (max(dims, key=lambda d: stats[leaf][d]),
                         stats[leaf]["size"] * sum(room[first:first + n // 2]) / (sum(room[first:first + n]) or 1))
                  for leaf, (first, n) in span.items() if n > 1 and leaf in stats}
        if not splits:
            break
        cuts = _medians(units, splits, dims)
        table = units.sparkSession.createDataFrame(
            [(leaf, splits[leaf][0], cuts[leaf]) for leaf in splits], "leaf int, axis string, cut long")
        at = reduce(lambda e, d: F.when(F.col("axis") == d, F.col(d)).otherwise(e), dims, F.lit(None))
        units = freeze(units.join(F.broadcast(table), "leaf", "left").withColumn(
            "leaf", F.col("leaf") * 2 + F.when(F.col("axis").isNotNull(), (at >= F.col("cut")).cast("int"))
            .otherwise(0)).drop("axis", "cut"))
        span = {2 * leaf + side: (first + side * (n // 2), n - n // 2 if side else n // 2) if n > 1 else (first, n)
                for leaf, (first, n) in span.items() for side in ((0, 1) if n > 1 else (0,))}
    names = units.sparkSession.createDataFrame([(leaf, first) for leaf, (first, _) in span.items()],
                                               "leaf int, shard int")
    placed = rows.join(units.join(F.broadcast(names), "leaf").select("unit", "shard"), "unit", "left")
    placed = freeze(placed.withColumn("shard", F.coalesce("_own", "shard")).drop("unit", "_own", "_whole"))
    return number_slots(placed, id_col)


def number_slots(rows: DataFrame, id_col: str) -> DataFrame:
    """Add ``slot``, counting from 0 in each shard, by numbering small parts and adding offsets."""
    parts = max(1, rows.count() // SLOT_ROWS)
    rows = rows.withColumn("part", F.pmod(F.xxhash64(id_col, "text_crc32", "size"), F.lit(parts)))
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy(id_col, "text_crc32"))
    return (rows.withColumn("slot", own - 1).join(offsets, ["shard", "part"])
            .withColumn("slot", F.col("slot") + F.col("offset")).drop("part", "offset"))
