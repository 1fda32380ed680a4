"""Mixing sources to target weights by capped water-filling.

The mix holds as many words as the corpus.  Every source gets a part by its
weight but at most ``max_epochs`` times its own words; what the small sources
can't use is shared out again by weight until none is above its limit.  In
closed form that is one water level: target = min(limit, level * weight).

A source whose target is 2.3 times its size takes every document twice and a
seeded choice of documents, worth 0.3 of its words, once more.  The choice is
a cut through 4,096 hash bins of the source, placed where the running sum of
words comes closest to the wanted part.

A null source is a source of its own.  Null texts have size 0.  Everything is
built from joins and aggregates; the source table has one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharestats.functions.joins import checked_lookup

MAX_EPOCHS = 3
BINS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, source: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1, 2, .., ``cycle``, 1, .. for the sources in code-point order, null last."""
    order = Window.orderBy(F.col(source).asc_nulls_last())
    return sources.select(source).distinct().withColumn(
        "weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of (.., size, weight); all sizes together are shared out."""
    limit = F.col("size") * F.lit(float(max_epochs))
    rows = sources.withColumn("limit", limit).withColumn("fills_at", F.col("limit") / F.col("weight"))
    order = Window.orderBy("fills_at")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # The level if all sources that fill earlier are full; right at the first source it doesn't fill.
    rows = rows.withColumn("level", left / open_weight)
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(
        Window.partitionBy())["level"]
    return (rows.withColumn("target", F.least("limit", F.coalesce(level, F.col("fills_at")) * F.col("weight")))
            .drop("limit", "fills_at", "level"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, source: str = "source",
                text: str = "text", id_col: str = "doc_id", max_epochs: float = MAX_EPOCHS,
                seed: int = 17) -> DataFrame:
    """``docs`` with a struct column ``mix``: size, source_size, target and copies.

    ``weights`` has (source, weight > 0) for every source; by default 1, 2, 3 in turn.
    ``copies`` says how often the mix repeats the document, 0 for not at all.
    An existing column ``mix`` is replaced.
    """
    bin_of = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text)), F.lit(BINS))
    sized = docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                        bin_of.alias("bin"))
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("size"))
    totals = bins.groupBy("source").agg(F.sum("size").alias("size"))
    if weights is None:
        weights = cyclic_weights(totals)
    weights = weights.select(F.col("source").alias("weighted"), "weight")
    plan = water_fill(totals.join(weights, F.col("source").eqNullSafe(F.col("weighted"))).drop("weighted"),
                      max_epochs)
    epochs = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)
    plan = plan.select(F.col("source").alias("mixed"), F.col("size").alias("source_size"), "target",
                       F.floor(epochs).alias("whole"), ((epochs - F.floor(epochs)) * F.col("size")).alias("part"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
    cuts = (bins.withColumn("sum", running).union(totals.select("source", F.lit(-1), "size", F.lit(0)))
            .join(plan, F.col("source").eqNullSafe(F.col("mixed")))
            .groupBy("mixed", "source_size", "target", "whole")
            .agg(F.min_by("bin", F.struct(F.abs(F.col("sum") - F.col("part")), "bin")).alias("last")))
    mix = F.struct(word_count(F.col(text)).alias("size"), F.col("mix_plan.source_size"),
                   F.col("mix_plan.target"),
                   (F.col("mix_plan.whole") + (bin_of <= F.col("mix_plan.last")).cast("long")).alias("copies"))
    # One row per source: with that few, the texts stay where they are.
    cuts = checked_lookup(cuts.select(F.struct("*").alias("mix_plan")))
    return (docs.join(cuts, docs[source].eqNullSafe(F.col("mix_plan.mixed")), "left")
            .withColumn("mix", mix).drop("mix_plan"))
