"""Connected components of a graph given as links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharestats.llm.tables import freeze


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a long, b long); root is one of its nodes.

    Each pass points every node at the smallest of itself and its neighbours
    and then contracts the links to those, which also flattens stars of any
    size in one pass.  Node ids are hashes, so chains shrink geometrically.
    """
    links = freeze(links.where("a != b").select("a", "b").distinct())
    roots = None
    while links.head(1):
        both = links.union(links.select("b", "a"))
        step = freeze(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
        if roots is None:
            roots = step
        else:
            roots = freeze(roots.join(step.select(F.col("node").alias("root"), F.col("root").alias("next")),
                                      "root", "left")
                           .select("node", F.coalesce("next", "root").alias("root")))
        to_a, to_b = (step.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
        links = freeze(links.join(to_a, "a").join(to_b, "b")
                       .where("root_a != root_b")
                       .select(F.least("root_a", "root_b").alias("a"),
                               F.greatest("root_a", "root_b").alias("b")).distinct())
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def merge_classes(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (node, root) once ``links`` (a, b) between roots, or nodes without one, have joined their classes.

    Only the links are contracted again, which are few next to those that made the classes.
    """
    merged = components(links)
    if not merged.head(1):
        return roots
    after = merged.select(F.col("node").alias("root"), F.col("root").alias("next"))
    grown = roots.join(after, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return freeze(grown.union(merged.join(roots, "node", "left_anti")))
