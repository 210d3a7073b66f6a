"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the smallest node it reaches.

    The union-find of distributed tables: each node takes the smallest root among its
    neighbours, then every root is replaced by its own root, until nothing changes. Each step
    is a few joins and map-side combined minima, so a node with very many links is no hot spot.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct()
    both = stored(both, "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        theirs = roots.select(F.col("node").alias("b"), F.col("root").alias("near"))
        near = both.join(theirs, "b").select(F.col("a").alias("node"), "near")
        # A root also hears of the smaller roots that its members see.
        upward = near.join(roots, "node").select(F.col("root").alias("node"), "near")
        smallest = near.union(upward).groupBy("node").agg(F.min("near").alias("near"))
        moved = roots.join(smallest, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        moved = stored(moved, "roots")
        jump = moved.select(F.col("node").alias("root"), F.col("root").alias("top"))
        moved = moved.join(jump, "root", "left").select("node", "old", F.coalesce("top", "root").alias("root"))
        moved = stored(moved, "roots")
        roots = moved.select("node", "root")
        if moved.where("root != old").isEmpty():
            return roots


def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components of (id, root) that ``links`` (a, b) connect."""
    if links.isEmpty():
        return roots
    a = roots.select(F.col("id").alias("a"), F.col("root").alias("root_a"))
    b = roots.select(F.col("id").alias("b"), F.col("root").alias("root_b"))
    between = links.join(a, "a").join(b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    tops = connected_components(between).select(F.col("node").alias("root"), F.col("root").alias("top"))
    return stored(roots.join(tops, "root", "left").select("id", F.coalesce("top", "root").alias("root")), "components")
