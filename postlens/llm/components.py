"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of the links ``(a, b)``; ``root`` is the component's smallest node.

    Links are rewired in turn towards the smallest neighbour of each node
    (once from its larger, once from its smaller side) until every node
    points at its root.  The number of rounds grows with the logarithm of
    the longest path, and no step holds the links of a node together.  Each
    round is checkpointed, so a lost executor costs one round at most.
    Links from a node to itself and nulls are ignored.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = small.union(least).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
