"""Connected components of large graphs by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (edges.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionAll(least.select("a", F.col("least").alias("b"))).distinct())


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node that has an edge; a component is named by its smallest node.

    ``edges`` has the number columns a and b.  Each round is written below
    ``folder``, so a lost executor costs one round at most.  No step holds the
    neighbours of a node together.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), f"{folder}/edges-0")
    state = None
    for i in range(1, 1000):
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = stored(_small_star(_large_star(edges)), f"{folder}/edges-{i}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
