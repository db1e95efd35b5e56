"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.work import saved


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them, or of the node itself.

    The smallest neighbour is an aggregate and comes back by a join, so a node
    with very many neighbours is never gathered in one place.
    """
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    linked = edges.join(smallest, "a")
    if larger_only:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    own = smallest.select("a", F.col("root").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("root").alias("b")).union(own)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of ``links`` (two columns of equal type).

    Links are rewired towards the smallest node nearby, first from the larger
    neighbours and then from the smaller ones, until nothing changes; the
    number of rounds grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = saved(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, larger_only=True).where("a <> b").distinct()
        edges = saved(_to_smallest(large, larger_only=False).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
