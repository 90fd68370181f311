"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among it and them."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    spread = edges.join(least, "a")
    if larger_only:
        return spread.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return spread.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
        least.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """The least node of its component (``root``) for every other node of ``links`` (a, b).

    Alternates two steps until all links lead to a root, a number of times that grows with the
    logarithm of the graph: larger neighbours move to a node's least neighbour, then smaller
    ones do. The edges never grow in number.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _linked_to_least(both, larger_only=True).where("a != b").distinct().checkpoint()
        edges = _linked_to_least(edges, larger_only=False).where("a != b").distinct().checkpoint()
        # Done when every node has one link and none of those linked to has a link of its own.
        linked = edges.select("a", F.lit(1).alias("own")).unionAll(edges.select(F.col("b").alias("a"), F.lit(0).alias("own")))
        nodes = linked.groupBy("a").agg(F.sum("own").alias("links"), F.min("own").alias("least"))
        if nodes.where("links > 1 or links = 1 and least = 0").isEmpty():
            return edges.select(F.col("a").alias("row"), F.col("b").alias("root"))
