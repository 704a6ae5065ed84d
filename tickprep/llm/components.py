"""Connected components of a large graph, by rounds that turn it into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickprep.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; ``a`` is the larger end of each link."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the links ``a``-``b`` but the smallest of each component.

    ``component`` is the smallest node reachable.  Links in either direction,
    repeated links and links of a node to itself are all right.  Each round
    is written to the shared folder; their number grows with the logarithm of
    the longest chain.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        parents = links.groupBy("a").agg(F.count("*").alias("n"))
        chained = links.join(links.select(F.col("a").alias("b")), "b", "left_semi")
        if parents.where("n > 1").isEmpty() and chained.isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links = stored(_small_star(_large_star(links)), "links")
