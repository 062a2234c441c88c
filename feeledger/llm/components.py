"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; a component is named by its least node.

    Neighbours are re-linked to the least node among them, first the larger and then the smaller
    ones, until every node hangs on the least of its component.  That takes few rounds even for
    long chains, never gathers a node's neighbours, and keeps at most one link per input link.
    """

    def both_ways(edges: DataFrame) -> DataFrame:
        return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def relink(edges: DataFrame, larger: bool) -> DataFrame:
        # edges are (a > b) pairs on entry and exit
        near = both_ways(edges) if larger else edges
        least = near.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
        moved = near.where("b > a") if larger else near
        again = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            again = again.unionByName(least.select("a", F.col("least").alias("b")))
        return again.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        new = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = new
        edges = relink(relink(edges, larger=True), larger=False).checkpoint()
