"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.store import reliable_checkpoint


def _to_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Ties the neighbours of each node (its larger ones, or itself and its smaller ones) to the least of them."""
    both = edges.union(edges.select("b", "a"))
    side = both if larger else both.where("b < a")
    least = side.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = side.join(least, "a")
    if larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return tied.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (a, b), the root being the component's least node.

    Stars of neighbours are tied to their least member again and again until
    nothing moves; each round works on the edges alone and is stored.
    """
    edges = reliable_checkpoint(edges.select("a", "b").where("a <> b").distinct())
    mark = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
        edges = reliable_checkpoint(_to_least(_to_least(edges, larger=True), larger=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", F.col("b").alias("root")).distinct()
    )
