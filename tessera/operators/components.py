"""Connected components of a graph given as a table of links, of any size and shape.

Every step ties the larger neighbours of each node to the smallest of them, then
the smaller ones.  Long chains shrink by a constant factor each time, so the
number of steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.storage import ensure_checkpoint_dir


def _ties(neighbours: DataFrame, larger: bool) -> DataFrame:
    """Links from the larger (or from the other) neighbours of each node to the smallest among them and itself."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = neighbours.join(least, "a")
    if larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    others = tied.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("a", "least")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it is linked with, for every node in ``links`` (a, b).

    Nodes may be of any type that has an order.  Links of a node with itself and nulls are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        edges = _ties(_ties(edges.union(edges.select("b", "a")), True), False).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
