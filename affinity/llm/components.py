"""Connected components of a large undirected graph, by shrinking it to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.session import materialize


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself.

    With ``larger_only`` the larger neighbours move, else the smaller ones and the node.
    """
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    if not larger_only:
        both = both.where("other < node")
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn(
        "least", F.least("least", "node"))
    joined = both.join(least, "node")
    if larger_only:
        moved = joined.where("other > node").select(F.col("other").alias("b"), "least")
    else:
        moved = joined.select(F.col("other").alias("b"), "least").union(
            joined.select("node", "least"))
    return moved.where("b <> least").select(F.col("least").alias("a"), "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; the smallest node names it.

    Each round turns every neighbourhood into a star around its smallest node, so
    the number of rounds grows with the logarithm of the longest chain.  Edges with
    a null end and loops are ignored.
    """
    edges = materialize(edges.where("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        edges = materialize(_to_smallest(_to_smallest(edges, True), False))
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select("a", "a").distinct())
