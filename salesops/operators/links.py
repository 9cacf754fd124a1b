"""Connected components over a whole table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesops.session import checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: bigint); root is the component's smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours move to its
    smallest neighbour, then its smaller ones do. Chains shrink by a constant factor per
    pass, so the number of passes follows the logarithm of the longest chain. Each pass is
    aggregations and equi-joins over the edge table, so a hub with very many neighbours is
    combined before the shuffle and split by adaptive skew joins, never gathered.
    Edges are checkpointed after each pass, and only a count and a checksum reach the driver.
    Nodes without an edge, and edges with a null end, are left out.
    """
    checkpoint_dir(edges.sparkSession)
    now = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .distinct().checkpoint())
    before = None
    while (state := _state(now)) != before:
        before = state
        now = _to_smallest_below(_to_smallest_above(now)).checkpoint()
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _to_smallest_above(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them (``a > b`` in every edge)."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
