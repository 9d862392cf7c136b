"""Connected components of links between documents, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """Label each linked id with the smallest id reachable from it.

    `links` holds one row per link, in any direction, with repeats allowed; a link
    of an id with itself or with null is ignored. Returns `id` and `component`, a
    row for each id that has a link to another.

    Each pass points every neighbour of a node at the node's smallest neighbour,
    first for the larger neighbours and then for the smaller ones, so the passes
    grow with the logarithm of the longest chain. Passes are cut by checkpoint(),
    which needs spark.checkpoint.dir.
    """
    edges = (links.where(F.col(one) != F.col(other))
             .select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
             .distinct().checkpoint())
    seen = None
    while (now := _digest(edges)) != seen:
        seen = now
        edges = _point_smaller(_point_larger(edges)).checkpoint()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def _point_larger(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest of the node and its neighbours."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        edges.select("low", "high"))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct())


def _point_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and all neighbours below it to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"),
                                                                  F.col("least").alias("low"))
    return moved.union(least).distinct()
