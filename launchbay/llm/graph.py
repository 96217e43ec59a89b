"""Connected components of link tables that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchbay.session import materialize

MAX_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node reachable. Nodes are longs; links to
    null or to the node itself are ignored, so a node without other links is
    absent. An empty table gives an empty result.

    Alternates two rewrites until every node points straight at its root:
    larger neighbours move to a node's smallest neighbour, then smaller ones
    do. Links never outnumber those given, and the rounds grow with the
    logarithm of the nodes. Each round is a stored table, so losing an
    executor repeats no earlier round.
    """
    edges = materialize(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .distinct(), "links")
    for _ in range(MAX_ROUNDS):
        if _all_point_at_roots(edges):
            return edges.select("node", F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        edges = materialize(_lower_small(_lower_large(edges)), "links")
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def _all_point_at_roots(edges: DataFrame) -> bool:
    roles = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    unsettled = (roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                 .where("up > 1 or (up = 1 and down = 1)"))
    return unsettled.isEmpty()


def _lower_large(edges: DataFrame) -> DataFrame:
    """Point each neighbour above a node at the node's smallest neighbour."""
    both = edges.select("node", F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("node").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("low"))
    return (both.where("other > node").join(smallest, "node")
            .select(F.col("other").alias("node"), F.least("node", "low").alias("low")).distinct())


def _lower_small(edges: DataFrame) -> DataFrame:
    """Point each neighbour below a node, and the node, at the smallest one."""
    smallest = edges.groupBy("node").agg(F.min("low").alias("root"))
    return (edges.join(smallest, "node").where("low <> root")
            .select(F.col("low").alias("node"), F.col("root").alias("low"))
            .unionByName(smallest.withColumnRenamed("root", "low")).distinct())
