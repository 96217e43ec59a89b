"""A Merkle tree over a dataset, with a proof for every row.

Rows are leaves, in order within their part of the dataset. Three neighbours
become one node, whose digest is that of their digests joined, until one node
is left: the part's root. The parts' roots make a tree of their own. A row's
proof holds the digests of its siblings on every level, enough to work out the
dataset's root from the row alone and so to see whether it was changed.

Each level is one aggregation: a parent's children are spread into one column
each. On the way down, the columns other than a node's own are its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchbay.session import broadcast_below, materialize

FANOUT = 3
SLOTS = [f"slot{n}" for n in range(FANOUT)]


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, as hex text. Each is written as its length
    in UTF-8 bytes, a colon and itself; null is ``-``."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def in_order(rows: DataFrame, part: str, *order: str) -> DataFrame:
    """``rows`` with ``at``, each one's place in its part, from 0, and ``size``,
    the part's rows. Nulls come first. No part has to fit in one task."""
    keys = [part, *order]
    placed = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("place", F.monotonically_increasing_id()), "placed-rows")
    placed = placed.withColumn("task", F.shiftright("place", 33))
    runs = placed.groupBy("task", F.col(part).alias("run_part")).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    own = Window.partitionBy("run_part")
    before = F.sum("rows").over(own.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = materialize(runs.select(F.col("task").alias("run_task"), "run_part", "first", F.coalesce(before, F.lit(0)).alias("before"),
                                   F.sum("rows").over(own).alias("size")), "runs")
    return (placed.join(broadcast_below(runs), (F.col("task") == F.col("run_task")) & F.col(part).eqNullSafe(F.col("run_part")))
            .select(*rows.columns, (F.col("place") - F.col("first") + F.col("before")).alias("at"), "size"))


def _parent(at: str = "at") -> Column:
    return F.floor(F.col(at) / FANOUT)


def build_levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees over ``leaves(part, at, size, digest, ...)``,
    one tree for each part. Nodes above the leaves hold their children's
    digests in ``slot0`` to ``slot2``; ``size`` counts the nodes of their
    level. A tree that has come down to one node stays as it is.
    """
    levels = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        slots = [F.max(F.when(F.col("at") % FANOUT == n, F.col("digest"))).alias(name) for n, name in enumerate(SLOTS)]
        spread = levels[-1].groupBy("part", _parent().alias("at"), "size").agg(*slots)
        digest = F.when(F.col("size") == 1, F.col(SLOTS[0])).otherwise(F.sha2(F.concat_ws("", *SLOTS), 256))
        levels.append(materialize(spread.select("part", "at", F.ceil(F.col("size") / FANOUT).alias("size"),
                                                digest.alias("digest"), *SLOTS), "tree-level"))
        most = -(-most // FANOUT)
    return levels


def _siblings() -> Column:
    """The digests left and right of a node's own among its parent's."""
    own = F.col("at") % FANOUT
    side = lambda within: F.concat_ws("", *[F.when(within(n), F.col(f"up.{name}")) for n, name in enumerate(SLOTS)])
    return F.struct(side(lambda n: own > n).alias("left"), side(lambda n: own < n).alias("right"))


def _paths(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The leaves with ``path`` and ``subroot``, from ``top(part, path,
    subroot)``: the paths of the trees' roots."""
    known = levels[-1].join(top.withColumnRenamed("part", "top_part"), F.col("part").eqNullSafe(F.col("top_part"))).drop("top_part")
    for level in reversed(levels[:-1]):
        up = known.select(F.struct("part", "at", "path", "subroot", *SLOTS).alias("up"))
        longer = F.concat(F.array(_siblings()), F.col("up.path"))
        known = (level.join(up, F.col("part").eqNullSafe(F.col("up.part")) & (_parent() == F.col("up.at")))
                 .select(*level.columns, F.when(F.col("size") == 1, F.col("up.path")).otherwise(longer).alias("path"),
                         F.col("up.subroot").alias("subroot")))
    return known


def prove(rows: DataFrame, part: str, key: str, digest: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every row's proof: ``key``, ``part``, ``kept`` (a struct of the columns
    that ``keep`` names), ``leaf`` (the row's ``digest``), ``subroot`` (of its
    part), ``root`` (of the dataset) and ``path``, the digests left and right
    of it on each level, from the leaves up.

    Rows are ordered by ``key`` within their part, equal keys by digest; null
    keys come first, and a null part is a part of its own, before all others.
    Repeated rows are leaves of their own. An empty table has no rows.
    """
    leaves = materialize(rows.select(F.col(part).alias("part"), F.col(key).alias("key"), digest.alias("digest"),
                                     F.struct(F.lit(True).alias("row"), *keep).alias("kept")), "leaves")
    levels = build_levels(materialize(in_order(leaves, "part", "key", "digest"), "ordered-leaves"))

    subroots = levels[-1].select(F.lit(0).alias("part"), F.col("part").alias("of"), "digest")
    top_levels = build_levels(materialize(in_order(subroots, "part", "of"), "subroots"))
    root = top_levels[-1].first()
    start = top_levels[-1].select("part", F.array().cast("array<struct<left:string,right:string>>").alias("path"),
                                  F.col("digest").alias("subroot"))
    tops = materialize(_paths(top_levels, start).select(F.col("of").alias("part"), "path", F.col("digest").alias("subroot")), "subroot-paths")
    return _paths(levels, tops).select(
        "key", "part", "kept", F.col("digest").alias("leaf"), "subroot",
        F.lit(root and root["digest"]).cast("string").alias("root"), "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path joined, from the leaves up, left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")
