"""Approximate counting that never shuffles one row per distinct key.

Each task condenses its rows into a sketch of bounded size. Sketches merge in
two steps, first within ``MERGE_GROUPS`` groups of tasks and then across those,
so that no task receives the sketches of all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_GROUPS = 256


def _by_task(df: DataFrame):
    """``df`` grouped by the task that reads a row, for a first merge."""
    return df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy("_group")


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01,
                  error_share: float = 0.001) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-null rows.

    Every key with share ≥ ``min_share`` is reported, and every reported key
    has share ≥ ``min_share - error_share``; each estimate overcounts by at
    most ``error_share`` of the total. Returns ``key, estimate, total, share``.
    """
    if not 0 < error_share < min_share:
        raise ValueError("need 0 < error_share < min_share")
    # A frequent-items sketch errs by at most 3.5 / tracked keys of the total.
    tracked = math.ceil(3.5 / error_share)
    most = math.ceil(1 / (min_share - error_share))
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"))
    parts = _by_task(keys).agg(F.expr(f"approx_top_k_accumulate(_key, {tracked})").alias("sketch"),
                               F.count("*").alias("rows"))
    merged = parts.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"),
                       F.sum("rows").alias("total")).where("total > 0")
    return (merged.select("total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("key", "estimate"))
            .where(F.col("estimate") >= min_share * F.col("total"))
            .select("key", "estimate", "total", (F.col("estimate") / F.col("total")).alias("share")))


def distinct_and_overlap(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
                         lg_nom_entries: int = 17) -> DataFrame:
    """Estimated distinct non-null ``left_key`` values, and how many of them
    also occur as ``right_key``, from two theta sketches.

    Both key columns are read in one scan of their union, and no key is
    shuffled. Theta sketches are exact below ``2**lg_nom_entries`` distinct
    values and keep a relative error near ``1 / sqrt(2**lg_nom_entries)``
    above it; their intersection estimates the overlap.
    """
    tagged = (left.select(F.col(left_key).alias("_key"), F.lit(True).alias("_left"))
              .unionByName(right.select(F.col(right_key).alias("_key"),
                                        F.lit(False).alias("_left"))))
    parts = _by_task(tagged).agg(
        F.theta_sketch_agg(F.when(F.col("_left"), F.col("_key")), lg_nom_entries).alias("_l"),
        F.theta_sketch_agg(F.when(~F.col("_left"), F.col("_key")), lg_nom_entries).alias("_r"))
    sketches = parts.agg(*[F.theta_union_agg(side, lg_nom_entries).alias(side) for side in ("_l", "_r")])
    return sketches.select(
        F.theta_sketch_estimate("_l").cast("double").alias("distinct"),
        F.theta_sketch_estimate(F.theta_intersection("_l", "_r")).cast("double").alias("overlap"))
