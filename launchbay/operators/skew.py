"""Equi-joins that stay balanced when a few keys hold much of the data.

One busy key can hold a large share of a table (a single shuttle may own a
tenth or a third of all reviews). A plain shuffle join sends all of that
key's rows to one task. ``salted_join`` counts the rows of each key, spreads each one's rows over several salt values on
the large side, and repeats only the matching rows of the other side once
per salt. Keys that are not hot keep salt 0 and join as usual, so the plan
is one scan and one shuffle per side, exactly like the plain join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows one join task should receive for a single key before it is split.
DEFAULT_ROWS_PER_TASK = 2_000_000


def hot_key_salts(df: DataFrame, key: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> dict:
    """Map each hot key of ``df`` to the number of salts its rows need.

    A key is hot when it holds more than ``rows_per_task`` rows. Counts are
    exact and combined on each task before the shuffle. There can be at most
    rows / ``rows_per_task`` hot keys, so the result is small at any size.
    """
    hot = (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).count()
           .where(F.col("count") > rows_per_task).collect())
    return {r["key"]: math.ceil(r["count"] / rows_per_task) for r in hot}


def _salt_table(spark: SparkSession, key_type: T.DataType, salts: Mapping) -> DataFrame:
    schema = T.StructType([
        T.StructField("_salt_key", key_type, False),
        T.StructField("_salts", T.IntegerType(), False),
    ])
    return spark.createDataFrame([(k, int(v)) for k, v in salts.items()], schema)


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                salts: Mapping | None = None, how: str = "inner",
                rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Equi-join ``big.big_key = small.small_key`` with hot keys salted.

    ``salts`` maps hot keys to salt counts; when omitted it is measured on
    ``big``. Null keys never match. Output columns are those of ``big``
    followed by those of ``small``; the caller drops or renames keys.
    ``how`` may be ``inner`` or ``left`` (rows of ``big`` are kept).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if salts is None:
        salts = hot_key_salts(big, big_key, rows_per_task=rows_per_task)
    salts = {k: v for k, v in salts.items() if v > 1}
    if not salts:
        return big.join(small, big[big_key] == small[small_key], how)

    spark = big.sparkSession
    table = F.broadcast(_salt_table(spark, big.schema[big_key].dataType, salts))
    big_cols = [F.col(c) for c in big.columns]
    # A deterministic salt: the row's content plus its input partition, so a
    # retried task sends every row to the same place as the first attempt.
    big_salted = (big.join(table, F.col(big_key) == F.col("_salt_key"), "left")
                  .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
                      F.pmod(F.xxhash64(*big_cols, F.spark_partition_id()),
                             F.col("_salts")).cast("int")))
                  .drop("_salt_key", "_salts"))
    small_salted = (small.join(table, F.col(small_key) == F.col("_salt_key"), "left")
                    .withColumn("_salt", F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
                    .drop("_salt_key", "_salts")
                    .withColumnRenamed("_salt", "_salt_small"))
    cond = ((big_salted[big_key] == small_salted[small_key])
            & (big_salted["_salt"] == small_salted["_salt_small"]))
    return big_salted.join(small_salted, cond, how).drop("_salt", "_salt_small")

