"""Seeded, partition-independent row positions 0..n-1.

The order is a pseudo-random permutation drawn from a seed and the row
contents, so the same seed and data give every row the same position
however the input is partitioned. Identical rows are interchangeable.

Plan:

1. Store the rows with a hash of the seed and their contents (``xxhash64``).
   The order is that of the hashes, so it depends on the seed and the rows
   alone.
2. Of rows with over ``rows_per_piece`` copies, the copies are counted and cut
   into numbered pieces, each with a hash of its own. Any other row is a piece.
3. The leading bits of the hash are its bucket. The bucket totals (one number
   per bucket, from a single aggregation) give every bucket its offset, and a
   window within each bucket gives each piece its range of positions.
4. Pieces expand back into their copies. Those of one huge group lie in many
   buckets, so no task expands the group alone.

The rows are written as a parquet table in the shared folder: it is read
several times, and the written table cuts the lineage, so a lost executor does
not recompute the joins that produced the input. Whole rows are shuffled once,
for the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchbay.session import materialize

#: Fewest hash buckets. Each is ranked by one window group; their totals form
#: a small table that is broadcast back.
DEFAULT_BUCKETS = 65_536

#: Distinct rows per bucket above which there are more buckets, so that what
#: one window group sorts stays bounded.
ROWS_PER_BUCKET = 2_000_000

#: Copies that are expanded together.
DEFAULT_ROWS_PER_PIECE = 1_000_000


def _copied_hashes(rows: DataFrame, bucket: Column, most: int) -> list[int]:
    """Hashes that over ``most`` rows share, at most one for so many rows. Only
    buckets of more rows can hold one, so only their hashes are counted."""
    full = rows.groupBy(bucket).count().where(F.col("count") > most).select("_bucket")
    found = (rows.select("_hash", bucket).join(F.broadcast(full), "_bucket")
             .groupBy("_hash").count().where(F.col("count") > most))
    return [r["_hash"] for r in found.collect()]


def seeded_positions(df: DataFrame, seed: int = 3, position_col: str = "row_id",
                     buckets: int = DEFAULT_BUCKETS,
                     rows_per_piece: int = DEFAULT_ROWS_PER_PIECE) -> tuple[DataFrame, int]:
    """Return ``(df with position_col first, n)``; positions are 0..n-1.

    The positions depend on the seed, the rows and ``rows_per_piece`` only,
    never on partitioning or the number of buckets.
    """
    cols = df.columns
    content_hash = F.xxhash64(F.lit(int(seed)), F.lit(0).cast("long"), *cols)
    rows = materialize(df.withColumn("_hash", content_hash), "positions")
    # On the written table this count reads only file metadata.
    n = rows.count()
    bits = max(1, (max(buckets, n // ROWS_PER_BUCKET) - 1).bit_length())
    bucket = F.shiftright("_hash", 64 - bits).alias("_bucket")

    copied = F.col("_hash").isin(_copied_hashes(rows, bucket, rows_per_piece))
    last_piece = F.floor((F.col("_copies") - 1) / rows_per_piece)
    pieces = rows.where(~copied).select(
        *cols, F.lit(1).cast("long").alias("_copies"), F.lit(0).cast("long").alias("_piece"), "_hash").unionByName(
        rows.where(copied).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), last_piece)).alias("_piece"))
        .withColumn("_copies", F.least(F.lit(rows_per_piece), F.col("_copies") - F.col("_piece") * rows_per_piece))
        .withColumn("_hash", F.xxhash64(F.lit(int(seed)), "_piece", *cols))).select("*", bucket)

    totals = pieces.groupBy("_bucket").agg(F.sum("_copies").alias("_rows"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select("_bucket",
                            (F.sum("_rows").over(running) - F.col("_rows")).alias("_offset"))

    order = Window.partitionBy("_bucket").orderBy("_hash", "_piece", *cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    end = F.col("_offset") + F.col("_end")
    ranked = pieces.withColumn("_end", F.sum("_copies").over(order)).join(F.broadcast(offsets), "_bucket")
    return ranked.select(F.explode(F.sequence(end - F.col("_copies"), end - 1)).alias(position_col), *cols), n
