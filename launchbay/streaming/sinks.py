"""Streaming sinks with exactly-once results after a restart.

Two shapes of output:

- **Append** results (new rows only) use Spark's parquet file sink. Its
  ``_spark_metadata`` log and the query checkpoint commit each micro-batch
  once, and batch readers of the folder see only committed files.
- **Updating** results (a current value per key) use ``foreachBatch``:
  every micro-batch writes the keys it changed to its own ``batch_id=<n>``
  folder, overwriting that folder if the batch is replayed after a
  failure. The current table is, per key, the row of the highest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_append(df: DataFrame, path: str, checkpoint: str,
                 available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Append a stream's rows to a parquet folder, exactly once."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _write_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite")
         .parquet(f"{path.rstrip('/')}/batch_id={batch_id}"))
    return write


def start_changelog(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                    available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's changed rows to ``path/batch_id=<n>``."""
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_write_changes(path)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_values(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest batch in a changelog folder."""
    changes = spark.read.parquet(path)
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (changes.withColumn("_rank", F.row_number().over(latest))
            .filter(F.col("_rank") == 1).drop("_rank", "batch_id"))


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the highest batch in a changelog folder (for outputs that
    rewrite their whole result every batch, such as a global aggregate)."""
    changes = spark.read.parquet(path)
    last = changes.agg(F.max("batch_id")).first()[0]
    return changes.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
