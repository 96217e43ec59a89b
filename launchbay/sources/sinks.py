"""Writing outputs: overwrite-only tables, finished-output detection, JSON.

Every output is a folder of part files written by Spark's file committer.
The committer writes a ``_SUCCESS`` marker only after the whole job has
committed, so an output without the marker is unfinished: a rerun rewrites
it, and readers of this library never consume it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def last_folder(spark: SparkSession, path: str) -> str:
    """The last folder in ``path`` by name."""
    fs, hpath = hadoop_path(spark, path)
    return max(found.getPath().toString() for found in fs.listStatus(hpath))


def is_finished(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a fully committed output."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing any earlier output (never appends)."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, keeping null fields as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_text(df: DataFrame, path: str) -> None:
    """Write a one-column string table as text lines (e.g. JSON documents)."""
    df.coalesce(1).write.mode("overwrite").text(path)


def read_finished(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an output, refusing one that never finished."""
    if not is_finished(spark, path):
        raise FileNotFoundError(f"output at {path} is missing or unfinished")
    return spark.read.format(fmt).load(path)
