"""Parquet tables: reading the raw tables by name and writing outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchbay.schemas import RAW


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference).

    Only the columns a query uses are read: Catalyst prunes the others and
    pushes filters into the Parquet scan.
    """
    reader = spark.read
    # The next export of a table has its schema.
    if schema := RAW.get(name.removesuffix("_next")):
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]
