"""Confusion matrices and counts as single-pass aggregations.

Each cell is a ``count_if`` in one global aggregate, so the work is a scan
with partial aggregation and no shuffle of rows; the dense matrix is then
laid out from that single row, so every label of the list has its row and
every empty cell is 0 without joining a label grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LABELS = (0, 1)


def _cell(i: int, j: int) -> str:
    return f"_cell_{i}_{j}"


def cell_counts(actual: str, predicted: str, labels: Sequence[int]):
    """One ``count_if`` per (actual, predicted) label pair."""
    a, p = F.col(actual), F.col(predicted)
    return [F.count_if((a == F.lit(i)) & (p == F.lit(j))).alias(_cell(i, j))
            for i in labels for j in labels]


def dense_rows(actual: str, labels: Sequence[int], prefix: str = "predicted_"):
    """Generator laying ``cell_counts`` out as one row per actual label."""
    return F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias(actual),
                 *[F.col(_cell(i, j)).alias(f"{prefix}{j}") for j in labels])
        for i in labels]))


def dense_confusion_matrix(df: DataFrame, actual: str = "y_actual",
                           predicted: str = "y_predicted",
                           labels: Sequence[int] = DEFAULT_LABELS) -> DataFrame:
    """Rows are actual labels, columns ``predicted_<label>`` are counts.

    Rows with a null label or a label outside ``labels`` are not counted.
    """
    cells = df.agg(*cell_counts(actual, predicted, labels))
    return cells.select(dense_rows(actual, labels))


def grouped_confusion_cells(df: DataFrame, group: str, actual: str = "y_actual",
                            predicted: str = "y_predicted",
                            labels: Sequence[int] = DEFAULT_LABELS) -> DataFrame:
    """Long-form cells per group: ``group, actual, predicted, count`` with
    every label pair present for each group that has a counted row."""
    counted = df.filter(F.col(actual).isin(*labels) & F.col(predicted).isin(*labels))
    cells = counted.groupBy(group).agg(*cell_counts(actual, predicted, labels))
    return cells.select(group, long_cells(actual, predicted, labels))


def long_cells(actual: str, predicted: str, labels: Sequence[int]):
    """Generator laying ``cell_counts`` out as one row per label pair."""
    return F.inline(F.array(*[
        F.struct(F.lit(i).cast("int").alias(actual), F.lit(j).cast("int").alias(predicted),
                 F.col(_cell(i, j)).alias("count"))
        for i in labels for j in labels]))


def confusion_counts(df: DataFrame, actual: str = "y_actual",
                     predicted: str = "y_predicted") -> DataFrame:
    """Rows per (actual, predicted) pair, nulls as their own groups; the
    count skips rows whose predicted label is null. Sorted, nulls first."""
    return (df.groupBy(actual, predicted)
            .agg(F.count(predicted).alias("count"))
            .orderBy(F.col(actual).asc_nulls_first(), F.col(predicted).asc_nulls_first()))
