"""Regression quality: R², mean absolute error and maximum absolute error.

One aggregation computes all three. R² is ``1 − Σ(y−p)² / Σ(y−ȳ)²`` with ȳ
the mean of the scored labels (not the squared correlation). The
degenerate cases follow IEEE arithmetic rather than raising: constant
labels give −∞ (NaN when also perfectly fitted), and no rows give
R² = NaN, MAE = NaN and max error = −∞.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nan():
    return F.lit(float("nan"))


def _neg_inf():
    return F.lit(float("-inf"))


def _metric_aggs(label: str, prediction: str, suffix: str = ""):
    y = F.col(label).cast("double")
    err = y - F.col(prediction).cast("double")
    return [
        F.count(F.lit(1)).alias(f"_n{suffix}"),
        F.sum(err * err).alias(f"_ss_res{suffix}"),
        # var_pop · n is Σ(y−ȳ)² in one pass; identical labels give exactly 0.
        F.when(F.min(y) == F.max(y), F.lit(0.0))
        .otherwise(F.var_pop(y) * F.count(F.lit(1))).alias(f"_ss_tot{suffix}"),
        F.avg(F.abs(err)).alias(f"_mae{suffix}"),
        F.max(F.abs(err)).alias(f"_max{suffix}"),
    ]


def _metric_columns(suffix: str = ""):
    n, ss_res, ss_tot = F.col(f"_n{suffix}"), F.col(f"_ss_res{suffix}"), F.col(f"_ss_tot{suffix}")
    r2 = (F.when(n == 0, _nan())
          .when(ss_tot == 0, F.when(ss_res == 0, _nan()).otherwise(_neg_inf()))
          .otherwise(F.lit(1.0) - ss_res / ss_tot))
    return [r2.alias("r2_score"),
            F.when(n == 0, _nan()).otherwise(F.col(f"_mae{suffix}")).alias("mae"),
            F.when(n == 0, _neg_inf()).otherwise(F.col(f"_max{suffix}")).alias("max_error")]


def regression_metrics(df: DataFrame, label: str = "price",
                       prediction: str = "prediction") -> DataFrame:
    """One row: ``r2_score, mae, max_error``."""
    return df.agg(*_metric_aggs(label, prediction)).select(*_metric_columns())


def grouped_regression_metrics(df: DataFrame, group: str, label: str = "price",
                               prediction: str = "prediction") -> DataFrame:
    """Per group: ``group, rows, r2_score, mae, max_error`` (ȳ per group)."""
    return (df.groupBy(group).agg(*_metric_aggs(label, prediction))
            .select(group, F.col("_n").alias("rows"), *_metric_columns()))


def compared_regression_metrics(df: DataFrame, predictions: Sequence[str], label: str = "price") -> DataFrame:
    """Per prediction column: ``prediction, r2_score, mae, max_error``, all
    from one aggregation. A column that is null in every row has null metrics."""
    aggs = [agg for i, p in enumerate(predictions) for agg in [*_metric_aggs(label, p, str(i)), F.count(p).alias(f"_known{i}")]]
    rows = []
    for i, prediction in enumerate(predictions):
        missing = (F.col(f"_known{i}") == 0) & (F.col(f"_n{i}") > 0)
        values = [F.when(~missing, c).alias(name) for c, name in zip(_metric_columns(str(i)), ("r2_score", "mae", "max_error"))]
        rows.append(F.struct(F.lit(prediction).alias("prediction"), *values))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))
