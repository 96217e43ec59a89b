"""The price model: features, the exact seeded split, fitting and scoring.

Features are ``engines, passenger_capacity, crew, d_check_complete,
iata_approved, company_rating, review_scores_rating`` as doubles (true is
1.0) and the label is ``price``. The split gives every model input row a
seeded position 0..n-1 that does not depend on partitioning; the first
``n − test_n`` positions train and the rest test, where
``test_n = trunc(float32(n) · float32(test_size))``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchbay.functions.features import feature_columns
from launchbay.operators.metrics import grouped_regression_metrics, regression_metrics
from launchbay.operators.positions import seeded_positions
from launchbay.operators.regression import LinearModel, fit_least_squares
from launchbay.schemas import FEATURES, LABEL, SEED, TEST_SIZE
from launchbay.session import materialize

#: Candidate features checked before fitting: the model features and the
#: flag left out of the model because it never varies.
CANDIDATE_FEATURES = FEATURES + ("moon_clearance_complete",)


def assemble_features(model_input: DataFrame, features: Sequence[str] = FEATURES,
                      label: str = LABEL) -> DataFrame:
    """The model features as doubles, then the label."""
    return model_input.select(*feature_columns(features),
                              F.col(label).cast("double").alias(label))


def split_sizes(n: int, test_size: float = TEST_SIZE) -> tuple[int, int]:
    """``(train_n, test_n)`` with the product taken in 32-bit floating point
    and truncated toward zero."""
    if not 0.0 <= test_size <= 1.0:
        raise ValueError(f"test_size must lie in [0, 1], got {test_size}")
    test_n = int(np.trunc(np.float32(n) * np.float32(test_size)))
    return n - test_n, test_n


def seeded_shuffle(model_input: DataFrame, seed: int = SEED) -> tuple[DataFrame, int]:
    """Every model input row with its seeded position ``row_id``; and n."""
    return seeded_positions(model_input, seed=seed, position_col="row_id")


@dataclass
class Split:
    """The positioned rows with their side, and the sizes of both sides."""
    rows: DataFrame
    n: int
    train_n: int
    test_n: int

    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")


def split_train_test(model_input: DataFrame, seed: int = SEED, test_size: float = TEST_SIZE,
                     features: Sequence[str] = FEATURES, label: str = LABEL,
                     persist: bool = True) -> Split:
    """``row_id, split, <features>, <label>`` for every model input row.

    With ``persist`` the positioned rows are written once to the shared
    folder, partitioned by side, so writing the four split tables, fitting
    and scoring read them (pruned to the side and columns they need)
    instead of recomputing the joins and the window.
    """
    assembled = assemble_features(model_input, features, label)
    positioned, n = seeded_positions(assembled, seed=seed, position_col="row_id")
    train_n, test_n = split_sizes(n, test_size)
    rows = positioned.select(
        "row_id",
        F.when(F.col("row_id") < F.lit(train_n), F.lit("train")).otherwise(F.lit("test"))
        .alias("split"),
        *features, label)
    if persist:
        # Reading a partitioned table puts the partition column last.
        rows = (materialize(rows, "split", partition_by=["split"])
                .select("row_id", "split", *features, label))
    return Split(rows, n, train_n, test_n)


def split_tables(split: Split, features: Sequence[str] = FEATURES,
                 label: str = LABEL) -> dict[str, DataFrame]:
    """The four published split tables, each keyed by ``row_id``."""
    train, test = split.train(), split.test()
    return {
        "X_train": train.select("row_id", *features),
        "X_test": test.select("row_id", *features),
        "y_train": train.select("row_id", label),
        "y_test": test.select("row_id", label),
    }


def fit_price_model(train_rows: DataFrame, features: Sequence[str] = FEATURES,
                    label: str = LABEL) -> LinearModel:
    """Least squares with intercept on the training rows."""
    return fit_least_squares(train_rows, features, label)


def score(rows: DataFrame, model: LinearModel) -> DataFrame:
    """``rows`` with a ``prediction`` column from the fitted model."""
    return rows.withColumn("prediction", model.prediction())


def evaluate(scored: DataFrame, label: str = LABEL) -> DataFrame:
    return regression_metrics(scored, label, "prediction")


def error_by_group(scored: DataFrame, group: str, label: str = LABEL) -> DataFrame:
    return grouped_regression_metrics(scored, group, label, "prediction")


def feature_variance_check(model_input: DataFrame,
                           candidates: Sequence[str] = CANDIDATE_FEATURES) -> DataFrame:
    """Per candidate feature: distinct values, population variance, and
    whether it is constant (at most one distinct value).

    The candidates are stacked into ``(feature, value)`` pairs and counted,
    which reads the rows once; the rest works on the stored counts.
    """
    pairs = model_input.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in candidates])))
    counts = materialize(pairs.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows")), "feature-values")
    known = counts.where("value is not null").groupBy("feature")
    means = known.agg((F.sum(F.col("value") * F.col("rows")) / F.sum("rows")).alias("mean"))
    squares = F.sum((F.col("value") - F.col("mean")) ** 2 * F.col("rows"))
    spread = (counts.join(F.broadcast(means), "feature", "left").groupBy("feature")
              .agg(F.count(F.lit(1)).alias("distinct_values"),
                   (squares / F.sum(F.when(F.col("value").isNotNull(), F.col("rows")))).alias("variance")))
    named = model_input.sparkSession.createDataFrame([(c,) for c in candidates], "feature string")
    distinct = F.coalesce("distinct_values", F.lit(0).cast("long"))
    return named.join(F.broadcast(spread), "feature", "left").select(
        "feature", distinct.alias("distinct_values"), "variance", (distinct <= 1).alias("constant"))


def split_balance(split: Split, features: Sequence[str] = FEATURES,
                  label: str = LABEL) -> DataFrame:
    """Whether the two sides of the split look alike, per model column.

    One row per feature and the label: rows, mean and population standard
    deviation on each side, and the standardised mean difference
    ``(train_mean − test_mean) / sqrt((train_sd² + test_sd²) / 2)``, the
    usual balance measure (|d| above about 0.1 signals a lopsided split; it
    is NaN when the column is constant on both sides). One global
    aggregation with per-side conditional moments computes every value,
    partially on every task.
    """
    columns = [*features, label]
    is_train = F.col("split") == "train"
    aggs = [F.count_if(is_train).alias("tr_n"), F.count_if(~is_train).alias("te_n")]
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        on_train, on_test = F.when(is_train, v), F.when(~is_train, v)
        aggs += [F.avg(on_train).alias(f"tr_m{i}"), F.stddev_pop(on_train).alias(f"tr_s{i}"),
                 F.avg(on_test).alias(f"te_m{i}"), F.stddev_pop(on_test).alias(f"te_s{i}")]
    per_column = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col("tr_n").alias("train_rows"), F.col("te_n").alias("test_rows"),
                 F.col(f"tr_m{i}").alias("train_mean"), F.col(f"te_m{i}").alias("test_mean"),
                 F.col(f"tr_s{i}").alias("train_sd"), F.col(f"te_s{i}").alias("test_sd"))
        for i, c in enumerate(columns)]))
    pooled = F.sqrt((F.col("train_sd") ** 2 + F.col("test_sd") ** 2) / 2)
    return (split.rows.agg(*aggs).select(per_column)
            .withColumn("std_mean_diff", F.when(pooled > 0, (F.col("train_mean") - F.col(
                "test_mean")) / pooled).otherwise(F.lit(float("nan")))))


def price_outliers(scored: DataFrame, multiple: float, label: str = LABEL) -> DataFrame:
    """Scored rows whose absolute residual exceeds ``multiple`` times the
    mean absolute residual of all scored rows, with ``abs_error`` and
    ``error_ratio`` (absolute residual over that mean).

    The mean is one aggregation whose single value comes back to the
    driver; the filter is then a plain scan with a literal threshold.
    """
    err = F.abs(F.col(label).cast("double") - F.col("prediction").cast("double"))
    mae = scored.agg(F.avg(err)).first()[0]
    if mae is None:
        return (scored.withColumn("abs_error", err).withColumn("error_ratio", err)
                .filter(F.lit(False)))
    return (scored.withColumn("abs_error", err)
            .filter(F.col("abs_error") > F.lit(float(multiple) * float(mae)))
            .withColumn("error_ratio", F.col("abs_error") / F.lit(float(mae))))
