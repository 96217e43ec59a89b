"""Feature and prediction expressions for the linear price model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(name: str) -> Column:
    """A feature as double: numbers unchanged, true → 1.0, false → 0.0."""
    return F.col(name).cast("double").alias(name)


def feature_columns(features: Sequence[str]) -> list[Column]:
    return [as_double(f) for f in features]


def linear_prediction(intercept: float, weights: Mapping[str, float],
                      features: Sequence[str]) -> Column:
    """``intercept + Σ weight·feature`` as one JVM-side expression."""
    expr = F.lit(float(intercept))
    for name in features:
        expr = expr + F.lit(float(weights[name])) * F.col(name).cast("double")
    return expr
