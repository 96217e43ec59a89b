"""Ordinary least squares with an intercept, fitted in one Spark pass.

``fit_least_squares`` gathers the sufficient statistics of the fit (row
count, means, and population covariances of every feature pair and of each
feature with the label) in a single aggregation. Spark merges those
moments with a numerically stable update, partially on every task, so the
work grows with the data while the driver only receives k·(k+3)/2 numbers
for k features and solves a k × k system. The centred system gives the
weights and ``intercept = mean(y) − Σ wᵢ·mean(xᵢ)``: exactly the minimiser
of the summed squared residuals.

A constant or collinear feature makes that system singular; the fit then
raises ``RankDeficientError`` instead of returning arbitrary weights. Null,
NaN or infinite values raise ``NonFiniteValueError``, as vector assembly
would.

``fit_least_squares_iterative`` reaches the same weights with MLlib's
L-BFGS solver, for when an iterative fit is wanted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchbay.functions.features import linear_prediction

#: Relative eigenvalue floor of the feature correlation matrix below which
#: the features are treated as collinear.
RANK_TOLERANCE = 1e-10


class RankDeficientError(ValueError):
    """The training features (with intercept) do not have full rank."""


class NonFiniteValueError(ValueError):
    """A feature or the label holds NaN or an infinity on some training row."""


@dataclass
class LinearModel:
    intercept: float
    weights: dict[str, float]
    features: tuple[str, ...]
    rows: int
    iterations: int | None = None
    extra: dict = field(default_factory=dict)

    def prediction(self) -> Column:
        """The model as one JVM-side column expression."""
        return linear_prediction(self.intercept, self.weights, self.features)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """``term, coefficient`` rows: the intercept, then each feature."""
        rows = [("intercept", float(self.intercept))]
        rows += [(f, float(self.weights[f])) for f in self.features]
        return spark.createDataFrame(rows, "term string, coefficient double")


def stored_model(coefficients: DataFrame) -> LinearModel:
    """The model whose ``coefficients`` were written."""
    weights = {row["term"]: row["coefficient"] for row in coefficients.collect()}
    intercept = weights.pop("intercept")
    return LinearModel(intercept, weights, tuple(weights), rows=0)


def moments(df: DataFrame, features: Sequence[str], label: str) -> dict:
    """Row count, means and population covariances in one aggregation.

    Spark's running covariance aggregates stay precise when means are large
    against spreads; plain sums of products would cancel digits there (on
    the price model input they lose about three). Rows with a null feature
    or label are counted so the fit can refuse them.
    """
    x = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"),
            F.count_if(reduce(lambda a, b: a | b, [c.isNull() for c in [*x, y]])).alias("nulls")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(x)]
    aggs += [F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}")
             for i in range(len(x)) for j in range(i, len(x))]
    aggs += [F.covar_pop(c, y).alias(f"cy{i}") for i, c in enumerate(x)]
    stats = df.agg(*aggs).first().asDict()
    if stats["nulls"]:
        raise NonFiniteValueError(f"{stats['nulls']} rows hold a null feature or label")
    return stats


def solve(stats: dict, features: Sequence[str]) -> tuple[float, dict[str, float]]:
    """Weights and intercept from ``moments``; raises on rank deficiency."""
    k = len(features)
    n = int(stats["n"])
    if n == 0:
        raise RankDeficientError("no training rows")
    if n <= k:
        raise RankDeficientError(f"{n} rows cannot determine {k} weights and an intercept")
    cov = np.empty((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = stats[f"c{i}_{j}"]
    cxy = np.array([stats[f"cy{i}"] for i in range(k)])
    means = np.array([stats[f"m{i}"] for i in range(k)])
    moments_of = {f: (means[i], cov[i, i], cxy[i]) for i, f in enumerate(features)}
    bad = [f for f, v in moments_of.items() if not np.all(np.isfinite(v))]
    if bad or not np.isfinite(stats["my"]):
        raise NonFiniteValueError(
            f"NaN or infinite values in {bad or ['the label']}; clean them before fitting")
    var = np.diag(cov).copy()
    constant = [features[i] for i in range(k) if not var[i] > 0]
    if constant:
        raise RankDeficientError(f"constant features make the fit singular: {constant}")
    scale = np.sqrt(var)
    corr = cov / np.outer(scale, scale)
    eig = np.linalg.eigvalsh(corr)
    if eig[0] <= RANK_TOLERANCE * eig[-1]:
        raise RankDeficientError("collinear features make the fit singular "
                                 f"(smallest/largest eigenvalue {eig[0] / eig[-1]:.3g})")
    # Solve in correlation scale for conditioning, then undo the scaling.
    w = np.linalg.solve(corr, cxy / scale) / scale
    intercept = float(stats["my"] - w @ means)
    return intercept, {f: float(w[i]) for i, f in enumerate(features)}


@dataclass
class CentredSums:
    """Rows, sums and sums of products of ``columns``, less ``centre``.

    Sums of separate sets of rows add up to those of all of them, so that many
    models can be fitted on many unions of the sets without reading them again.
    """
    columns: tuple[str, ...]
    centre: np.ndarray
    rows: int
    sums: np.ndarray
    products: np.ndarray

    def __add__(self, other: CentredSums) -> CentredSums:
        return CentredSums(self.columns, self.centre, self.rows + other.rows, self.sums + other.sums,
                           self.products + other.products)

    def fit(self, features: Sequence[str], label: str) -> LinearModel:
        """The least-squares model of ``label``; raises as ``fit_least_squares``."""
        at = [self.columns.index(c) for c in [*features, label]]
        shift = self.sums[at] / max(self.rows, 1)
        cov = self.products[np.ix_(at, at)] / max(self.rows, 1) - np.outer(shift, shift)
        means = self.centre[at] + shift
        # Rounding leaves constant columns a spread far below their values.
        cov[np.diag_indices(len(at))] *= ~(np.diag(cov) <= (1e-12 * means) ** 2)
        stats = {"n": self.rows, "my": means[-1]}
        for i in range(len(features)):
            stats |= {f"m{i}": means[i], f"cy{i}": cov[i, -1]} | {f"c{i}_{j}": cov[i, j] for j in range(i, len(features))}
        intercept, weights = solve(stats, features)
        return LinearModel(intercept, weights, tuple(features), self.rows)


def centred_sums(df: DataFrame, group: str, columns: Sequence[str]) -> dict:
    """``CentredSums`` of each group of ``df``, which should be stored, since
    the means of all rows are computed first. There should be few groups."""
    x = [F.col(c).cast("double") for c in columns]
    means = df.agg(*[F.avg(c) for c in x]).first()
    centre = np.array([0.0 if m is None else m for m in means])
    x = [c - F.lit(float(m)) for c, m in zip(x, centre)]
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    found = {}
    for row in df.groupBy(group).agg(F.count("*"), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect():
        key, rows, values = row[0], row[1], np.array(row[2:], float)
        products = np.empty((len(x), len(x)))
        for (i, j), value in zip(pairs, values[len(x):]):
            products[i, j] = products[j, i] = value
        found[key] = CentredSums(tuple(columns), centre, rows, values[:len(x)], products)
    return found


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Exact least-squares fit with intercept and no penalty."""
    stats = moments(df, features, label)
    intercept, weights = solve(stats, features)
    return LinearModel(intercept, weights, tuple(features), int(stats["n"]))


def check_rank(df: DataFrame, features: Sequence[str], label: str) -> dict:
    """Raise ``RankDeficientError`` when the features are singular; return
    the moments otherwise."""
    stats = moments(df, features, label)
    solve(stats, features)
    return stats


def fit_least_squares_iterative(df: DataFrame, features: Sequence[str], label: str,
                                max_iter: int = 500, tol: float = 1e-12,
                                check: bool = True) -> LinearModel:
    """Least squares with MLlib's L-BFGS solver (intercept, no penalty).

    The rank check runs first, since an iterative solver would otherwise
    return one of many equally good weight vectors without complaint.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    if check:
        check_rank(df, features, label)
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features",
                                handleInvalid="error").transform(
        df.select(*[F.col(f).cast("double").alias(f) for f in features],
                  F.col(label).cast("double").alias(label)))
    lr = LinearRegression(featuresCol="_features", labelCol=label, solver="l-bfgs",
                          regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                          standardization=True, maxIter=max_iter, tol=tol)
    model = lr.fit(assembled)
    weights = {f: float(w) for f, w in zip(features, model.coefficients.toArray())}
    return LinearModel(float(model.intercept), weights, tuple(features),
                       int(model.summary.numInstances),
                       iterations=int(model.summary.totalIterations))
