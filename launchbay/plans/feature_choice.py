"""Choosing the price model's features by cross-validation over companies.

Rows of one company resemble each other, so a model is scored on companies
that it was not fitted on. The sums of products of all candidate features are
taken once, for each fold. They add up to those of any four folds, from which
every feature list is fitted; a second pass scores all of them together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchbay.functions.features import as_double
from launchbay.operators.metrics import compared_regression_metrics
from launchbay.operators.regression import RankDeficientError, centred_sums
from launchbay.schemas import FEATURES, LABEL
from launchbay.session import materialize

FOLDS = 5

#: Columns that may explain a price but aren't features of the model.
MORE_FEATURES = (
    "moon_clearance_complete", "number_of_reviews", "reviews_per_month", "total_fleet_count",
    "review_scores_comfort", "review_scores_amenities", "review_scores_trip", "review_scores_crew",
    "review_scores_location", "review_scores_price",
)


def single_changes(features: Sequence[str] = FEATURES,
                   more: Sequence[str] = MORE_FEATURES) -> dict[tuple[str, str], tuple[str, ...]]:
    """``features`` as they are, without each one, and with each of ``more``,
    under the change and the column it concerns."""
    lists = {("none", "none"): tuple(features)}
    lists |= {("removed", name): tuple(f for f in features if f != name) for name in features}
    return lists | {("added", name): (*features, name) for name in more}


def compare_features(model_input: DataFrame, lists: Mapping[tuple[str, str], Sequence[str]] | None = None,
                     label: str = LABEL, group: str = "company_id") -> DataFrame:
    """``change, feature, r2_score, mae, max_error`` of each feature list.

    Folds go by ``group`` modulo 5. Metrics cover the predictions of all rows
    together, each by the model fitted on the other folds. They are null if a
    list has a constant or collinear feature in the rows that one of those
    models learns from. Feature names that aren't numeric or boolean columns
    of ``model_input``, and the label, are refused.
    """
    lists = dict(single_changes() if lists is None else lists)
    usable = {f.name for f in model_input.schema if isinstance(f.dataType, (T.NumericType, T.BooleanType))} - {label}
    used = sorted({name for features in lists.values() for name in features})
    if unknown := [name for name in used if name not in usable]:
        raise ValueError(f"unknown features: {unknown}")
    fold = F.pmod(F.col(group), F.lit(FOLDS)).cast("int").alias("fold")
    rows = materialize(model_input.select(*map(as_double, used), as_double(label), fold), "folds", partition_by=["fold"])

    sums = centred_sums(rows, "fold", [*used, label])
    names = [f"prediction_{i}" for i in range(len(lists))]
    scored = [rows.select(label, *[F.lit(None).cast("double").alias(name) for name in names]).limit(0)]
    models = {name: _fold_models(sums, features, label) for name, features in zip(names, lists.values())}
    for held_out in sums:
        predictions = [(own[held_out].prediction() if own else F.lit(None).cast("double")).alias(name)
                       for name, own in models.items()]
        scored.append(rows.where(F.col("fold") == held_out).select(label, *predictions))
    metrics = compared_regression_metrics(reduce(DataFrame.unionByName, scored), names, label)
    at = F.substring_index("prediction", "_", -1).cast("int")
    of = lambda part: F.get(F.array(*[F.lit(change[part]) for change in lists]), at)
    return metrics.select(of(0).alias("change"), of(1).alias("feature"), "r2_score", "mae", "max_error")


def _fold_models(sums: dict, features: Sequence[str], label: str) -> dict | None:
    """The model for each fold, fitted on all others; none if one can't be."""
    try:
        models = {}
        for held_out in sums:
            others = [s for fold, s in sums.items() if fold != held_out]
            if not others:
                return None
            models[held_out] = reduce(lambda a, b: a + b, others).fit(features, label)
        return models
    except RankDeficientError:
        return None
