"""Feature lists, suggested prices and changes between exports, compared with
NumPy and with the joined rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from launchbay import queries
from launchbay.functions.features import feature_columns
from launchbay.plans import feature_choice, prepare
from launchbay.schemas import FEATURES, LABEL
from launchbay.sources.tables import read_table


def cross_validated(rows, features):
    """R², MAE and largest error from a separate fit for each fold."""
    x = np.column_stack([np.ones(len(rows)), rows[list(features)].to_numpy(float)])
    y, fold = rows[LABEL].to_numpy(float), rows["company_id"].to_numpy() % 5
    predicted = np.empty(len(y))
    for held_out in np.unique(fold):
        learn = fold != held_out
        scale = np.abs(x[learn]).max(axis=0).clip(1e-9)
        if np.linalg.matrix_rank(x[learn] / scale) < x.shape[1]:
            return None, None, None
        predicted[~learn] = x[~learn] / scale @ np.linalg.lstsq(x[learn] / scale, y[learn], rcond=None)[0]
    error = y - predicted
    return 1 - (error ** 2).sum() / ((y - y.mean()) ** 2).sum(), np.abs(error).mean(), np.abs(error).max()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feature_lists_match_separate_fits(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    lists = feature_choice.single_changes()
    rows = queries.model_input_frame(spark, tables_dir).select(
        "company_id", *feature_columns(FEATURES + feature_choice.MORE_FEATURES), LABEL).toPandas()
    got = {(r.change, r.feature): (r.r2_score, r.mae, r.max_error)
           for r in queries.compare_price_features(spark, tables_dir).collect()}
    assert len(got) == 18 and set(got) == set(lists)
    for change, features in lists.items():
        want = cross_validated(rows, features)
        assert got[change] == (want if want[0] is None else pytest.approx(want, rel=1e-7)), change
    assert got["added", "moon_clearance_complete"] == (None, None, None)


def test_any_feature_list_and_no_unknown_ones(spark, sf0001):
    rows = queries.model_input_frame(spark, sf0001)
    one = feature_choice.compare_features(rows, {("own", "crew only"): ["crew"]}).first()
    assert (one.change, one.feature) == ("own", "crew only") and one.mae > 0
    for bad in ("speed", "shuttle_type", LABEL):
        with pytest.raises(ValueError, match=bad):
            feature_choice.compare_features(rows, {("own", bad): ["crew", bad]})
    none = feature_choice.compare_features(rows.limit(0), {("own", "crew"): ["crew"]}).first()
    assert np.isnan(none.r2_score) and none.max_error == -np.inf


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_suggested_prices_match_the_joined_rows(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    shuttles = prepare.preprocess_shuttles(read_table(spark, tables_dir, "shuttles"), all_separators=True)
    listed = shuttles.where("id is not null and price is null")
    listings = Counter(r.id for r in listed.select("id").collect())
    coefficients = {r.term: r.coefficient for r in queries.fit_price_regression_all_rows(spark, tables_dir).collect()}
    companies = prepare.preprocess_companies(read_table(spark, tables_dir, "companies"))
    joined = (listed.join(companies.withColumnRenamed("id", "company_id"), "company_id")
              .join(read_table(spark, tables_dir, "reviews").withColumnRenamed("shuttle_id", "id"), "id"))
    scores: dict[int, list[float]] = {}
    for row in joined.dropna(subset=list(FEATURES)).select("id", *feature_columns(FEATURES)).collect():
        scores.setdefault(row.id, []).append(coefficients["intercept"] + sum(coefficients[f] * row[f] for f in FEATURES))
    got = {r.id: r for r in queries.suggest_missing_prices(spark, tables_dir).collect()}
    assert {i: r.listings for i, r in got.items()} == listings and scores
    for i, row in got.items():
        own = scores.get(i, [])
        assert row.matches == len(own)
        assert row.suggested_price == (pytest.approx(np.mean(own), rel=1e-9) if own else None)


def test_changes_between_exports(spark, sf001):
    before, after = [Counter(map(tuple, queries.model_input_frame(spark, sf001, export=e).collect())) for e in ("", "_next")]
    company = queries.model_input_frame(spark, sf001).columns.index("company_id")
    want: dict[int, list[int]] = {}
    for side, (rows, others) in enumerate([(before, after), (after, before)]):
        for row, n in rows.items():
            own = want.setdefault(row[company], [0, 0, 0, 0])
            own[side] += n
            own[3 - side] += max(n - others[row], 0)
    got = {r.company_id: [r.rows_before, r.rows_after, r.added, r.removed]
           for r in queries.model_input_changes(spark, sf001).collect()}
    assert got == want and any(r[2] for r in got.values())
