"""Operator behaviour on small tables built here, odd rows included."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows
from launchbay.operators import positions
from launchbay.operators.confusion import confusion_counts, dense_confusion_matrix
from launchbay.operators.metrics import regression_metrics
from launchbay.operators.positions import seeded_positions
from launchbay.operators.regression import (
    NonFiniteValueError,
    RankDeficientError,
    fit_least_squares,
    fit_least_squares_iterative,
)
from launchbay.operators.sketches import distinct_and_overlap, heavy_hitters
from launchbay.operators.skew import hot_key_salts, salted_join
from launchbay.plans.modeling import split_sizes
from launchbay.session import materialize


def test_salted_join_equals_plain_join(spark):
    # Key 1 is hot on the large side; key 2 repeats on the small side;
    # nulls never match.
    big = spark.createDataFrame(
        [(1, i) for i in range(500)] + [(2, 7), (2, 7), (3, 1), (None, 5)],
        "k long, v long")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (4, "d"), (None, "n")],
                                  "id long, s string")
    salted = salted_join(big, small, "k", "id", salts={1: 7})
    plain = big.join(small, big.k == small.id)
    assert salted.columns == plain.columns
    assert_same_rows(salted.collect(), plain.collect())


def test_salted_join_measures_hot_keys(spark):
    big = spark.createDataFrame([(1, i) for i in range(3000)] + [(k, 0) for k in range(2, 400)],
                                "k long, v long")
    small = spark.createDataFrame([(k, str(k)) for k in range(1, 400)], "id long, s string")
    salted = salted_join(big, small, "k", "id", rows_per_task=500)
    assert "_salt" not in salted.columns
    assert salted.count() == big.count()


def test_hot_keys_cover_every_key_over_the_task_budget(spark):
    # 10,000 rows: key 1 holds 3,000, key 2 1,100 (just over the budget of
    # 1,000), key 3 500; the rest are single rows.
    rows = [(1,)] * 3000 + [(2,)] * 1100 + [(3,)] * 500 + [(k,) for k in range(10, 5410)]
    df = spark.createDataFrame(rows, "k long").repartition(4)
    salts = hot_key_salts(df, "k", rows_per_task=1000)
    assert set(salts) == {1, 2}
    assert salts[1] >= 3 and salts[2] >= 2
    assert hot_key_salts(df, "k", rows_per_task=20_000) == {}


def test_heavy_hitters_bounds(spark):
    rows = [(1,)] * 1000 + [(2,)] * 120 + [(3,)] * 40 + [(k,) for k in range(10, 8850)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k long").repartition(5)
    n = 1000 + 120 + 40 + (8850 - 10)
    got = {r["key"]: r["estimate"] for r in heavy_hitters(df, "k", 0.01, 0.001).collect()}
    assert 1 in got and 2 in got
    assert 3 not in got  # 0.4% of the rows
    assert abs(got[1] - 1000) <= 0.001 * n and abs(got[2] - 120) <= 0.001 * n


def _positions(spark, df, **kw):
    out, n = seeded_positions(df, **kw)
    return out, n


def test_positions_are_a_permutation_independent_of_partitioning(spark):
    rows = [(i % 17, f"t{i % 5}", float(i % 3)) for i in range(600)] + [(None, None, None)] * 3
    df = spark.createDataFrame(rows, "a long, b string, c double")
    one, n = _positions(spark, df.coalesce(1), seed=3, buckets=7)
    many, _ = _positions(spark, df.repartition(7), seed=3, buckets=7)
    assert n == len(rows)
    got_one = sorted(one.collect())
    got_many = sorted(many.collect())
    assert [r["row_id"] for r in got_one] == list(range(n))
    assert got_one == got_many
    assert sorted(map(repr, (tuple(r)[1:] for r in got_one))) == sorted(map(repr, rows))
    other, _ = _positions(spark, df, seed=4, buckets=7)
    assert sorted(other.collect()) != got_one


def test_positions_do_not_depend_on_the_number_of_buckets(spark):
    rows = [(i % 97, f"t{i % 11}") for i in range(900)] + [(None, "t1")] * 4
    df = spark.createDataFrame(rows, "a long, b string")
    few, n = seeded_positions(df.coalesce(1), buckets=2)
    many, _ = seeded_positions(df.repartition(6), buckets=64)
    assert n == len(rows)
    assert sorted(few.collect()) == sorted(many.collect())


def test_no_rows_have_no_positions(spark):
    out, n = seeded_positions(spark.createDataFrame([], "a long, b string"))
    assert n == 0 and out.columns == ["row_id", "a", "b"] and out.isEmpty()


def test_rows_are_stored_without_a_shuffle(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(positions, "materialize", lambda df, label: stored.append(df) or materialize(df, label))
    seeded_positions(spark.range(100).toDF("a"))
    assert [df._jdf.queryExecution().toString().count("Exchange") for df in stored] == [0]


def test_positions_split_huge_copy_groups(spark):
    rows = [(1, "same")] * 2500 + [(i, "x") for i in range(40)]
    df = spark.createDataFrame(rows, "a long, b string")
    out, n = _positions(spark, df, seed=3, rows_per_piece=300)
    ids = sorted(r["row_id"] for r in out.collect())
    assert n == 2540 and ids == list(range(2540))
    assert out.filter(F.col("b") == "same").count() == 2500


@pytest.mark.parametrize("n,size,test_n", [
    (0, 0.2, 0), (4, 0.2, 0), (5, 0.2, 1), (11, 0.2, 2), (100, 0.2, 20),
    (100, 0.29, 29), (16_777_219, 0.2, 3_355_444)])
def test_split_sizes_use_32_bit_floats(n, size, test_n):
    assert split_sizes(n, size) == (n - test_n, test_n)


def test_split_sizes_reject_bad_fraction():
    with pytest.raises(ValueError):
        split_sizes(10, 1.5)


def _regression_rows(extra=None):
    rows = []
    for a in range(20):
        b = 1.0 if a % 3 == 0 else 0.0
        row = [float(a), b]
        if extra:
            row.append(extra(a))
        rows.append(tuple(row) + (5 + 2 * a + 3 * b,))
    return rows


def test_least_squares_recovers_exact_weights(spark):
    df = spark.createDataFrame(_regression_rows(), "a double, b double, y double")
    model = fit_least_squares(df, ["a", "b"], "y")
    assert model.intercept == pytest.approx(5)
    assert model.weights["a"] == pytest.approx(2)
    assert model.weights["b"] == pytest.approx(3)


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3)) * [1, 50, 0.01] + [0, 1000, 0]
    y = x @ [1.5, -0.2, 300] + 12 + rng.normal(size=300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, y double")
    model = fit_least_squares(df, ["a", "b", "c"], "y")
    design = np.column_stack([np.ones(300), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert model.intercept == pytest.approx(coef[0], rel=1e-8)
    for name, c in zip("abc", coef[1:]):
        assert model.weights[name] == pytest.approx(c, rel=1e-8)


@pytest.mark.parametrize("extra", [lambda a: 4.0, lambda a: 2.0 * a])
def test_least_squares_rejects_singular_features(spark, extra):
    df = spark.createDataFrame(_regression_rows(extra), "a double, b double, z double, y double")
    with pytest.raises(RankDeficientError):
        fit_least_squares(df, ["a", "b", "z"], "y")


def test_least_squares_rejects_nan_and_infinity(spark):
    for bad in (float("nan"), float("inf")):
        rows = [(float(a), float(a % 3), 1.0 + a) for a in range(10)] + [(bad, 1.0, 2.0)]
        df = spark.createDataFrame(rows, "a double, b double, y double")
        with pytest.raises(NonFiniteValueError):
            fit_least_squares(df, ["a", "b"], "y")


def test_iterative_fit_reaches_exact_weights(spark):
    df = spark.createDataFrame(_regression_rows(), "a double, b double, y double")
    model = fit_least_squares_iterative(df, ["a", "b"], "y")
    assert model.intercept == pytest.approx(5, rel=1e-4)
    assert model.weights["a"] == pytest.approx(2, rel=1e-4)
    assert model.iterations >= 1


@pytest.mark.parametrize("y,p,expected", [
    ([3, -0.5, 2, 7], [2.5, 0, 2, 8], (0.948608, 0.5, 1.0)),
    ([2, 2], [1, 3], (-math.inf, 1.0, 1.0)),
    ([2, 2], [2, 2], (math.nan, 0.0, 0.0)),
    ([], [], (math.nan, math.nan, -math.inf)),
])
def test_regression_metrics_degenerate_cases(spark, y, p, expected):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)],
                               "price double, prediction double")
    row = regression_metrics(df).first()
    for got, want in zip(row, expected):
        if math.isnan(want):
            assert math.isnan(got)
        else:
            assert got == pytest.approx(want, rel=1e-5)


FIXED_ACTUAL = [0, 1, 0, 0, 1, 1, 1, 0, 1, 0, 1]
FIXED_PREDICTED = [1, 1, 0, 1, 0, 1, 0, 0, 0, 1, 1]


def test_confusion_matrix_of_fixed_pairs(spark):
    df = spark.createDataFrame(list(zip(FIXED_ACTUAL, FIXED_PREDICTED)) + [(None, 1), (2, 0)],
                               "y_actual int, y_predicted int")
    two = sorted(tuple(r) for r in dense_confusion_matrix(df).collect())
    assert two == [(0, 2, 3), (1, 3, 3)]
    three = sorted(tuple(r) for r in dense_confusion_matrix(df, labels=(0, 1, 2)).collect())
    assert three == [(0, 2, 3, 0), (1, 3, 3, 0), (2, 1, 0, 0)]


def test_confusion_counts_skip_null_forecasts(spark):
    df = spark.createDataFrame([(0, 0), (0, None), (None, None), (0, 0)],
                               "y_actual int, y_predicted int")
    rows = [tuple(r) for r in confusion_counts(df, "y_actual", "y_predicted").collect()]
    assert rows == [(None, None, 0), (0, None, 0), (0, 0, 2)]


def test_empty_confusion_matrix_is_all_zero(spark):
    df = spark.createDataFrame([], "y_actual int, y_predicted int")
    assert sorted(tuple(r) for r in dense_confusion_matrix(df).collect()) == [(0, 0, 0), (1, 0, 0)]


def test_least_squares_keeps_precision_with_large_offsets(spark):
    # Means near 1e9 with a spread of a few units: plain sums of squares
    # would cancel every digit; running covariances keep all but the nine
    # digits the offset takes.
    rows = [(1e9 + a % 7, 1e9 + (a * 3) % 11, 5.0 + 2.0 * (a % 7) - 1.5 * ((a * 3) % 11))
            for a in range(500)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    model = fit_least_squares(df, ["a", "b"], "y")
    assert model.weights["a"] == pytest.approx(2.0, rel=1e-6)
    assert model.weights["b"] == pytest.approx(-1.5, rel=1e-6)


def test_least_squares_rejects_nulls(spark):
    rows = [(float(a), float(a % 3), 1.0 + a) for a in range(10)] + [(None, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    with pytest.raises(NonFiniteValueError):
        fit_least_squares(df, ["a", "b"], "y")


def test_hot_and_heavy_keys_keep_large_ids(spark):
    first, second = (1 << 60) + 1, (1 << 60) + 2
    df = spark.createDataFrame([(first,)] * 30 + [(second,)] * 20 + [(None,)] * 50, "k long")
    assert hot_key_salts(df, "k", rows_per_task=10) == {first: 3, second: 2}
    found = heavy_hitters(df, "k", min_share=0.1, error_share=0.01).collect()
    assert {r["key"]: r["estimate"] for r in found} == {first: 30, second: 20}


def test_distinct_estimates_beyond_the_sketch_size(spark):
    left, right = spark.range(0, 60_000, numPartitions=7), spark.range(30_000, 90_000, numPartitions=5)
    row = distinct_and_overlap(left.union(left), "id", right, "id", lg_nom_entries=15).first()
    assert row["distinct"] == pytest.approx(60_000, rel=0.02)
    assert row["overlap"] == pytest.approx(30_000, rel=0.02)
