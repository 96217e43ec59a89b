"""Joins, null drop and capacity means on small tables built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from comparing import assert_same_rows
from launchbay.plans import audits, prepare, reports
from launchbay.schemas import COMPANIES, REVIEWS, SHUTTLES


def _companies(spark):
    rows = [(1, "100%", "A", 1.0, "t"), (2, "50%", "B", 2.0, "t"), (2, "60%", "B", 2.0, "f"),
            (3, None, "C", 3.0, "t"), (None, "10%", "D", 1.0, "t")]
    return spark.createDataFrame(rows, COMPANIES)


def _shuttles(spark):
    def s(i, company, kind, cap, price="$1,000.0", engines=2.0):
        return (i, "loc", kind, "ion", "v", engines, cap, "strict", 3.0, "t", "f", price, company)
    rows = [s(10, 1, "A", 2), s(11, 2, "A", 4), s(12, 3, "B", 6), s(13, 9, "B", 8),
            s(14, 1, "B", None), s(15, 1, None, 5), s(16, 1, "C", 5, engines=float("nan")),
            s(None, 1, "A", 1)]
    return spark.createDataFrame(rows, SHUTTLES)


def _reviews(spark):
    def r(sid, rating):
        return (sid, rating, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, 3, 1.5)
    rows = [r(10, 90), r(10, 80), r(11, 70), r(12, 60), r(13, 50), r(None, 40), r(16, 30),
            r(14, 20), r(15, 10)]
    return spark.createDataFrame(rows, REVIEWS)


def test_join_reviews_keeps_every_match(spark):
    joined = prepare.join_reviews(_shuttles(spark), _reviews(spark))
    assert joined.count() == 8
    assert joined.columns == prepare.SHUTTLE_COLUMNS + prepare.REVIEW_COLUMNS


def test_model_input_drops_nulls_but_keeps_nan(spark):
    shuttles = prepare.preprocess_shuttles(_shuttles(spark))
    companies = prepare.preprocess_companies(_companies(spark))
    joined = prepare.join_companies(shuttles, _reviews(spark), companies)
    # Shuttle 11 meets company 2 twice; shuttle 13 has no company.
    assert joined.count() == 8
    table = prepare.model_input_table(shuttles, companies, _reviews(spark))
    assert table.columns == prepare.JOINED_COLUMNS
    rows = table.collect()
    # Company 3 has a null rating, shuttle 14 a null capacity and shuttle 15
    # a null type; shuttle 16 has a NaN engine count, which is not null.
    ratings = sorted(r["review_scores_rating"] for r in rows)
    assert ratings == [30, 70, 70, 80, 90]
    assert any(math.isnan(r["engines"]) for r in rows)


def test_salting_does_not_change_the_model_input(spark):
    shuttles = prepare.preprocess_shuttles(_shuttles(spark))
    companies = prepare.preprocess_companies(_companies(spark))
    plain = prepare.model_input_table(shuttles, companies, _reviews(spark), salts={})
    salted = prepare.model_input_table(shuttles, companies, _reviews(spark), salts={10: 3, 11: 2})
    assert_same_rows(salted.collect(), plain.collect())


def test_capacity_means_keep_null_type(spark):
    rows = {r["shuttle_type"]: r["passenger_capacity"]
            for r in reports.capacity_by_shuttle_type(_shuttles(spark)).collect()}
    assert rows == {"A": 7 / 3, "B": 7.0, None: 5.0, "C": 5.0}


def test_capacity_series_aligns_lists(spark):
    shuttles = _shuttles(spark).withColumn(
        "passenger_capacity", F.when(F.col("shuttle_type").isNull(), None)
        .otherwise(F.col("passenger_capacity")))
    row = reports.capacity_series(reports.capacity_by_shuttle_type(shuttles)).first()
    assert row["x"] == [None, "A", "B", "C"]
    assert row["y"][0] is None and row["y"][2] == 7.0


def test_company_coverage_counts_each_step(spark):
    unpriced = spark.createDataFrame(
        [(17, "loc", "A", "ion", "v", 2.0, 4, "strict", 3.0, "t", "f", "TBD", 2)], SHUTTLES)
    shuttles = _shuttles(spark).unionByName(unpriced)
    got = {r["company_id"]: tuple(r)[1:] for r in
           audits.company_coverage(_companies(spark), shuttles, _reviews(spark)).collect()}
    # company rows, complete company rows, listed, priced, complete and
    # reviewed shuttles, model input rows
    assert got == {
        1: (1, 1, 5, 5, 2, 4, 3),
        2: (2, 2, 2, 1, 1, 1, 2),
        3: (1, 0, 1, 1, 1, 1, 0),
        9: (0, 0, 1, 1, 1, 1, 0),
    }
    model_input = prepare.model_input_table(prepare.preprocess_shuttles(shuttles),
                                            prepare.preprocess_companies(_companies(spark)),
                                            _reviews(spark))
    assert sum(v[-1] for v in got.values()) == model_input.count()


def test_shuttle_type_variants_group_spellings(spark):
    def s(i, kind):
        return (i, "loc", kind, "ion", "v", 2.0, 4, "strict", 3.0, "t", "f", "$1.0", 1)
    kinds = ["Type A", "type a", " Type  A ", "Type\tA", "Type A", "Type B", None]
    shuttles = spark.createDataFrame([s(i, k) for i, k in enumerate(kinds)], SHUTTLES)
    got = {r["raw_type"]: (r["normalised_type"], r["rows"], r["spellings"])
           for r in audits.shuttle_type_variants(shuttles).collect()}
    assert got == {
        "Type A": ("type a", 2, 4),
        "type a": ("type a", 1, 4),
        " Type  A ": ("type a", 1, 4),
        "Type\tA": ("type a", 1, 4),
        "Type B": ("type b", 1, 1),
        None: (None, 1, 1),
    }


def test_model_input_changes_compare_multisets(spark):
    schema = "company_id long, price double, kind string"
    before = spark.createDataFrame(
        [(1, 10.0, "a"), (1, 10.0, "a"), (1, float("nan"), "b"), (2, 5.0, "c")], schema)
    after = spark.createDataFrame(
        [(1, 10.0, "a"), (1, float("nan"), "b"), (1, float("nan"), "b"), (3, 7.0, "d")], schema)
    got = {r["company_id"]: tuple(r)[1:]
           for r in audits.model_input_changes(before, after).collect()}
    # rows before, rows after, added, removed
    assert got == {1: (3, 3, 1, 1), 2: (1, 0, 0, 1), 3: (0, 1, 1, 0)}


def test_model_input_changes_shuffle_no_whole_rows(spark, capsys):
    schema = "company_id long, price double, kind string"
    before = spark.createDataFrame([(1, 0.0, "a"), (1, 2.0, "")], schema)
    after = spark.createDataFrame([(1, -0.0, "a"), (1, 2.0, "b")], schema)
    changes = audits.model_input_changes(before, after)
    assert [tuple(r) for r in changes.collect()] == [(1, 2, 2, 1, 1)]
    capsys.readouterr()
    changes.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line]
    assert shuffles and not any("kind#" in line for line in shuffles)


def test_preprocess_shuttles_with_every_separator(spark):
    def s(i, price):
        return (i, "loc", "A", "ion", "v", 2.0, 4, "strict", 3.0, "t", "f", price, 1)
    shuttles = spark.createDataFrame(
        [s(1, "$1,000,000.0"), s(2, "$1,325.0"), s(3, "TBD"), s(4, None)], SHUTTLES)
    first = {r["id"]: r["price"] for r in prepare.preprocess_shuttles(shuttles).collect()}
    every = {r["id"]: r["price"] for r in
             prepare.preprocess_shuttles(shuttles, all_separators=True).collect()}
    assert first == {1: None, 2: 1325.0, 3: None, 4: None}
    assert every == {1: 1_000_000.0, 2: 1325.0, 3: None, 4: None}
