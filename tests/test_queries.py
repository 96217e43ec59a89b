"""Laws of the named queries on the test tables: exact split sizes and
positions, fits that match a least-squares solve of the written rows,
estimates within their bounds, and streams that end where batch ends."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows
from launchbay import queries
from launchbay.operators.regression import stored_model
from launchbay.plans.audits import unparseable_shuttles
from launchbay.plans.modeling import split_sizes
from launchbay.schemas import FEATURES
from launchbay.session import run_id, work_dir
from launchbay.sources.tables import read_table
from launchbay.streaming import jobs as streaming

FOLDERS = ["sf001", "odd"]


@pytest.fixture(params=FOLDERS)
def tables(request):
    return request.getfixturevalue(request.param)


def _design(rows):
    x = np.array([[r[f] for f in FEATURES] for r in rows], dtype=float)
    y = np.array([r["price"] for r in rows], dtype=float)
    return x, y


def _lstsq(x, y):
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)
    return coef


def test_split_positions_and_sizes(spark, tables):
    split = queries.split_train_test(spark, tables)
    rows = split.collect()
    n = len(rows)
    train_n, test_n = split_sizes(n, 0.2)
    assert sorted(r["row_id"] for r in rows) == list(range(n))
    assert sum(r["split"] == "test" for r in rows) == test_n
    assert all((r["split"] == "train") == (r["row_id"] < train_n) for r in rows)
    features = queries.assemble_features(spark, tables).collect()
    assert_same_rows([tuple(r)[2:] for r in rows], features)


def _positions_by_row(rows):
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r)[2:], set()).add(r["row_id"])
    return groups


def test_split_does_not_depend_on_partitioning(spark, sf001):
    first = queries.split_train_test(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = queries.split_train_test(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    # Identical rows are interchangeable, so compare the set of positions
    # each distinct row receives.
    assert _positions_by_row(first) == _positions_by_row(again)


def test_seeded_shuffle_is_a_permutation_of_the_model_input(spark, tables):
    shuffled = queries.seeded_shuffle(spark, tables)
    rows = shuffled.collect()
    assert sorted(r["row_id"] for r in rows) == list(range(len(rows)))
    model_input = queries.model_input_frame(spark, tables).collect()
    assert_same_rows([tuple(r)[1:] for r in rows], model_input)


def test_fit_matches_least_squares_of_written_training_rows(spark, sf001):
    coefficients = {r["term"]: r["coefficient"]
                    for r in queries.fit_price_regression(spark, sf001).collect()}
    out = queries.latest_output(spark, sf001, "fit_price_regression")
    train = spark.read.parquet(out + "/X_train").join(spark.read.parquet(out + "/y_train"),
                                                      "row_id").collect()
    coef = _lstsq(*_design(train))
    assert coefficients["intercept"] == pytest.approx(coef[0], rel=1e-7)
    for name, c in zip(FEATURES, coef[1:]):
        assert coefficients[name] == pytest.approx(c, rel=1e-6, abs=1e-7)


def test_predictions_and_metrics_follow_from_written_rows(spark, sf001):
    predicted = queries.predict_price(spark, sf001).collect()
    out = queries.latest_output(spark, sf001, "predict_price")
    x_test = {r["row_id"]: r for r in spark.read.parquet(out + "/X_test").collect()}
    n = len(predicted) + spark.read.parquet(out + "/X_train").count()
    train_n, _ = split_sizes(n, 0.2)
    assert sorted(r["row_id"] for r in predicted) == list(range(train_n, n))
    coefficients = {r["term"]: r["coefficient"]
                    for r in queries.fit_price_regression(spark, sf001).collect()}
    for r in predicted[:200]:
        x = x_test[r["row_id"]]
        expected = coefficients["intercept"] + sum(coefficients[f] * x[f] for f in FEATURES)
        assert r["prediction"] == pytest.approx(expected, rel=1e-9)
    metrics = queries.evaluate_regression(spark, sf001).first()
    y = np.array([r["price"] for r in predicted])
    p = np.array([r["prediction"] for r in predicted])
    assert metrics["r2_score"] == pytest.approx(
        1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-9)
    assert metrics["mae"] == pytest.approx(np.abs(y - p).mean(), rel=1e-9)
    assert metrics["max_error"] == pytest.approx(np.abs(y - p).max(), rel=1e-9)


def test_all_rows_fit_and_residuals(spark, tables):
    rows = queries.assemble_features(spark, tables).collect()
    x, y = _design(rows)
    coef = _lstsq(x, y)
    got = {r["term"]: r["coefficient"]
           for r in queries.fit_price_regression_all_rows(spark, tables).collect()}
    assert [got["intercept"]] + [got[f] for f in FEATURES] == pytest.approx(list(coef), rel=1e-6)
    p = coef[0] + x @ coef[1:]
    metrics = queries.residual_metrics_all_rows(spark, tables).first()
    assert metrics["mae"] == pytest.approx(np.abs(y - p).mean(), rel=1e-8)
    assert metrics["max_error"] == pytest.approx(np.abs(y - p).max(), rel=1e-8)
    iterative = {r["term"]: r["coefficient"]
                 for r in queries.fit_price_regression_iterative(spark, tables).collect()}
    for term, exact in got.items():
        assert abs(iterative[term] - exact) <= 1e-4 * max(1.0, abs(exact))


def test_error_by_shuttle_type_sums_to_all_rows(spark, sf001):
    groups = queries.error_by_shuttle_type(spark, sf001).collect()
    total = queries.model_input_frame(spark, sf001).count()
    assert sum(r["rows"] for r in groups) == total
    overall = queries.residual_metrics_all_rows(spark, sf001).first()
    assert max(r["max_error"] for r in groups) == pytest.approx(overall["max_error"])


def test_heavy_hitters_within_bounds(spark, tables):
    reviews = read_table(spark, tables, "reviews").filter(F.col("shuttle_id").isNotNull())
    n = reviews.count()
    exact = {r["shuttle_id"]: r["count"] for r in reviews.groupBy("shuttle_id").count().collect()}
    got = {r["shuttle_id"]: r["reviews"]
           for r in queries.approx_review_heavy_hitters(spark, tables).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
    for key, estimate in got.items():
        assert abs(estimate - exact[key]) <= 0.001 * n


def test_distinct_estimates_within_two_percent(spark, tables):
    reviews = read_table(spark, tables, "reviews").select("shuttle_id").dropna().distinct()
    listed = read_table(spark, tables, "shuttles").select(F.col("id").alias("shuttle_id")).dropna()
    reviewed = reviews.count()
    matched = reviews.join(listed.distinct(), "shuttle_id").count()
    got = queries.approx_distinct_reviewed_shuttles(spark, tables).first()
    assert got["reviewed"] == pytest.approx(reviewed, rel=0.02)
    assert got["matched"] == pytest.approx(matched, rel=0.02)


def test_approx_capacity_within_one_percent(spark, tables):
    exact = {r[0]: r[1] for r in queries.capacity_by_shuttle_type(spark, tables).collect()}
    got = {r[0]: r[1] for r in queries.approx_capacity_by_shuttle_type(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for key, mean in exact.items():
        assert (got[key] is None and mean is None) or got[key] == pytest.approx(mean, rel=0.01)


def test_join_loss_stages_match_real_joins(spark, tables):
    stages = {r["stage"]: r["rows"] for r in queries.join_loss_report(spark, tables).collect()}
    assert stages["shuttles_reviews"] == queries.join_reviews(spark, tables).count()
    assert stages["with_companies"] == queries.join_companies(spark, tables).count()
    assert stages["complete"] == queries.model_input_frame(spark, tables).count()
    fanout = queries.review_fanout_by_shuttle(spark, tables)
    assert fanout.agg(F.sum("join_rows")).first()[0] == stages["shuttles_reviews"]
    orphans = fanout.filter(F.col("shuttle_rows") == 0).agg(F.sum("reviews")).first()[0] or 0
    assert orphans == stages["orphan_reviews"]


def test_score_model_input_covers_every_row(spark, sf001):
    scored = queries.score_model_input(spark, sf001).collect()
    assert sorted(r["row_id"] for r in scored) == list(range(len(scored)))
    coefficients = {r["term"]: r["coefficient"]
                    for r in queries.fit_price_regression(spark, sf001).collect()}
    split = {r["row_id"]: r for r in queries.split_train_test(spark, sf001).collect()}
    for r in scored[:200]:
        x = split[r["row_id"]]
        expected = coefficients["intercept"] + sum(coefficients[f] * x[f] for f in FEATURES)
        assert r["prediction"] == pytest.approx(expected, rel=1e-9)
        assert r["split"] == x["split"] and r["price"] == x["price"]


@pytest.mark.parametrize("stream,batch", [
    ("stream_capacity_means", "capacity_by_shuttle_type"),
    ("stream_confusion_counts", "confusion_matrix"),
    ("stream_confusion_counts_deduplicated", "confusion_matrix_deduplicated"),
    ("stream_model_input", "model_input_frame"),
    ("stream_screening_delivery_lag", "screening_delivery_lag"),
])
def test_streams_end_where_batch_ends(spark, tables, stream, batch):
    assert_same_rows(getattr(queries, stream)(spark, tables).collect(),
                     getattr(queries, batch)(spark, tables).collect())


@pytest.mark.parametrize("stream,batch,table,order", [
    ("stream_capacity_means", "capacity_by_shuttle_type", "shuttles", "id"),
    ("stream_confusion_counts", "confusion_matrix", "screenings", "received_at"),
    ("stream_confusion_counts_deduplicated", "confusion_matrix_deduplicated", "screenings", "received_at"),
    ("stream_model_input", "model_input_frame", "reviews", "shuttle_id"),
    ("stream_screening_delivery_lag", "screening_delivery_lag", "screenings", "received_at"),
    ("stream_unparseable_prices", "unparseable_prices", "shuttles", "id"),
])
def test_streams_resume_with_the_files_that_landed_since(spark, odd, tmp_path, stream, batch, table, order):
    folder = str(tmp_path)
    for name in ("companies", "shuttles"):
        if name != table:
            read_table(spark, odd, name).write.parquet(f"{folder}/{name}.parquet")
    rows = read_table(spark, odd, table)
    middle = rows.agg(F.percentile_approx(F.col(order), 0.5)).first()[0]
    early = F.coalesce(F.col(order) <= F.lit(middle), F.lit(False))
    for part in (early, ~early):
        rows.where(part).write.mode("append").parquet(f"{folder}/{table}.parquet")
        result = getattr(queries, stream)(spark, folder)
    if batch == "unparseable_prices":
        expected = unparseable_shuttles(read_table(spark, folder, "shuttles"))
    else:
        expected = getattr(queries, batch)(spark, folder)
    assert_same_rows(result.collect(), expected.collect())


def test_salted_model_input_stream_matches_batch(spark, tables):
    base = work_dir(spark, "tests", run_id())
    static = queries._static_side(spark, tables, base + "/static")
    busiest = (read_table(spark, tables, "reviews").filter(F.col("shuttle_id").isNotNull())
               .groupBy("shuttle_id").count().orderBy(F.desc("count"), "shuttle_id")
               .limit(3).collect())
    salts = {r["shuttle_id"]: 4 for r in busiest}
    rows = streaming.model_input_updates(streaming.table_stream(spark, tables, "reviews"),
                                         static, salts)
    streaming.run_to_end(streaming.start_append(rows, base + "/out", base + "/checkpoint"))
    assert_same_rows(spark.read.parquet(base + "/out").collect(),
                     queries.model_input_frame(spark, tables).collect())


def test_price_stream_matches_batch_scoring(spark, tables):
    streamed = queries.stream_price_scoring(spark, tables).collect()
    rows = queries.model_input_frame(spark, tables)
    coefficients = {r["term"]: r["coefficient"]
                    for r in queries.fit_price_regression_all_rows(spark, tables).collect()}
    pred = F.lit(coefficients["intercept"])
    for f in FEATURES:
        pred = pred + F.lit(coefficients[f]) * F.col(f).cast("double")
    batch = rows.select("company_id", "shuttle_type", "price", pred.alias("prediction")).collect()
    assert_same_rows(streamed, batch)


def test_late_reviews_are_scored_by_the_first_model(spark, odd, tmp_path):
    folder = str(tmp_path)
    for name in ("companies", "shuttles"):
        read_table(spark, odd, name).write.parquet(f"{folder}/{name}.parquet")
    reviews, late = read_table(spark, odd, "reviews"), F.col("number_of_reviews") % 2 == 0
    reviews.where(~late).write.parquet(f"{folder}/reviews.parquet")
    first = queries.fit_price_regression_all_rows(spark, folder)
    model = stored_model(first)
    queries.stream_price_scoring(spark, folder)
    reviews.where(late).write.mode("append").parquet(f"{folder}/reviews.parquet")
    expected = queries.model_input_frame(spark, folder).select("company_id", "shuttle_type", "price", model.prediction())
    assert_same_rows(queries.stream_price_scoring(spark, folder).collect(), expected.collect())


def test_quarantine_stream_matches_batch(spark, tables):
    streamed = queries.stream_unparseable_prices(spark, tables).collect()
    shuttles = read_table(spark, tables, "shuttles")
    assert_same_rows(streamed, unparseable_shuttles(shuttles).collect())


def test_split_balance_matches_the_written_split(spark, tables):
    report = {r["column_name"]: r for r in queries.split_balance_report(spark, tables).collect()}
    rows = queries.split_train_test(spark, tables).collect()
    for column in (*FEATURES, "price"):
        sides = {side: np.array([float(r[column]) for r in rows if r["split"] == side])
                 for side in ("train", "test")}
        got = report[column]
        assert got["train_rows"] == len(sides["train"])
        assert got["test_rows"] == len(sides["test"])
        for side in ("train", "test"):
            assert got[f"{side}_mean"] == pytest.approx(sides[side].mean(), rel=1e-9)
            assert got[f"{side}_sd"] == pytest.approx(sides[side].std(), rel=1e-9, abs=1e-12)
        pooled = np.sqrt((sides["train"].std() ** 2 + sides["test"].std() ** 2) / 2)
        if pooled > 0:
            expected = (sides["train"].mean() - sides["test"].mean()) / pooled
            assert got["std_mean_diff"] == pytest.approx(expected, rel=1e-6, abs=1e-9)
        else:
            assert np.isnan(got["std_mean_diff"])


def test_price_outliers_match_a_direct_solve(spark, tables):
    model_input = queries.model_input_frame(spark, tables, keep_shuttle_id=True).collect()
    x, y = _design(model_input)
    coef = _lstsq(x, y)
    err = np.abs(y - np.column_stack([np.ones(len(x)), x]) @ coef)
    threshold = 3.0 * err.mean()
    # Rows within rounding distance of the threshold may fall either way.
    clear = np.abs(err - threshold) > 1e-6 * threshold
    expected = sorted((r["shuttle_id"], r["company_id"], r["price"])
                      for r, e, c in zip(model_input, err, clear) if c and e > threshold)
    report = queries.price_outlier_report(spark, tables).collect()
    near = {(r["shuttle_id"], r["company_id"], r["price"])
            for r, c in zip(model_input, clear) if not c}
    got = sorted((r["shuttle_id"], r["company_id"], r["price"]) for r in report
                 if (r["shuttle_id"], r["company_id"], r["price"]) not in near)
    assert got == expected
    assert all(r["error_ratio"] > 3.0 for r in report)
    assert all(r["abs_error"] == pytest.approx(abs(r["price"] - r["prediction"])) for r in report)


def test_metrics_by_split_follow_from_written_rows(spark, sf001):
    by_side = {r["split"]: r for r in queries.evaluate_regression_by_split(spark, sf001).collect()}
    out = queries.latest_output(spark, sf001, "evaluate_regression_by_split")
    coefficients = {r["term"]: r["coefficient"]
                    for r in queries.fit_price_regression(spark, sf001).collect()}
    w = np.array([coefficients["intercept"]] + [coefficients[f] for f in FEATURES])
    for side in ("train", "test"):
        rows = spark.read.parquet(f"{out}/X_{side}").join(
            spark.read.parquet(f"{out}/y_{side}"), "row_id").collect()
        x, y = _design(rows)
        p = np.column_stack([np.ones(len(x)), x]) @ w
        got = by_side[side]
        assert got["rows"] == len(rows)
        assert got["r2_score"] == pytest.approx(
            1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-6)
        assert got["mae"] == pytest.approx(np.abs(y - p).mean(), rel=1e-6)
        assert got["max_error"] == pytest.approx(np.abs(y - p).max(), rel=1e-6)
    test_metrics = queries.evaluate_regression(spark, sf001).first()
    assert by_side["test"]["r2_score"] == pytest.approx(test_metrics["r2_score"], rel=1e-9)


def test_delivery_lag_stream_updates_across_batches(spark, tables):
    base = work_dir(spark, "tests", run_id())
    read_table(spark, tables, "screenings").repartition(4).write.parquet(base + "/landing")
    stream = streaming.table_stream(spark, base + "/landing", "screenings",
                                    pattern="part-*.parquet", max_files_per_trigger=1)
    streaming.run_delivery_lag(stream, base + "/out", base + "/checkpoint")
    assert spark.read.parquet(base + "/out").select("batch_id").distinct().count() >= 2
    assert_same_rows(streaming.read_delivery_lag(spark, base + "/out").collect(),
                     queries.screening_delivery_lag(spark, tables).collect())


def test_feature_variance_matches_the_rows(spark, tables):
    report = queries.feature_variance_check(spark, tables).collect()
    rows = queries.model_input_frame(spark, tables).collect()
    assert {r["feature"] for r in report} == {*FEATURES, "moon_clearance_complete"}
    for r in report:
        values = np.array([float(row[r["feature"]]) for row in rows])
        assert r["distinct_values"] == len(set(values)) and r["constant"] == (len(set(values)) <= 1)
        assert r["variance"] == pytest.approx(values.var(), rel=1e-9, abs=1e-12)
