"""The jobs' outputs: whole and matching wherever a run was stopped."""

from __future__ import annotations

import json
import math

import pytest

from launchbay.plans import jobs
from launchbay.schemas import FEATURES
from launchbay.sources import releases, sinks
from launchbay.sources.csv import write_csv_export
from launchbay.sources.tables import read_table, table_path


class Stopped(Exception):
    """Raised on purpose, in place of a lost driver."""


@pytest.fixture(scope="module")
def inputs(spark, sf0001, tmp_path_factory):
    """CSV exports of the tables; the shuttles stay parquet instead of workbooks."""
    base = tmp_path_factory.mktemp("exports")
    for name in ("companies", "reviews"):
        write_csv_export(read_table(spark, sf0001, name), f"{base}/{name}")
    return jobs.RawInputs(f"{base}/companies", f"{base}/reviews", table_path(sf0001, "shuttles"), table_path(sf0001, "screenings"))


@pytest.fixture
def stop(monkeypatch):
    """``stop(n)`` lets n tables be written and stops the job within the next;
    ``stop(None)`` lets all through."""
    monkeypatch.setattr(jobs, "read_workbooks", lambda spark, path, schema: spark.read.schema(schema).parquet(path))
    write, publish, left = sinks.write_table, releases.publish, [None]

    def counted(df, path, *args, **kwargs):
        if left[0] == 0:
            write(df.limit(1), path)
            raise Stopped(path)
        left[0] = left[0] and left[0] - 1
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(sinks, "write_table", counted)
    yield lambda n: left.__setitem__(0, n)
    assert releases.publish is publish


def check_outputs(spark, out, seed, capacity_rows=None):
    """All tables belong to one run with this seed."""
    read = lambda name: jobs.read_output(spark, out, name)
    n = read("model_input_table").count()
    x, y = {r.row_id: r for r in read("X_test").collect()}, {r.row_id: r.price for r in read("y_test").collect()}
    assert set(x) == set(y) and read("X_train").count() + len(x) == n == read("y_train").count() + len(y)
    weights = {r.term: r.coefficient for r in read("coefficients").collect()}
    errors = [abs(y[i] - weights["intercept"] - sum(weights[f] * r[f] for f in r.asDict() if f != "row_id")) for i, r in x.items()]
    metrics = read("metrics").first()
    assert metrics.mae == pytest.approx(sum(errors) / len(errors)) and metrics.max_error == pytest.approx(max(errors))
    return metrics


def test_stops_anywhere_leave_whole_outputs(spark, inputs, stop, tmp_path):
    out = str(tmp_path)
    first = jobs.full_job(spark, inputs, out).first()
    assert check_outputs(spark, out, 3) == first
    before = releases.current(spark, out)
    # Within and right after each stage; prepare writes 3 tables, model 6, report 1.
    for writes in (1, 3, 5, 9):
        seed = 10 + writes
        stop(writes)
        with pytest.raises(Stopped):
            jobs.full_job(spark, inputs, out, seed=seed)
        assert releases.current(spark, out) == before
        stop(None)
        finished = releases.current(spark, out, "progress")["prepare"]["folder"]
        metrics = jobs.full_job(spark, inputs, out, seed=seed, resume=True).first()
        assert check_outputs(spark, out, seed) == metrics != first
        after = releases.current(spark, out)
        if writes > 3:
            assert after["model_input_table"] == finished
        assert after["X_train"] != before["X_train"] and after["capacity"] != before["capacity"]
        before = after


def test_resuming_with_other_parameters_refits(spark, inputs, stop, tmp_path):
    out = str(tmp_path)
    jobs.full_job(spark, inputs, out)
    before = releases.current(spark, out)
    fewer = FEATURES[:-1]
    jobs.full_job(spark, inputs, out, resume=True, features=fewer)
    after = releases.current(spark, out)
    assert after["model_input_table"] == before["model_input_table"] and after["metrics"] != before["metrics"]
    assert jobs.read_output(spark, out, "X_test").columns == ["row_id", *fewer]
    check_outputs(spark, out, 3)
    jobs.full_job(spark, inputs, out, resume=True, features=fewer)
    assert releases.current(spark, out) == after


def test_report_files_parse(spark, sf0001, stop, tmp_path):
    out = str(tmp_path)
    shuttles = read_table(spark, sf0001, "shuttles")
    odd_type = shuttles.limit(3).selectExpr(*[f"null as {c}" if c == "shuttle_type" else c for c in shuttles.columns])
    shuttles.union(odd_type).write.parquet(f"{out}/shuttles")
    jobs.publish_shuttles(spark, f"{out}/shuttles", out)
    capacity = {r.shuttle_type: r.passenger_capacity for r in
                jobs.report_job(spark, read_table(spark, sf0001, "screenings"), out).collect()}
    assert None in capacity

    def documents(name):
        rows = spark.read.text(releases.table_path(spark, out, name)).collect()
        return [json.loads(r.value) for r in rows]

    chart, = documents("capacity_chart")
    figure, = documents("capacity_chart_document")
    for trace in (chart, figure["data"][0]):
        assert trace["type"] == "bar" and dict(zip(trace["x"], trace["y"])) == capacity
        assert trace["x"] == sorted(trace["x"], key=lambda t: (t is not None, t or ""))
    matrix = documents("confusion_matrix")
    counts = read_table(spark, sf0001, "screenings").where("y_actual in (0, 1) and y_predicted in (0, 1)").count()
    assert len(matrix) == 2 and sum(v for row in matrix for k, v in row.items() if k != "actual" and k != "y_actual") == counts


def test_refitting_publishes_the_better_model_or_none(spark, sf0001, stop, tmp_path):
    out = str(tmp_path)
    exports = [jobs.Export(*[read_table(spark, sf0001, t + e) for t in ("companies", "shuttles", "reviews")]) for e in ("", "_next")]
    weights = lambda: {r.term: r.coefficient for r in jobs.read_output(spark, out, "coefficients").collect()}
    scores = {r.model: r for r in jobs.refit_job(spark, *exports, out).collect()}
    better = scores["refitted"].r2_score > scores["current"].r2_score + 1e-9
    assert scores["refitted"].published == better != scores["current"].published
    rows = jobs.read_output(spark, out, "model_input_table")
    train = rows.where("pmod(company_id, 5) <> 0")
    assert scores["refitted"].train_rows == train.count()
    assert scores["current"].test_rows == scores["refitted"].test_rows == rows.count() - train.count()
    errors = [abs(r.price - weights()["intercept"] - sum(weights()[f] * float(r[f]) for f in FEATURES))
              for r in rows.where("pmod(company_id, 5) = 0").limit(5).collect()]
    best = scores["refitted" if better else "current"]
    assert all(math.isfinite(e) and e <= best.max_error + 1e-6 for e in errors)
    before, old = releases.current(spark, out), weights()
    for writes in range(5):
        stop(writes)
        with pytest.raises(Stopped):
            jobs.refit_job(spark, exports[1], exports[0], out)
        assert releases.current(spark, out) == before and weights() == old
    stop(None)
    back = {r.model: r for r in jobs.refit_job(spark, exports[1], exports[0], out).collect()}
    assert back["current"].train_rows == scores["refitted"].train_rows and releases.current(spark, out) != before
