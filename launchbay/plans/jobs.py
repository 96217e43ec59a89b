"""End-to-end jobs: prepare, model, report, all three in order, and refitting.

Every run writes its tables into a new folder and then publishes them together
(``launchbay.sources.releases``), so readers never see a half-written or mixed
set. ``read_output`` reads the current table of a name::

    preprocessed_companies  preprocessed_shuttles  model_input_table
    X_train  X_test  y_train  y_test  coefficients  metrics
    capacity  capacity_chart  capacity_chart_document  confusion_matrix

``full_job(resume=True)`` reuses the stages that a stopped run had finished, if
they were made from the same input files, parameters and earlier stages.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchbay.operators.metrics import compared_regression_metrics
from launchbay.plans import modeling, prepare, reports
from launchbay.schemas import (
    COMPANIES,
    FEATURES,
    LABEL,
    REVIEWS,
    SCREENINGS,
    SEED,
    SHUTTLES,
    TEST_SIZE,
)
from launchbay.session import materialize, temporary_tables
from launchbay.sources import releases, sinks
from launchbay.sources.csv import read_csv_export
from launchbay.sources.workbooks import read_workbooks

PREPARE_OUTPUTS = ("preprocessed_companies", "preprocessed_shuttles", "model_input_table")
MODEL_OUTPUTS = ("X_train", "X_test", "y_train", "y_test", "coefficients", "metrics")
REPORT_OUTPUTS = ("capacity", "capacity_chart", "capacity_chart_document", "confusion_matrix")

#: The tables of ``full_job`` (chart documents and coefficients aside).
TABLE_OUTPUTS = ("preprocessed_companies", "preprocessed_shuttles", "model_input_table",
                 "X_train", "y_train", "X_test", "y_test", "metrics", "capacity",
                 "confusion_matrix")

FORMATS = {"capacity_chart": "json", "capacity_chart_document": "text", "confusion_matrix": "json"}

#: One company in so many is held out when a model is refitted.
HELD_OUT_OF = 5
#: How much more of the variance a refitted model must explain to be published.
LEAST_GAIN = 1e-9


@dataclass(frozen=True)
class RawInputs:
    """Where the raw exports live."""
    companies_csv: str
    reviews_csv: str
    shuttle_workbooks: str
    screenings: str
    screenings_format: str = "parquet"


class Export(NamedTuple):
    """The raw tables of one export."""
    companies: DataFrame
    shuttles: DataFrame
    reviews: DataFrame


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The table that the jobs last published under ``name``."""
    return releases.read(spark, out_dir, name, FORMATS.get(name, "parquet"))


def _published(spark: SparkSession, out_dir: str, label: str, write: Callable[[str], Sequence[str]]) -> None:
    """Let ``write`` fill a new folder, then publish the tables that it names."""
    folder = releases.new_folder(label)
    names = write(f"{out_dir.rstrip('/')}/{folder}")
    releases.publish(spark, out_dir, dict.fromkeys(names, folder))


def _write_shuttles(spark: SparkSession, workbooks: str, folder: str) -> Sequence[str]:
    sinks.write_table(prepare.preprocess_shuttles(read_workbooks(spark, workbooks, SHUTTLES)), f"{folder}/preprocessed_shuttles")
    return ["preprocessed_shuttles"]


def _write_prepared(spark: SparkSession, inputs: RawInputs, folder: str) -> Sequence[str]:
    """The cleaned tables are written first and the join reads them back, so
    the join starts from compact parquet instead of re-parsing workbooks.
    The reviews export is parsed once into a staged parquet table: the join
    reads it twice (counting hot keys for salting, then the join itself), and
    parquet serves each from only the columns it uses.
    """
    companies = read_csv_export(spark, inputs.companies_csv, COMPANIES, multi_line=True)
    with temporary_tables(spark):
        reviews = materialize(read_csv_export(spark, inputs.reviews_csv, REVIEWS, strict=True, multi_line=False), "reviews")
        sinks.write_table(prepare.preprocess_companies(companies), f"{folder}/preprocessed_companies")
        _write_shuttles(spark, inputs.shuttle_workbooks, folder)
        sinks.write_table(prepare.model_input_table(
            spark.read.parquet(f"{folder}/preprocessed_shuttles"),
            spark.read.parquet(f"{folder}/preprocessed_companies"), reviews), f"{folder}/model_input_table")
    return PREPARE_OUTPUTS


def _write_model(spark: SparkSession, model_input: DataFrame, folder: str, seed: int, test_size: float,
                 features: Sequence[str]) -> Sequence[str]:
    """The split rows are stored once, and the four tables are written from
    them, so fitting and scoring read exactly the written rows without
    joining X and y back together."""
    with temporary_tables(spark):
        split = modeling.split_train_test(model_input, seed=seed, test_size=test_size, features=features)
        for name, table in modeling.split_tables(split, features).items():
            sinks.write_table(table, f"{folder}/{name}")
        model = modeling.fit_price_model(split.train(), features, LABEL)
        sinks.write_table(model.coefficients(spark), f"{folder}/coefficients")
        sinks.write_table(modeling.evaluate(modeling.score(split.test(), model)), f"{folder}/metrics")
    return MODEL_OUTPUTS


def _write_reports(spark: SparkSession, shuttles: DataFrame, screenings: DataFrame, folder: str) -> Sequence[str]:
    """One chart as JSON data and one as a serialised figure document."""
    sinks.write_table(reports.capacity_by_shuttle_type(shuttles), f"{folder}/capacity")
    series = reports.capacity_series(spark.read.parquet(f"{folder}/capacity"))
    sinks.write_json_lines(series.select(F.lit("bar").alias("type"), "x", "y"), f"{folder}/capacity_chart")
    sinks.write_text(reports.capacity_chart_json(series), f"{folder}/capacity_chart_document")
    sinks.write_json_lines(reports.screening_confusion_matrix(screenings), f"{folder}/confusion_matrix")
    return REPORT_OUTPUTS


def publish_shuttles(spark: SparkSession, workbooks: str, out_dir: str) -> None:
    """Load and clean the shuttle workbooks, all that the reports need."""
    _published(spark, out_dir, "shuttles", lambda folder: _write_shuttles(spark, workbooks, folder))


def prepare_job(spark: SparkSession, inputs: RawInputs, out_dir: str) -> DataFrame:
    """Load and clean the raw files, join them, publish three tables."""
    _published(spark, out_dir, "prepare", lambda folder: _write_prepared(spark, inputs, folder))
    return read_output(spark, out_dir, "model_input_table")


def model_job(spark: SparkSession, out_dir: str, seed: int = SEED,
              test_size: float = TEST_SIZE, features: Sequence[str] = FEATURES) -> DataFrame:
    """Split the model input table, fit on training rows, score test rows.

    Publishes the four split tables (``row_id`` plus features, or plus price),
    the fitted ``coefficients`` and the one-row ``metrics`` table. A
    rank-deficient training matrix raises before anything is published.
    """
    model_input = read_output(spark, out_dir, "model_input_table")
    _published(spark, out_dir, "model", lambda folder: _write_model(spark, model_input, folder, seed, test_size, features))
    return read_output(spark, out_dir, "metrics")


def report_job(spark: SparkSession, screenings: DataFrame, out_dir: str) -> DataFrame:
    """Capacity per shuttle type (table and two chart documents) and the
    screening confusion matrix, from the cleaned shuttles."""
    shuttles = read_output(spark, out_dir, "preprocessed_shuttles")
    _published(spark, out_dir, "report", lambda folder: _write_reports(spark, shuttles, screenings, folder))
    return read_output(spark, out_dir, "capacity")


def read_screenings(spark: SparkSession, inputs: RawInputs) -> DataFrame:
    return spark.read.schema(SCREENINGS).format(inputs.screenings_format).load(inputs.screenings)


def _files(spark: SparkSession, *folders: str) -> str:
    """A checksum of the files' paths, sizes and times; their content isn't read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(folders))
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
    return str(files.agg(F.count("*"), F.sum("file")).first())


def full_job(spark: SparkSession, inputs: RawInputs, out_dir: str, seed: int = SEED,
             test_size: float = TEST_SIZE, resume: bool = False,
             features: Sequence[str] = FEATURES) -> DataFrame:
    """Prepare, model and report in order; returns the metrics row.

    Any stage error stops the job. All outputs are published together at the
    end, so until then readers keep those of the run before. With ``resume`` a
    finished stage of a stopped run is reused if it was made from the same
    input files and parameters, and from the same run of the stage before it.
    """
    base = out_dir.rstrip("/")
    table = lambda name: spark.read.parquet(f"{base}/{tables[name]}/{name}")
    stages = (
        ("prepare", [_files(spark, inputs.companies_csv, inputs.reviews_csv, inputs.shuttle_workbooks)],
         lambda folder: _write_prepared(spark, inputs, folder)),
        ("model", [seed, test_size, *features],
         lambda folder: _write_model(spark, table("model_input_table"), folder, seed, test_size, features)),
        ("report", [_files(spark, inputs.screenings)],
         lambda folder: _write_reports(spark, table("preprocessed_shuttles"), read_screenings(spark, inputs), folder)),
    )
    done = releases.current(spark, out_dir, "progress") if resume else {}
    tables: dict[str, str] = {}
    before = ""
    for stage, source, write in stages:
        made_from = json.dumps([source, before])
        if done.get(stage, {}).get("made_from") != made_from:
            folder = releases.new_folder(stage)
            names = write(f"{base}/{folder}")
            done[stage] = {"made_from": made_from, "folder": folder, "tables": list(names)}
            releases.publish(spark, out_dir, {stage: done[stage]}, "progress")
        before = done[stage]["folder"]
        tables |= dict.fromkeys(done[stage]["tables"], before)
    releases.publish(spark, out_dir, tables)
    return read_output(spark, out_dir, "metrics")


def output_row_counts(spark: SparkSession, out_dir: str,
                      names: tuple[str, ...] = TABLE_OUTPUTS) -> DataFrame:
    """Rows of each published output table of ``full_job``."""
    rows = [(name, read_output(spark, out_dir, name).count()) for name in names]
    return spark.createDataFrame(rows, "output string, rows bigint")


def refit_job(spark: SparkSession, old: Export, new: Export, out_dir: str,
              features: Sequence[str] = FEATURES) -> DataFrame:
    """Refit the price model on a new export and publish the better model.

    A fifth of the companies, by id, is held out of both exports. The model of
    the old export and that of the new one are fitted on the others and scored
    on the new export's rows of the companies held out. Publishes the new
    export's cleaned tables and model input table, the better model's
    ``coefficients`` and ``model_scores``, which is returned: a row for each
    model. The refitted one has to be better by more than rounding.
    """
    held_out = F.pmod("company_id", F.lit(HELD_OUT_OF)) == 0
    cleaned = lambda export: (prepare.preprocess_shuttles(export.shuttles), prepare.preprocess_companies(export.companies))
    folder = releases.new_folder("refit")
    path = f"{out_dir.rstrip('/')}/{folder}"

    written = dict(zip(("preprocessed_shuttles", "preprocessed_companies"), cleaned(new)))
    for name, table in written.items():
        sinks.write_table(table, f"{path}/{name}")
    shuttles, companies = [spark.read.parquet(f"{path}/{name}") for name in written]
    sinks.write_table(prepare.model_input_table(shuttles, companies, new.reviews), f"{path}/model_input_table")
    new_rows = spark.read.parquet(f"{path}/model_input_table")

    old_rows = prepare.model_input_table(*cleaned(old), old.reviews)
    models = {name: modeling.fit_price_model(rows.where(~held_out), features)
              for name, rows in (("current", old_rows), ("refitted", new_rows))}
    test = new_rows.where(held_out).select(LABEL, *[model.prediction().alias(name) for name, model in models.items()])
    scores = {row["prediction"]: row for row in compared_regression_metrics(test, list(models), LABEL).collect()}
    better = scores["refitted"]["r2_score"] > scores["current"]["r2_score"] + LEAST_GAIN
    best = "refitted" if better else "current"
    test_rows = test.count()
    rows = [(name, model.rows, test_rows, *scores[name][1:], name == best) for name, model in models.items()]
    sinks.write_table(spark.createDataFrame(
        rows, "model string, train_rows bigint, test_rows bigint, r2_score double, mae double, max_error double, "
              "published boolean"), f"{path}/model_scores")
    sinks.write_table(models[best].coefficients(spark), f"{path}/coefficients")
    releases.publish(spark, out_dir, dict.fromkeys([*written, "model_input_table", "model_scores", "coefficients"], folder))
    return read_output(spark, out_dir, "model_scores")
