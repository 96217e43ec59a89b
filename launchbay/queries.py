"""Named queries over a folder of raw tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``companies.parquet``, ``shuttles.parquet``, ``reviews.parquet`` and
``screenings.parquet``, and returns a DataFrame. Queries that publish
tables write them below the shared work folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchbay.functions.cleaning import clean_money
from launchbay.functions.features import feature_columns
from launchbay.operators.regression import fit_least_squares_iterative, stored_model
from launchbay.operators.skew import hot_key_salts
from launchbay.plans import audits, feature_choice, jobs, modeling, prepare, reports, suggestions
from launchbay.schemas import FEATURES, LABEL, OUTLIER_MULTIPLE, SEED, TEST_SIZE
from launchbay.session import materialize, run_id, tables_key, work_dir
from launchbay.sources import sinks
from launchbay.sources.tables import read_table
from launchbay.streaming import jobs as streaming


def output_dir(spark: SparkSession, tables_dir: str, query: str) -> str:
    """A new folder for the tables that one run of a query publishes, so
    that earlier results stay readable."""
    return work_dir(spark, "outputs", tables_key(tables_dir), query, f"{time.time_ns():020d}-{run_id()}")


def latest_output(spark: SparkSession, tables_dir: str, query: str) -> str:
    """The folder of the query's last run."""
    return sinks.last_folder(spark, work_dir(spark, "outputs", tables_key(tables_dir), query))


def _publish(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    sinks.write_table(df, path)
    return spark.read.parquet(path)


# --- cleaning -------------------------------------------------------------

def preprocess_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every companies row with the approval flag and rating cleaned;
    written as ``preprocessed_companies``."""
    cleaned = prepare.preprocess_companies(read_table(spark, tables_dir, "companies"))
    path = output_dir(spark, tables_dir, "preprocess_companies") + "/preprocessed_companies"
    return _publish(spark, cleaned, path)


def preprocess_shuttles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shuttles row with both check flags and the price cleaned;
    written as ``preprocessed_shuttles``."""
    cleaned = prepare.preprocess_shuttles(read_table(spark, tables_dir, "shuttles"))
    path = output_dir(spark, tables_dir, "preprocess_shuttles") + "/preprocessed_shuttles"
    return _publish(spark, cleaned, path)


def clean_flag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of flag cleaning: raw text, boolean and rows per flag column."""
    return audits.clean_flag_values(read_table(spark, tables_dir, "companies"),
                                    read_table(spark, tables_dir, "shuttles"))


def clean_percentage_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of rating cleaning: raw text, fraction and rows."""
    return audits.clean_percentage_values(read_table(spark, tables_dir, "companies"))


def clean_money_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of price cleaning: raw text, number and rows."""
    return audits.clean_money_values(read_table(spark, tables_dir, "shuttles"))


def clean_money_all_separators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices read with every thousands separator removed, per shuttles row."""
    return audits.clean_money_all_separators(read_table(spark, tables_dir, "shuttles"))


def raw_input_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and failing texts per cleaned raw column."""
    return audits.raw_input_validation(read_table(spark, tables_dir, "companies"),
                                       read_table(spark, tables_dir, "shuttles"))


def unparseable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing rating and price texts with their rows and ids; the failing
    rows themselves are written unchanged to ``quarantined_companies`` and
    ``quarantined_shuttles``."""
    companies = read_table(spark, tables_dir, "companies")
    shuttles = read_table(spark, tables_dir, "shuttles")
    out = output_dir(spark, tables_dir, "unparseable_values")
    sinks.write_table(audits.unparseable_companies(companies), out + "/quarantined_companies")
    sinks.write_table(audits.unparseable_shuttles(shuttles), out + "/quarantined_shuttles")
    return audits.unparseable_values(companies, shuttles)


def shuttle_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw shuttle type spellings, their normalised form, rows, and the
    number of spellings per normalised form."""
    return audits.shuttle_type_variants(read_table(spark, tables_dir, "shuttles"))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company and shuttle ids listed more than once, with distinct variants."""
    return audits.duplicate_key_report(read_table(spark, tables_dir, "companies"),
                                       read_table(spark, tables_dir, "shuttles"))


def review_fanout_by_shuttle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, matching shuttle rows and join rows per reviewed shuttle id."""
    return audits.review_fanout_by_shuttle(read_table(spark, tables_dir, "shuttles"),
                                           read_table(spark, tables_dir, "reviews"))


def company_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company id: company rows, listed, priced, complete and reviewed
    shuttles, and the model input rows it ends up with."""
    return audits.company_coverage(read_table(spark, tables_dir, "companies"),
                                   read_table(spark, tables_dir, "shuttles"),
                                   read_table(spark, tables_dir, "reviews"))


def null_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the cleaned join, joined rows with a null there."""
    return audits.null_drop_report(read_table(spark, tables_dir, "companies"),
                                   read_table(spark, tables_dir, "shuttles"),
                                   read_table(spark, tables_dir, "reviews"))


def price_cleaning_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company id: model input rows when prices drop only the first
    thousands separator and when they drop every one, and the rows the
    second rule adds and removes (prices of a million or more parse).

    The join runs once, carrying the price under both rules."""
    raw = read_table(spark, tables_dir, "shuttles")
    shuttles = prepare.preprocess_shuttles(
        raw.withColumn("_price_every", clean_money("price", all_separators=True)))
    companies = prepare.preprocess_companies(read_table(spark, tables_dir, "companies"))
    joined = prepare.join_companies(shuttles, read_table(spark, tables_dir, "reviews"),
                                    companies, extra_shuttle_columns=["_price_every"])
    complete = joined.filter(prepare.no_nulls(
        [c for c in prepare.JOINED_COLUMNS if c != LABEL]))
    return audits.price_rule_changes(complete, LABEL, "_price_every")


def join_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each stage of building the model input table."""
    return audits.join_loss_report(read_table(spark, tables_dir, "companies"),
                                   read_table(spark, tables_dir, "shuttles"),
                                   read_table(spark, tables_dir, "reviews"))


# --- joins ----------------------------------------------------------------

def join_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw shuttles inner-joined to their reviews, every match kept."""
    return prepare.join_reviews(read_table(spark, tables_dir, "shuttles"),
                                read_table(spark, tables_dir, "reviews"))


def join_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw shuttle-review pairs joined to their company, before null drop."""
    return prepare.join_companies(read_table(spark, tables_dir, "shuttles"),
                                  read_table(spark, tables_dir, "reviews"),
                                  read_table(spark, tables_dir, "companies"))


def model_input_frame(spark: SparkSession, tables_dir: str,
                      keep_shuttle_id: bool = False, export: str = "") -> DataFrame:
    """The model input table as a lazy DataFrame over the raw tables
    (with the shuttle id first when ``keep_shuttle_id``). With ``_next`` as
    ``export`` it is that of the next export."""
    companies, shuttles, reviews = [
        read_table(spark, tables_dir, name + export) for name in ("companies", "shuttles", "reviews")]
    return prepare.model_input_table(prepare.preprocess_shuttles(shuttles), prepare.preprocess_companies(companies),
                                     reviews, keep_shuttle_id=keep_shuttle_id)


def model_input_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows of cleaned shuttles ⋈ reviews ⋈ companies; written as
    ``model_input_table``."""
    path = output_dir(spark, tables_dir, "model_input_table") + "/model_input_table"
    return _publish(spark, model_input_frame(spark, tables_dir), path)


def model_input_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company, model input rows of this export and of the next one, and
    the rows that the next one adds and removes."""
    changes = audits.model_input_changes(*[model_input_frame(spark, tables_dir, export=e) for e in ("", "_next")])
    return changes.withColumnsRenamed({"rows_added": "added", "rows_removed": "removed"})


# --- reports --------------------------------------------------------------

def capacity_by_shuttle_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean passenger capacity per exact shuttle type over all shuttles."""
    return reports.capacity_by_shuttle_type(read_table(spark, tables_dir, "shuttles"))


def capacity_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capacity report as one row of aligned category and mean lists."""
    return reports.capacity_series(capacity_by_shuttle_type(spark, tables_dir))


def capacity_series_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capacity bar chart as a JSON document, also written as text."""
    figure = reports.capacity_chart_json(capacity_series(spark, tables_dir))
    path = output_dir(spark, tables_dir, "capacity_series_json") + "/capacity_chart"
    sinks.write_text(figure, path)
    return spark.read.text(path).withColumnRenamed("value", "figure")


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screening results counted per (actual, predicted) pair, sorted."""
    return reports.screening_confusion_counts(read_table(spark, tables_dir, "screenings"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 2 x 2 matrix of screening results; copies count each time."""
    return reports.screening_confusion_matrix(read_table(spark, tables_dir, "screenings"))


def confusion_matrix_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 2 x 2 matrix counting each screening once."""
    return reports.deduplicated_confusion_matrix(read_table(spark, tables_dir, "screenings"))


def confusion_matrix_with_undecided(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 3 x 3 matrix over labels 0, 1 and the undecided forecast 2."""
    return reports.screening_confusion_matrix(read_table(spark, tables_dir, "screenings"),
                                              labels=(0, 1, 2))


def screening_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC inspection day and whole days of delivery delay: delivered
    screening rows and their share of the day."""
    return reports.screening_delivery_lag(read_table(spark, tables_dir, "screenings"))


def daily_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC inspection day, the four cells of distinct screenings."""
    return reports.daily_confusion_counts(read_table(spark, tables_dir, "screenings"))


# --- price model ----------------------------------------------------------

def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven price features as doubles and the price, per model input row."""
    return modeling.assemble_features(model_input_frame(spark, tables_dir))


def split_sizes(spark: SparkSession, tables_dir: str, test_size: float = TEST_SIZE) -> DataFrame:
    """``n, train_n, test_n`` of the price-model split, before any row moves."""
    n = model_input_frame(spark, tables_dir).count()
    train_n, test_n = modeling.split_sizes(n, test_size)
    return spark.createDataFrame([(n, train_n, test_n)], "n bigint, train_n bigint, test_n bigint")


def seeded_shuffle(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Every model input row with a seeded, partition-independent ``row_id``."""
    positioned, _ = modeling.seeded_shuffle(model_input_frame(spark, tables_dir), seed)
    return positioned


def _split(spark: SparkSession, tables_dir: str, query: str) -> tuple[modeling.Split, str]:
    split = modeling.split_train_test(model_input_frame(spark, tables_dir))
    out = output_dir(spark, tables_dir, query)
    for name, table in modeling.split_tables(split).items():
        sinks.write_table(table, f"{out}/{name}")
    return split, out


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input rows with ``row_id`` and ``train``/``test`` side (seed 3,
    test size 0.2); also writes ``X_train``, ``X_test``, ``y_train``, ``y_test``."""
    split, _ = _split(spark, tables_dir, "split_train_test")
    return split.rows


def _fitted(spark: SparkSession, tables_dir: str, query: str):
    split, out = _split(spark, tables_dir, query)
    return split, modeling.fit_price_model(split.train()), out


def fit_price_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares weights fitted on the written training rows; fails on
    rank-deficient features."""
    _, model, _ = _fitted(spark, tables_dir, "fit_price_regression")
    return model.coefficients(spark)


def predict_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, price, prediction`` for every test row."""
    split, model, _ = _fitted(spark, tables_dir, "predict_price")
    return modeling.score(split.test(), model).select("row_id", LABEL, "prediction")


def evaluate_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R², MAE and max error of the price model on the test rows; written
    as ``metrics``."""
    split, model, out = _fitted(spark, tables_dir, "evaluate_regression")
    metrics = modeling.evaluate(modeling.score(split.test(), model))
    return _publish(spark, metrics, f"{out}/metrics")


def evaluate_regression_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R², MAE and max error of the training-row price model on each side of
    the split: the train side is its in-sample fit, the test side the
    held-out one, so a gap between them shows over-fitting."""
    split, model, _ = _fitted(spark, tables_dir, "evaluate_regression_by_split")
    return modeling.error_by_group(modeling.score(split.rows, model), "split")


def score_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model input row scored by the training-row model; written as
    ``scored_model_input``."""
    split, model, out = _fitted(spark, tables_dir, "score_model_input")
    scored = modeling.score(split.rows, model).select("row_id", "split", LABEL, "prediction")
    return _publish(spark, scored, f"{out}/scored_model_input")


def _model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuttle and company ids, shuttle type, the seven features and price of
    every model input row, written once to the shared folder: the queries
    below read it two or more times (fit, then score; or every solver
    iteration), and the joins behind it should run only once."""
    model_input = model_input_frame(spark, tables_dir, keep_shuttle_id=True)
    rows = model_input.select("shuttle_id", "company_id", "shuttle_type",
                              *feature_columns(FEATURES),
                              F.col(LABEL).cast("double").alias(LABEL))
    return materialize(rows, "model_rows")


def _all_rows_model(spark: SparkSession, tables_dir: str):
    rows = _model_rows(spark, tables_dir)
    return rows, modeling.fit_price_model(rows)


def fit_price_regression_all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares weights fitted on every model input row."""
    rows = modeling.assemble_features(model_input_frame(spark, tables_dir))
    return modeling.fit_price_model(rows).coefficients(spark)


def fit_price_regression_iterative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-rows weights reached by MLlib's L-BFGS, with its iterations."""
    rows = _model_rows(spark, tables_dir)
    model = fit_least_squares_iterative(rows, FEATURES, LABEL)
    return (model.coefficients(spark)
            .withColumn("iterations", F.lit(model.iterations).cast("int")))


def residual_metrics_all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample R², MAE and max error of the all-rows model."""
    rows, model = _all_rows_model(spark, tables_dir)
    return modeling.evaluate(modeling.score(rows, model))


def error_by_shuttle_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The all-rows model's errors per exact shuttle type."""
    rows, model = _all_rows_model(spark, tables_dir)
    return modeling.error_by_group(modeling.score(rows, model), "shuttle_type")


def split_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model feature and the price: rows, mean and spread on the train
    and test sides of the seeded split, and their standardised difference."""
    split = modeling.split_train_test(model_input_frame(spark, tables_dir))
    return modeling.split_balance(split)


def price_outlier_report(spark: SparkSession, tables_dir: str,
                         multiple: float = OUTLIER_MULTIPLE) -> DataFrame:
    """Model input rows the all-rows price model misses by more than
    ``multiple`` times its mean absolute error, with the shuttle and company
    ids to review them by."""
    rows, model = _all_rows_model(spark, tables_dir)
    return (modeling.price_outliers(modeling.score(rows, model), multiple)
            .select("shuttle_id", "company_id", "shuttle_type", LABEL, "prediction",
                    "abs_error", "error_ratio"))


def feature_variance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values and variance of each candidate feature; constants flagged."""
    return modeling.feature_variance_check(model_input_frame(spark, tables_dir))


def compare_price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price model's quality on companies it was not fitted on, with each
    feature left out or another column added."""
    return feature_choice.compare_features(model_input_frame(spark, tables_dir))


def suggest_missing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A price from the all-rows model for every shuttle id that is listed
    without a readable one."""
    model = modeling.fit_price_model(modeling.assemble_features(model_input_frame(spark, tables_dir)))
    shuttles, reviews, companies = [read_table(spark, tables_dir, t) for t in ("shuttles", "reviews", "companies")]
    return suggestions.suggest_missing_prices(shuttles, reviews, companies, model)


def refit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price models of this export and of the next one, scored on companies
    that neither has seen; publishes the better one."""
    exports = [jobs.Export(*[read_table(spark, tables_dir, name + export) for name in ("companies", "shuttles", "reviews")])
               for export in ("", "_next")]
    return jobs.refit_job(spark, *exports, work_dir(spark, "jobs", tables_key(tables_dir), "refit_job"))


# --- streaming ------------------------------------------------------------

def _stream_dirs(spark: SparkSession, tables_dir: str, query: str) -> tuple[str, str]:
    """The output and checkpoint folders of a stream over an input folder.

    A later call resumes there: it reads the files that have landed since and
    returns the result over all of them. Files must not change once landed.
    """
    base = work_dir(spark, "streams", tables_key(tables_dir), query)
    return base + "/output", base + "/checkpoint"


def stream_capacity_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean capacity per shuttle type, kept current as shuttles stream in."""
    out, checkpoint = _stream_dirs(spark, tables_dir, "stream_capacity_means")
    streaming.run_capacity_means(streaming.table_stream(spark, tables_dir, "shuttles"),
                                 out, checkpoint)
    return streaming.read_capacity_means(spark, out)


def stream_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 2 x 2 screening matrix kept current over every delivery."""
    out, checkpoint = _stream_dirs(spark, tables_dir, "stream_confusion_counts")
    streaming.run_confusion(streaming.table_stream(spark, tables_dir, "screenings"),
                            out, checkpoint)
    return streaming.read_confusion(spark, out)


def stream_confusion_counts_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 2 x 2 screening matrix counting each screening id once."""
    out, checkpoint = _stream_dirs(spark, tables_dir, "stream_confusion_counts_deduplicated")
    streaming.run_confusion(streaming.table_stream(spark, tables_dir, "screenings"),
                            out, checkpoint, deduplicate=True)
    return streaming.read_confusion(spark, out)


def stream_screening_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per inspection day and whole days late, kept current as
    screening results stream in, with each count's share of its day."""
    out, checkpoint = _stream_dirs(spark, tables_dir, "stream_screening_delivery_lag")
    streaming.run_delivery_lag(streaming.table_stream(spark, tables_dir, "screenings"),
                               out, checkpoint)
    return streaming.read_delivery_lag(spark, out)


def _static_side(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Cleaned shuttles ⋈ companies, written once for the stream to read."""
    shuttles = prepare.preprocess_shuttles(read_table(spark, tables_dir, "shuttles"))
    companies = prepare.preprocess_companies(read_table(spark, tables_dir, "companies"))
    sinks.write_table(prepare.shuttles_with_companies(shuttles, companies), folder)
    return spark.read.parquet(folder)


def _review_salts(spark: SparkSession, tables_dir: str) -> dict:
    """Hot reviewed shuttles of the stored reviews, for salting a stream."""
    return hot_key_salts(read_table(spark, tables_dir, "reviews"), "shuttle_id")


def stream_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input rows appended as reviews stream in."""
    out, checkpoint = _stream_dirs(spark, tables_dir, "stream_model_input")
    static = _static_side(spark, tables_dir, out + "_static")
    rows = streaming.model_input_updates(
        streaming.table_stream(spark, tables_dir, "reviews"), static,
        _review_salts(spark, tables_dir))
    streaming.run_to_end(streaming.start_append(rows, out, checkpoint))
    return spark.read.parquet(out)


def stream_price_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving reviews turned into model input rows and scored by the
    all-rows price model."""
    out, checkpoint = _stream_dirs(spark, tables_dir, "stream_price_scoring")
    # A later call scores new reviews with the model of the first one.
    if not sinks.is_finished(spark, out + "_model"):
        sinks.write_table(_all_rows_model(spark, tables_dir)[1].coefficients(spark), out + "_model")
    model = stored_model(spark.read.parquet(out + "_model"))
    static = _static_side(spark, tables_dir, out + "_static")
    rows = streaming.model_input_updates(
        streaming.table_stream(spark, tables_dir, "reviews"), static,
        _review_salts(spark, tables_dir))
    streaming.run_to_end(streaming.start_append(streaming.scored_updates(rows, model),
                                                out, checkpoint))
    return spark.read.parquet(out)


def stream_unparseable_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuttles rows with an unparseable price, quarantined as they stream
    in; the other rows continue, cleaned, to ``preprocessed_shuttles``."""
    out, checkpoint = _stream_dirs(spark, tables_dir, "stream_unparseable_prices")
    quarantine, cleaned = out + "/quarantine", out + "/preprocessed_shuttles"
    streaming.run_price_quarantine(streaming.table_stream(spark, tables_dir, "shuttles"),
                                   quarantine, cleaned, checkpoint)
    return streaming.read_batches(spark, quarantine)


# --- estimates ------------------------------------------------------------

def approx_capacity_by_shuttle_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean capacity per shuttle type from the two needed columns only."""
    return reports.approx_capacity_by_shuttle_type(read_table(spark, tables_dir, "shuttles"))


def approx_review_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuttles holding at least 1% of reviews, each count within 0.1%."""
    return audits.approx_review_heavy_hitters(read_table(spark, tables_dir, "reviews"))


def approx_distinct_reviewed_shuttles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewed shuttle ids, and how many are listed."""
    return audits.approx_distinct_reviewed_shuttles(read_table(spark, tables_dir, "shuttles"),
                                                    read_table(spark, tables_dir, "reviews"))
