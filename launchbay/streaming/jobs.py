"""Incremental versions of the jobs, as Structured Streaming queries.

Each builder turns a streaming DataFrame into the streaming result; the
``run_*`` helpers start it against a sink and a checkpoint folder, which
is what lets a stopped query resume without losing or repeating rows.
Results that change per key (means, confusion cells) are written as an
idempotent changelog; results that only grow (joined rows, quarantined
rows, ingested rows) use the exactly-once parquet file sink.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchbay.functions.cleaning import clean_money
from launchbay.operators.confusion import DEFAULT_LABELS, cell_counts, dense_rows, long_cells
from launchbay.operators.regression import LinearModel
from launchbay.operators.skew import salted_join
from launchbay.plans.prepare import JOINED_COLUMNS, drop_null_rows, preprocess_shuttles
from launchbay.plans.reports import delivery_lags, utc_day, with_day_shares
from launchbay.schemas import RAW
from launchbay.sources.workbooks import text_table, typed_table
from launchbay.streaming.sinks import (
    current_values,
    latest_batch,
    run_to_end,
    start_append,
    start_changelog,
)


#: The fixed schema of Spark's ``binaryFile`` source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def table_stream(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of table ``name`` landing in ``folder`` with
    the table's declared schema: those that match ``pattern``, by default
    ``<name>.parquet``, which may be a file or a folder of files."""
    reader = spark.readStream.schema(RAW[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Only a pattern, which braces make of any name, may lead to a single file.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern or name + '.parquet'}}}")


# --- capacity means -----------------------------------------------------------

def capacity_updates(shuttles: DataFrame) -> DataFrame:
    """Running mean capacity per exact shuttle type (null type included)."""
    return (shuttles.groupBy("shuttle_type")
            .agg(F.avg("passenger_capacity").cast("double").alias("passenger_capacity")))


def run_capacity_means(shuttles: DataFrame, out: str, checkpoint: str) -> None:
    run_to_end(start_changelog(capacity_updates(shuttles), out, checkpoint))


def read_capacity_means(spark: SparkSession, out: str) -> DataFrame:
    return current_values(spark, out, ["shuttle_type"])


# --- confusion matrices -------------------------------------------------------

def _slim(screenings: DataFrame) -> DataFrame:
    return screenings.select("screening_id", "screened_at", "y_actual", "y_predicted")


def first_deliveries(screenings: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Keep the first delivery of each screening.

    Without ``max_delay`` every screening id seen stays in the state store,
    so a copy is ignored however late it arrives. With ``max_delay`` (for
    example ``"10 days"``) the screening time is a watermark and ids older
    than it are evicted, which bounds the state when copies are known to
    arrive within that delay.
    """
    slim = _slim(screenings)
    if max_delay:
        return (slim.withWatermark("screened_at", max_delay)
                .dropDuplicates(["screening_id", "screened_at"]))
    return slim.dropDuplicates(["screening_id"])


def confusion_updates(screenings: DataFrame, labels: Sequence[int] = DEFAULT_LABELS,
                      deduplicate: bool = False, max_delay: str | None = None) -> DataFrame:
    """One running row of confusion cells over every delivery so far."""
    rows = first_deliveries(screenings, max_delay) if deduplicate else _slim(screenings)
    return rows.agg(*cell_counts("y_actual", "y_predicted", labels))


def run_confusion(screenings: DataFrame, out: str, checkpoint: str,
                  labels: Sequence[int] = DEFAULT_LABELS, deduplicate: bool = False,
                  max_delay: str | None = None) -> None:
    updates = confusion_updates(screenings, labels, deduplicate, max_delay)
    run_to_end(start_changelog(updates, out, checkpoint))


def read_confusion(spark: SparkSession, out: str,
                   labels: Sequence[int] = DEFAULT_LABELS) -> DataFrame:
    return latest_batch(spark, out).select(dense_rows("y_actual", labels))


def daily_confusion_updates(screenings: DataFrame, labels: Sequence[int] = DEFAULT_LABELS,
                            max_delay: str = "10 days") -> DataFrame:
    """Per UTC inspection day, final confusion cells of distinct screenings.

    ``screened_at`` carries a watermark of ``max_delay``: results may arrive
    that late and still count. A day is emitted once the watermark passes
    its end, when it can no longer change. Rows are not filtered before the
    aggregation, so every delivery advances the watermark; days without a
    counted screening are dropped after it.
    """
    firsts = first_deliveries(screenings, max_delay)
    valid = F.col("y_actual").isin(*labels) & F.col("y_predicted").isin(*labels)
    per_day = (firsts.groupBy(F.window("screened_at", "1 day"))
               .agg(F.count_if(valid).alias("_counted"),
                    *cell_counts("y_actual", "y_predicted", labels)))
    return (per_day.filter(F.col("_counted") > 0)
            .select(utc_day("window.start").alias("day"),
                    long_cells("y_actual", "y_predicted", labels)))


def run_daily_confusion(screenings: DataFrame, out: str, checkpoint: str,
                        labels: Sequence[int] = DEFAULT_LABELS,
                        max_delay: str = "10 days") -> None:
    run_to_end(start_append(daily_confusion_updates(screenings, labels, max_delay),
                            out, checkpoint))


# --- delivery lag -------------------------------------------------------------

def delivery_lag_updates(screenings: DataFrame) -> DataFrame:
    """Running count of deliveries per (inspection day, whole days late).

    The state holds one count per (day, lag) pair seen, so it grows with
    the days covered, not with the deliveries.
    """
    return (delivery_lags(screenings).groupBy("screened_day", "lag_days")
            .agg(F.count(F.lit(1)).alias("screenings")))


def run_delivery_lag(screenings: DataFrame, out: str, checkpoint: str) -> None:
    run_to_end(start_changelog(delivery_lag_updates(screenings), out, checkpoint))


def read_delivery_lag(spark: SparkSession, out: str) -> DataFrame:
    """The current counts with each one's share of its day."""
    return with_day_shares(current_values(spark, out, ["screened_day", "lag_days"]))


# --- model input and scoring -------------------------------------------------

def model_input_updates(reviews: DataFrame, shuttles_with_companies: DataFrame,
                        salts: Mapping | None = None) -> DataFrame:
    """Model input rows for arriving reviews.

    ``shuttles_with_companies`` is the cleaned shuttles ⋈ companies table,
    written once as a table so each micro-batch only reads it. Adaptive
    execution does not re-plan streaming micro-batches, so a busy shuttle
    would send its share of every batch to one task; ``salts`` (hot key →
    salt count, for example measured on the reviews already stored) spreads
    those keys as the batch join of ``plans.prepare`` does.
    """
    joined = salted_join(reviews, shuttles_with_companies, "shuttle_id", "id", salts or {})
    return drop_null_rows(joined.select(*JOINED_COLUMNS))


def scored_updates(model_input: DataFrame, model: LinearModel) -> DataFrame:
    return model_input.select("company_id", "shuttle_type", "price",
                              model.prediction().alias("prediction"))


# --- quarantine ---------------------------------------------------------------

def _split_prices(quarantine: str, cleaned: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        price = F.col("price")
        bad = price.isNotNull() & clean_money(price).isNull()
        batch.filter(bad).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        (preprocess_shuttles(batch.filter(~bad | price.isNull()))
         .write.mode("overwrite").parquet(f"{cleaned}/batch_id={batch_id}"))
        batch.unpersist()
    return write


def run_price_quarantine(shuttles: DataFrame, quarantine: str, cleaned: str,
                         checkpoint: str) -> None:
    """Unparseable-price rows to ``quarantine`` unchanged; the others,
    cleaned, to ``cleaned``. Replayed batches overwrite their own folder."""
    query = (shuttles.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(_split_prices(quarantine, cleaned))
             .trigger(availableNow=True).start())
    run_to_end(query)


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).drop("batch_id")


# --- ingest -----------------------------------------------------------------

def csv_stream(spark: SparkSession, folder: str, schema: T.StructType,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """CSV exports landing in ``folder``, each file read once, fixed schema;
    a value that does not fit its column, or a header with other columns or
    another order, fails the query. A batch takes all new files unless limited."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.schema(schema).option("enforceSchema", False)
            .option("header", True).option("escape", '"')
            .option("nullValue", "\u0000")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(folder))


def workbook_stream(spark: SparkSession, folder: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Workbooks landing in ``folder``: first-sheet rows typed to ``schema``.
    A batch takes all new files unless limited."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = (reader.format("binaryFile")
             .schema(BINARY_FILE_SCHEMA)
             .option("pathGlobFilter", "*.xlsx")
             .load(folder))
    return typed_table(text_table(files, [f.name for f in schema.fields]), schema)
