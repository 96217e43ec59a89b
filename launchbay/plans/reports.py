"""Reports: mean capacity per shuttle type, its chart data, screening
confusion matrices and the delivery lag of screening results.

The capacity report reads every shuttles row (before any join or null
drop). Types compare exactly, so case and white-space variants are
separate groups and a null type is one group; the mean skips null
capacities and is null for a group without any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchbay.operators.confusion import (
    DEFAULT_LABELS,
    confusion_counts,
    dense_confusion_matrix,
    grouped_confusion_cells,
)


def capacity_by_shuttle_type(shuttles: DataFrame) -> DataFrame:
    """``shuttle_type, passenger_capacity``: mean capacity per exact type."""
    return (shuttles.groupBy("shuttle_type")
            .agg(F.avg("passenger_capacity").cast("double").alias("passenger_capacity")))


def approx_capacity_by_shuttle_type(shuttles: DataFrame) -> DataFrame:
    """Mean capacity per exact shuttle type, reading only the two columns.

    Every type must appear and small groups must be exact, so each row's
    type has to be read whatever the method; a row sample would still scan
    every row group. The cheapest read is therefore the two projected
    columns of the parquet files, aggregated with map-side partial sums,
    which gives the exact means (and so meets any tolerance).
    """
    return capacity_by_shuttle_type(shuttles.select("shuttle_type", "passenger_capacity"))


def capacity_series(capacity: DataFrame) -> DataFrame:
    """One row of aligned lists ``x`` (types) and ``y`` (means).

    Types are sorted by code point with the null type first. The list has
    one element per type, so its size follows the type vocabulary, not the
    number of shuttles.
    """
    pairs = F.sort_array(F.collect_list(F.struct("shuttle_type", "passenger_capacity")))
    return (capacity.agg(pairs.alias("_pairs"))
            .select(F.transform("_pairs", lambda e: e["shuttle_type"]).alias("x"),
                    F.transform("_pairs", lambda e: e["passenger_capacity"]).alias("y")))


def capacity_chart_json(series: DataFrame) -> DataFrame:
    """The series as a bar-chart JSON document in column ``figure``."""
    trace = F.struct(F.lit("bar").alias("type"), F.col("x"), F.col("y"))
    layout = F.struct(
        F.lit("Shuttle passenger capacity").alias("title"),
        F.struct(F.lit("Shuttles").alias("title")).alias("xaxis"),
        F.struct(F.lit("Average passenger capacity").alias("title")).alias("yaxis"))
    document = F.struct(F.array(trace).alias("data"), layout.alias("layout"))
    return series.select(F.to_json(document, {"ignoreNullFields": "false"}).alias("figure"))


def screening_confusion_matrix(screenings: DataFrame,
                               labels: Sequence[int] = DEFAULT_LABELS) -> DataFrame:
    """Dense matrix over every delivered result (copies count each time)."""
    return dense_confusion_matrix(screenings, "y_actual", "y_predicted", labels)


def distinct_screenings(screenings: DataFrame) -> DataFrame:
    """One row per ``screening_id``. Copies of a screening are identical,
    so any one will do; partial aggregation collapses copies map-side, so
    even a screening delivered very many times never lands on one task."""
    return screenings.dropDuplicates(["screening_id"])


def deduplicated_confusion_matrix(screenings: DataFrame,
                                  labels: Sequence[int] = DEFAULT_LABELS) -> DataFrame:
    """Dense matrix counting each ``screening_id`` once."""
    slim = screenings.select("screening_id", "y_actual", "y_predicted")
    return dense_confusion_matrix(distinct_screenings(slim), "y_actual", "y_predicted", labels)


def utc_day(ts_col: str) -> F.Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(F.col(ts_col)) / F.lit(micros_per_day)).cast("int"))


def daily_confusion_counts(screenings: DataFrame,
                           labels: Sequence[int] = DEFAULT_LABELS) -> DataFrame:
    """Per UTC day of inspection, all label-pair cells of distinct screenings.

    The day comes from ``screened_at``, so late deliveries count toward the
    day of inspection.
    """
    slim = screenings.select("screening_id", "screened_at", "y_actual", "y_predicted")
    dated = distinct_screenings(slim).withColumn("day", utc_day("screened_at"))
    return grouped_confusion_cells(dated, "day", "y_actual", "y_predicted", labels)


def screening_confusion_counts(screenings: DataFrame) -> DataFrame:
    """Counts per (actual, predicted) pair over every delivered row."""
    return confusion_counts(screenings, "y_actual", "y_predicted")


def delivery_lags(screenings: DataFrame) -> DataFrame:
    """``screened_day, lag_days`` per delivered row: the UTC day of
    inspection and the whole days from ``screened_at`` to ``received_at``
    (null when either time is missing)."""
    micros_per_day = 86_400_000_000
    lag = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("screened_at"))
    return screenings.select(utc_day("screened_at").alias("screened_day"),
                             F.floor(lag / F.lit(micros_per_day)).alias("lag_days"))


def with_day_shares(per_lag: DataFrame) -> DataFrame:
    """Add each (day, lag) count's ``share`` of its day's deliveries. The
    input has one row per (day, lag), so each window group is small."""
    day_total = F.sum("screenings").over(Window.partitionBy("screened_day"))
    return per_lag.select("screened_day", "lag_days", "screenings",
                          (F.col("screenings") / day_total).alias("share"))


def screening_delivery_lag(screenings: DataFrame) -> DataFrame:
    """How late inspection results arrive, per UTC day of inspection.

    One row per (``screened_day``, ``lag_days``): the delivered rows whose
    ``received_at − screened_at`` lies in ``[lag_days, lag_days + 1)``
    whole days, and their share of that day's deliveries. Every delivery
    counts, copies included, since each one reached the table; rows missing
    either time form the group with null lag. The largest lag with rows
    bounds how long a stream must wait for a day to be complete, which is
    what its watermark delay should cover.
    """
    per_lag = (delivery_lags(screenings).groupBy("screened_day", "lag_days")
               .agg(F.count(F.lit(1)).alias("screenings")))
    return with_day_shares(per_lag)