"""Schemas of the raw tables and of the tables the jobs derive from them."""

from pyspark.sql import types as T

COMPANIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company_rating", T.StringType()),
    T.StructField("company_location", T.StringType()),
    T.StructField("total_fleet_count", T.DoubleType()),
    T.StructField("iata_approved", T.StringType()),
])

SHUTTLES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("shuttle_location", T.StringType()),
    T.StructField("shuttle_type", T.StringType()),
    T.StructField("engine_type", T.StringType()),
    T.StructField("engine_vendor", T.StringType()),
    T.StructField("engines", T.DoubleType()),
    T.StructField("passenger_capacity", T.LongType()),
    T.StructField("cancellation_policy", T.StringType()),
    T.StructField("crew", T.DoubleType()),
    T.StructField("d_check_complete", T.StringType()),
    T.StructField("moon_clearance_complete", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("company_id", T.LongType()),
])

REVIEWS = T.StructType([
    T.StructField("shuttle_id", T.LongType()),
    T.StructField("review_scores_rating", T.LongType()),
    T.StructField("review_scores_comfort", T.DoubleType()),
    T.StructField("review_scores_amenities", T.DoubleType()),
    T.StructField("review_scores_trip", T.DoubleType()),
    T.StructField("review_scores_crew", T.DoubleType()),
    T.StructField("review_scores_location", T.DoubleType()),
    T.StructField("review_scores_price", T.DoubleType()),
    T.StructField("number_of_reviews", T.LongType()),
    T.StructField("reviews_per_month", T.DoubleType()),
])

SCREENINGS = T.StructType([
    T.StructField("screening_id", T.LongType()),
    T.StructField("shuttle_id", T.LongType()),
    T.StructField("screened_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("y_actual", T.IntegerType()),
    T.StructField("y_predicted", T.IntegerType()),
    T.StructField("note", T.StringType()),
])

RAW = {
    "companies": COMPANIES,
    "shuttles": SHUTTLES,
    "reviews": REVIEWS,
    "screenings": SCREENINGS,
}

#: Price-model features, in model order. ``moon_clearance_complete`` is left
#: out because it is constant in the raw data and would make the fit singular.
FEATURES = (
    "engines",
    "passenger_capacity",
    "crew",
    "d_check_complete",
    "iata_approved",
    "company_rating",
    "review_scores_rating",
)

#: The label the price model learns.
LABEL = "price"

#: Default split parameters of the model job.
TEST_SIZE = 0.2
SEED = 3

#: A model input row is reported as a price outlier when its absolute
#: residual exceeds this many times the mean absolute residual.
OUTLIER_MULTIPLE = 3.0
