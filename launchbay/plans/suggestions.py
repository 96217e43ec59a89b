"""Suggested prices for listings without a readable one.

The model is linear, so a listing's mean prediction over all its reviews and
company rows follows from counts and sums of each table alone. The joined rows
are never made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchbay.functions.features import linear_prediction
from launchbay.operators.regression import LinearModel
from launchbay.operators.skew import salted_join
from launchbay.plans.prepare import no_nulls, preprocess_companies, preprocess_shuttles


def _scored(table: DataFrame, keys: list[str], model: LinearModel, prefix: str) -> DataFrame:
    """By ``keys``: rows with all the model's features that ``table`` has, and
    the sum of what those features add to the price."""
    own = [f for f in model.features if f in table.columns]
    complete = table.where(no_nulls([*keys, *own])) if own or keys else table
    return complete.groupBy(*[F.col(k).alias(f"{prefix}_{k}") for k in keys]).agg(
        F.count("*").alias(f"{prefix}_rows"), F.sum(linear_prediction(0.0, model.weights, own)).alias(f"{prefix}_sum"))


def suggest_missing_prices(shuttles: DataFrame, reviews: DataFrame, companies: DataFrame, model: LinearModel) -> DataFrame:
    """``id, listings, matches, suggested_price`` of each shuttle id that is
    listed without a readable price.

    ``listings`` counts its rows without one. ``matches`` counts their matches
    with reviews and companies that hold all features of the model; the price
    is the mean prediction over them, or null without any. Repeated rows of
    any table count. Rows without an id are left out.
    """
    listed = preprocess_shuttles(shuttles, all_separators=True).where("id is not null and price is null")
    listings = listed.groupBy("id").agg(F.count("*").alias("listings"))
    by_company = salted_join(_scored(listed, ["id", "company_id"], model, "s"),
                             _scored(preprocess_companies(companies), ["id"], model, "c"), "s_company_id", "c_id")
    joined = by_company.join(_scored(reviews, ["shuttle_id"], model, "r"), F.col("s_id") == F.col("r_shuttle_id"))
    s, c, r = F.col("s_rows"), F.col("c_rows"), F.col("r_rows")
    total: Column = F.col("s_sum") * c * r + F.col("c_sum") * s * r + F.col("r_sum") * s * c
    found = joined.groupBy(F.col("s_id").alias("id")).agg(F.sum(s * c * r).alias("matches"), F.sum(total).alias("total"))
    matches = F.coalesce("matches", F.lit(0).cast("long"))
    return listings.join(found, "id", "left").select(
        "id", "listings", matches.alias("matches"), (F.lit(model.intercept) + F.col("total") / F.col("matches")).alias("suggested_price"))
