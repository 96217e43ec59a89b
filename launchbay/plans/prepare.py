"""Cleaning and joining the raw tables into the model input table.

The model input table holds one row per (shuttle row, review row, company
row) with ``shuttles.id = reviews.shuttle_id`` and
``shuttles.company_id = companies.id``, computed on cleaned values, and
only rows without a null in any column. Null keys never match, repeated
keys multiply matches, and nothing is deduplicated or trimmed.

Join order: shuttles meet companies first, and the result meets reviews.
Reviews is by far the largest table and the one with a busy key, so it is
joined once, through ``salted_join``, instead of twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchbay.functions.cleaning import COMPANY_CLEANING, SHUTTLE_CLEANING, clean_money
from launchbay.operators.skew import salted_join
from launchbay.schemas import COMPANIES, REVIEWS, SHUTTLES

SHUTTLE_COLUMNS = [f.name for f in SHUTTLES.fields if f.name != "id"]
REVIEW_COLUMNS = [f.name for f in REVIEWS.fields if f.name != "shuttle_id"]
COMPANY_COLUMNS = [f.name for f in COMPANIES.fields if f.name != "id"]

#: Column order of the joined tables: shuttle columns without ``id``, review
#: columns without ``shuttle_id``, company columns without ``id``.
JOINED_COLUMNS = SHUTTLE_COLUMNS + REVIEW_COLUMNS + COMPANY_COLUMNS


def preprocess_companies(companies: DataFrame) -> DataFrame:
    """Approval flag to boolean, percent rating to a fraction; every row kept."""
    return companies.withColumns({c: fn(c) for c, fn in COMPANY_CLEANING.items()})


def preprocess_shuttles(shuttles: DataFrame, all_separators: bool = False) -> DataFrame:
    """Both check flags to boolean, money price to a number; every row kept.

    ``all_separators`` reads prices with every thousands separator removed
    rather than only the first, so prices of a million or more parse.
    """
    cleaning = dict(SHUTTLE_CLEANING)
    if all_separators:
        cleaning["price"] = lambda c: clean_money(c, all_separators=True)
    return shuttles.withColumns({c: fn(c) for c, fn in cleaning.items()})


def no_nulls(columns: list[str]) -> Column:
    """True when none of ``columns`` is null (NaN is not null)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Remove rows with a null in any column, keeping NaN (unlike ``dropna``)."""
    return df.filter(no_nulls(df.columns))


def shuttles_with_companies(shuttles: DataFrame, companies: DataFrame) -> DataFrame:
    """Inner join of shuttles to their company on ``company_id = id``.

    The companies key is renamed first so no column name clashes; output is
    every shuttles column then the companies columns without ``id``.
    """
    comp = companies.select(F.col("id").alias("_company_key"), *COMPANY_COLUMNS)
    joined = salted_join(shuttles, comp, "company_id", "_company_key")
    return joined.select(*shuttles.columns, *COMPANY_COLUMNS)


def join_reviews(shuttles: DataFrame, reviews: DataFrame,
                 salts: Mapping | None = None) -> DataFrame:
    """Inner join of shuttles to reviews on ``id = shuttle_id``.

    Every multiplied match is kept. Columns: shuttles without ``id``, then
    reviews without ``shuttle_id``.
    """
    joined = salted_join(reviews, shuttles, "shuttle_id", "id", salts)
    return joined.select(*SHUTTLE_COLUMNS, *REVIEW_COLUMNS)


def join_companies(shuttles: DataFrame, reviews: DataFrame, companies: DataFrame,
                   salts: Mapping | None = None, keep_shuttle_id: bool = False,
                   extra_shuttle_columns: Sequence[str] = ()) -> DataFrame:
    """Shuttle-review pairs joined to their company, before any null drop.

    Equivalent to ``join_reviews`` followed by a join on
    ``company_id = companies.id``; inner joins commute, so shuttles meet
    companies first and reviews, the large and skewed side, is joined once.
    With ``keep_shuttle_id`` the join key comes first as ``shuttle_id``, so
    rows can be traced back to their listing; ``extra_shuttle_columns``
    (columns added to ``shuttles``) follow the joined columns.
    """
    with_company = shuttles_with_companies(shuttles, companies)
    joined = salted_join(reviews, with_company, "shuttle_id", "id", salts)
    keys = [F.col("shuttle_id")] if keep_shuttle_id else []
    return joined.select(*keys, *JOINED_COLUMNS, *extra_shuttle_columns)


def model_input_table(preprocessed_shuttles: DataFrame, preprocessed_companies: DataFrame,
                      reviews: DataFrame, salts: Mapping | None = None,
                      keep_shuttle_id: bool = False) -> DataFrame:
    """Complete rows of the cleaned three-way join: the price model's input.

    The null filter is written after the joins; Catalyst splits it per
    column and pushes each part below the joins to the side that owns it.
    ``keep_shuttle_id`` adds the (never null) join key as the first column.
    """
    joined = join_companies(preprocessed_shuttles, reviews, preprocessed_companies, salts,
                            keep_shuttle_id)
    return joined.filter(no_nulls(JOINED_COLUMNS))
