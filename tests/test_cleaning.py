"""Text cleaning rules on small hand-made values, odd spellings included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from launchbay.functions.cleaning import (
    clean_flag,
    clean_money,
    clean_percentage,
    flag_is_unusual,
)


def _apply(spark, fn, values, **kw):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(fn(F.col("raw"), **kw)).collect()]


def test_flags(spark):
    assert _apply(spark, clean_flag, ["t", "f", "T", "true", "", " t", None]) == \
        [True, False, False, False, False, False, None]


def test_unusual_flags(spark):
    assert _apply(spark, flag_is_unusual, ["t", "f", "T", "", None]) == \
        [False, False, True, True, None]


@pytest.mark.parametrize("raw,expected", [
    ("100%", 1.0), ("12.5%", 0.125), ("50", 0.5), ("150%", 1.5), ("-5%", -0.05),
    (" 67% ", 0.67), ("5%%", None), ("n/a", None), ("", None), (None, None),
    ("６７%", None),  # full-width digits
])
def test_percentages(spark, raw, expected):
    got = _apply(spark, clean_percentage, [raw])[0]
    assert got == (pytest.approx(expected) if expected is not None else None)


@pytest.mark.parametrize("raw,expected", [
    ("$1,325.0", 1325.0), ("$999", 999.0), ("-$5.50", -5.5), ("1,5", 15.0),
    ("1325", 1325.0), ("$ 1,325.0", 1325.0), ("$1,234,567.0", None), ("$$5", None),
    ("($5)", None), ("TBD", None), ("€1,200.0", None), ("", None), (None, None),
    ("$1,2,3", None),
])
def test_money_first_separator_only(spark, raw, expected):
    assert _apply(spark, clean_money, [raw])[0] == expected


@pytest.mark.parametrize("raw,expected", [
    ("$1,234,567.0", 1234567.0), ("$1,325.0", 1325.0), ("-$5.50", -5.5), ("$1,2,3", 123.0),
    ("$$5", None), ("($5)", None), ("TBD", None), ("€1,200.0", None), ("", None),
    (None, None),
])
def test_money_all_separators(spark, raw, expected):
    assert _apply(spark, clean_money, [raw], all_separators=True)[0] == expected
