"""Comparing query results with DuckDB's."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

RAW_TABLES = ("companies", "shuttles", "reviews", "screenings")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, bool):
            return (1, int(v))
        if isinstance(v, (int, float)):
            return (2, float("inf") if v != v else round(float(v), 6))
        if isinstance(v, tuple):
            return (3, tuple(k(x) for x in v))
        if isinstance(v, date):
            return (4, v.isoformat())
        return (5, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or a == ("nan",) or b == ("nan",):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9):
    """Compare two row lists as multisets, floats within ``rel``."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y, rel), f"rows differ:\n  spark  {x}\n  duckdb {y}"
