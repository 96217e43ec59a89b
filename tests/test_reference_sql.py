"""Every query that has reference SQL agrees with DuckDB running that SQL,
on the regular tables and on the small copy with nulls and repeats."""

from __future__ import annotations

import pytest

from comparing import assert_same_rows, duck_for
from launchbay import queries
from launchbay.sql import available, reference_sql


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(queries, name)(spark, tables_dir)
    con = duck_for(tables_dir)
    expected_cur = con.execute(reference_sql(name))
    expected_cols = [d[0] for d in expected_cur.description]
    expected = expected_cur.fetchall()
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected)
