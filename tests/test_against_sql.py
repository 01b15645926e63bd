"""Each named query with a SQL statement agrees with DuckDB on the test tables."""

from __future__ import annotations

import pytest

from support import assert_same, data_dir
from logsift import queries
from logsift.oracle import duckdb_sql

STATEMENTS = duckdb_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(queries, name)(spark, path)
    assert_same(df, path, STATEMENTS[name])
