"""Test that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from shelfrisk.queries.index import all_queries
from tests.support import assert_matches_sql, run_queries_concurrently

QUERIES_WITH_SQL = {name: query for name, query in all_queries().items() if query.sql}


@pytest.fixture(scope="module")
def results(request, data_dir):
    return run_queries_concurrently(
        request, {name: query.run for name, query in QUERIES_WITH_SQL.items()}, data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_matches_sql(results[name].result(), QUERIES_WITH_SQL[name].sql, data_dir)
