"""Test that every query with a SQL equivalent returns the same rows as that SQL does in DuckDB."""

import pytest

from millwright.registry import all_queries, sql_statement
from tests.support import assert_same_rows, connect_duckdb

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_statement(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_sql(spark, data_dir, name):
    query = QUERIES_WITH_SQL[name]
    assert_same_rows(
        query(spark, data_dir),
        connect_duckdb(data_dir).sql(sql_statement(query)).to_arrow_table(),
    )
