"""Tests that every query with a SQL equivalent returns the same rows and schema as DuckDB."""

from starloom.queries.catalog import all_queries
from starloom.queries.sql import statements
from tests.support.answers import parametrize_queries, row_multiset, run_sql

STATEMENTS = statements()


def test_every_sql_statement_has_registered_query():
    assert set(STATEMENTS) <= set(all_queries())


@parametrize_queries(*STATEMENTS)
def test_query_matches_reference_sql(answer):
    expected = run_sql(answer.folder, STATEMENTS[answer.query])
    assert answer.table.schema.names == expected.schema.names
    assert answer.table.schema.types == expected.schema.types
    assert row_multiset(answer.table) == row_multiset(expected)
    assert expected.num_rows or answer.folder.name.startswith("empty")
