"""Test queries against their reference SQL definitions."""

import duckdb
import pytest

from tests.comparing import assert_same_table
from tierwise.definitions import load_sql_definitions
from tierwise.llm.queries import exact_duplicates, repeated_lines


@pytest.mark.parametrize("query", [exact_duplicates, repeated_lines])
def test_query_matches_sql_definition(spark, sample_corpus, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_corpus}/documents.parquet").create_view("documents")
        expected = conn.sql(load_sql_definitions()[query.__name__]).to_arrow_table()
    assert_same_table(query(spark, sample_corpus).toArrow(), expected)
