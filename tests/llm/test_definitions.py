"""Check that corpus queries expressible in SQL match their reference SQL definitions."""

import duckdb
import pytest

from orderloom.llm import queries
from tests.comparing import DEFINITIONS, assert_same_rows


@pytest.mark.parametrize("name", ["benchmark_overlap", "embedding_components"])
def test_query_matches_sql_definition(spark, corpus, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        expected = connection.sql(DEFINITIONS.statement(name)).to_arrow_table()
    assert_same_rows(
        getattr(queries, name)(spark, corpus).select(expected.column_names), expected
    )
