"""Check that corpus queries with a SQL definition match it on the sample data."""

import duckdb
import pytest

from tests.comparison import assert_same_table
from wardlight.definitions import get_definition
from wardlight.llm import queries
from wardlight.sources.catalog import table_path


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_groups]
)
def test_query_matches_sql_definition(spark, medium_data, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(medium_data, name)}'"
            )
        expected = conn.sql(get_definition(query.__name__)).to_arrow_table()

    assert_same_table(query(spark, medium_data).toArrow(), expected)
