"""Test that every query with reference SQL matches the result of running that SQL in DuckDB."""

import inspect

import pytest

from tallymill import queries
from tallymill.errors import ValidationError
from tallymill.queries.transaction_loads import transactions_daily_etl
from tests.support import assert_same_rows, connect_duckdb

ORDERED_QUERIES = {
    "multi_platform_titles",
    "platform_titles",
    "recent_movies",
    "titles_by_genre",
}


def _iter_query_sql_pairs():
    for name, query in queries.discover_queries().items():
        if sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, sql, id=name)


# Run each query on all datasets consecutively so Spark can reuse its generated code.
@pytest.mark.parametrize("data_dir", ["small", "odd", "empty"], indirect=True)
@pytest.mark.parametrize(("query", "sql"), list(_iter_query_sql_pairs()))
def test_query_matches_reference_sql(spark, data_dir, empty_dir, query, sql):
    if query is transactions_daily_etl and data_dir == empty_dir:
        with pytest.raises(ValidationError, match="0 rows"):
            query(spark, data_dir)
        return
    result_df = query(spark, data_dir)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(
            result_df, expected.fetchall(), ordered=query.__name__ in ORDERED_QUERIES
        )
