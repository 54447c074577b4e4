"""Every query with an SQL equivalent returns the same rows as that SQL run in DuckDB."""

from functools import partial

import pytest

from musterbook.catalog import named_queries
from musterbook.crosscheck import to_equivalent_sql
from musterbook.session import run_concurrently
from tests.compare import assert_matches_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if to_equivalent_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, small_dir, messy_dir, empty_dir, name):
    def check(data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), to_equivalent_sql(QUERIES[name]), data_dir
        )

    run_concurrently(
        spark, *(partial(check, path) for path in (small_dir, messy_dir, empty_dir))
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
