"""Compare Spark results with DuckDB's."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from musterbook.crosscheck import with_definitions

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a query that may reference the shared SQL definitions and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(with_definitions(query)).fetchall()


def to_multiset(rows: Iterable[tuple] | DataFrame) -> Counter:
    """Convert rows to a multiset, rounding floats to ignore differences from summation order."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(tuple(map(_round_if_float, row)) for row in rows)


def _round_if_float(value):
    if isinstance(value, list):
        return tuple(value)
    return round(value, 9) if isinstance(value, float) else value


def assert_same_rows(
    actual: Iterable[tuple] | DataFrame, expected: Iterable[tuple] | DataFrame
):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected rows such as {extra[:3]}, {len(missing)} lacking: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str):
    """Assert that the column names, types and rows of ``actual`` match a SQL query's result."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert actual.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual, expected.fetchall())
