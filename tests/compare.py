"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def _sort_key(row: Sequence) -> tuple:
    """Return a sort key with exact values first, so that rounding errors do not misalign the compared rows."""
    exact = [
        repr(value)
        for value in row
        if not isinstance(value, (float, Decimal)) and value is not None
    ]
    inexact = [
        f"{value + 0:.6e}" if isinstance(value, (float, Decimal)) else ""
        for value in row
    ]
    return exact, inexact, repr(row)


def _values_match(actual, expected, decimal_slack: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if decimal_slack and isinstance(actual, Decimal) and isinstance(expected, Decimal):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=decimal_slack)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    decimal_slack: float = 0,
) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared with a tolerance of 1e-9."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row), f"{row} != {expected_row}"
        assert all(
            _values_match(a, b, decimal_slack) for a, b in zip(row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame,
    data_dir: str,
    sql: str,
    decimal_slack: float = 0,
    rows: Sequence | None = None,
) -> None:
    """Assert that column names, types and rows match the DuckDB query. Pass ``rows`` if already collected."""
    connection = connect(data_dir)
    sql_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
    assert result_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in sql_schema
    ]
    assert_rows(
        result_df if rows is None else rows,
        connection.sql(sql).fetchall(),
        decimal_slack,
    )
