"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
}


def connect(data_dir: str):
    """Return a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"create view {path.stem} as from read_parquet('{files}')")
    return connection


def assert_matches_sql(
    result: DataFrame, query: str, data_dir: str, ordered: bool = False
) -> int:
    """Assert that column names, types and rows match the query's output, and return the row count."""
    connection = connect(data_dir)
    sql_schema = [
        (name, sql_type.lower())
        for name, sql_type, *_ in connection.sql(f"describe {query}").fetchall()
    ]
    assert result.dtypes == [
        (name, _SPARK_TYPES.get(sql_type, sql_type)) for name, sql_type in sql_schema
    ]
    expected = connection.sql(query).fetchall()
    assert_same_rows(result.collect(), expected, ordered)
    return len(expected)


def assert_same_rows(actual: list, expected: list, ordered: bool = False) -> None:
    """Assert that the rows are equal, comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{tuple(left)} != {tuple(right)}"


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row) -> list[str]:
    return [
        f"{value + 0.0:.7e}" if isinstance(value, float) else str(value)
        for value in row
    ]
