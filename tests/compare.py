"""Helpers for comparing a job's result with a DuckDB reference query over the same tables."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from traitmill.sources.schemas import TABLE_SCHEMAS
from traitmill.sources.tables import table_path


def connect_duckdb(
    data_dir: str, **results: DataFrame | pa.Table
) -> duckdb.DuckDBPyConnection:
    """Return a connection with a view for each source table in `data_dir` and each result."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, table))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
    for name, result in results.items():
        connection.register(
            name, result.toArrow() if isinstance(result, DataFrame) else result
        )
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the query's, ignoring row order and float rounding."""
    connection = connect_duckdb(data_dir, result=result)
    actual = connection.sql("FROM result")
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert actual.types == expected.types
    assert_same_rows(actual.fetchall(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if tuple(actual_row) != tuple(expected_row):
            assert list(actual_row) == [
                _approx_if_float(value) for value in expected_row
            ]
    assert len(actual) == len(expected)


def _row_sort_key(row) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )
