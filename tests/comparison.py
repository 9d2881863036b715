"""Helpers for comparing query results regardless of row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dicts, with timestamps converted to timezone-naive UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def index_by_key(data: DataFrame | pa.Table, *keys: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = records(data)
    index = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(index) == len(rows)
    return index


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance for summation order."""
    left, right = (sorted(records(data), key=_sort_key) for data in (actual, expected))
    assert len(left) == len(right)
    for actual_row, expected_row in zip(left, right):
        assert actual_row == {
            name: _approx_if_float(value) for name, value in expected_row.items()
        }


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def _approx_if_float(value):
    return (
        pytest.approx(value, 1e-9, 1e-12, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(v) for v in row.values() if not isinstance(v, float | datetime)
    ]
    timestamps = [v for v in row.values() if isinstance(v, datetime)]
    floats = [
        math.inf if math.isnan(v) else v for v in row.values() if isinstance(v, float)
    ]
    return exact_values, timestamps, floats
