"""Order-insensitive comparison of job output with DuckDB or pure Python reference results."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_by_key(key: str, df: DataFrame) -> dict:
    """Collect a DataFrame into a dict indexed by the ``key`` column, which must be unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that rows match in any order, including duplicate counts and column order; compare floats to nine digits."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert list(left) == list(
            right
        ), f"columns {list(left)}, expected {list(right)}"
        assert _is_close(
            list(left.values()), list(right.values())
        ), f"\n   found {left}\nexpected {right}"


def _sort_key(row: dict) -> tuple:
    """Build a sort key with exact values first, so floating-point error cannot reorder rows."""
    values = [
        value.timestamp().hex() if isinstance(value, datetime) else value
        for value in row.values()
    ]
    exact_values = [
        repr(value) for value in values if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value:.6g}" for value in values if isinstance(value, float)
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and (
            left == right or all(map(_is_close, left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
