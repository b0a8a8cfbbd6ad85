"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from trailerlake.definitions import sql_definition
from trailerlake.sources.schemas import SOURCE_TABLES

Rows = list[dict]


def collect_rows(df: DataFrame) -> Rows:
    """Collect a DataFrame as a list of dicts with naive UTC timestamps."""
    return _to_naive_utc(df.toArrow().to_pylist())


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = collect_rows(df.select(*columns).orderBy(*columns))
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row.values()) for row in rows
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql_definition(name: str, data_dir: str) -> Rows:
    """Run the named SQL definition and return its rows."""
    return run_sql(sql_definition(name), data_dir)


def run_sql(statement: str, data_dir: str) -> Rows:
    """Run a DuckDB statement against the source tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return _to_naive_utc(connection.sql(statement).to_arrow_table().to_pylist())


def assert_same_rows(
    actual: DataFrame | Rows, expected: DataFrame | Rows, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, counting duplicates, with floats within `tolerance`."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_row_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right, tolerance), f"\n     got {left}\nexpected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _to_naive_utc(value):
    if isinstance(value, dict):
        return {name: _to_naive_utc(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_to_naive_utc(item) for item in value]
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _row_key(row: dict) -> tuple:
    """Build a sort key with floats last, so rounding errors don't determine row order."""
    values = [row[name] for name in sorted(row)]
    exact_key = [
        "float" if isinstance(value, float) else repr(value) for value in values
    ]
    return exact_key, [value for value in values if isinstance(value, float)]


def _is_close(left, right, tolerance: float) -> bool:
    if left == right:
        return True
    if (
        isinstance(left, dict)
        and isinstance(right, dict)
        and left.keys() == right.keys()
    ):
        return all(_is_close(left[key], right[key], tolerance) for key in left)
    if isinstance(left, list) and isinstance(right, list) and len(left) == len(right):
        return all(_is_close(a, b, tolerance) for a, b in zip(left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return False
