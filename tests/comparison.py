"""Order-insensitive table assertions with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from propensity.delivery.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so floating-point error cannot reorder keyed rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 1e-8:.6f}" for value in row if isinstance(value, float)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    differences = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _is_close(a, b)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ, (actual, expected): {differences[:3]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` matches the schema and rows of `sql` run in DuckDB over `data_dir`."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        expected_dtypes = list(zip(expected.columns, types))
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} instead of {expected_dtypes}"
        assert_same_rows(actual, expected.fetchall())
