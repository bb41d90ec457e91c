"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect_duckdb(snapshot_dir: Path | str) -> Any:
    """Open an in-process DuckDB connection with a view for each table in the snapshot directory."""
    connection = duckdb.connect()
    for path in Path(snapshot_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def sql_dtypes(connection: Any, sql: str) -> list[tuple[str, str]]:
    """Return a query's column names and types in ``DataFrame.dtypes`` format."""
    columns = connection.execute(f"DESCRIBE {sql}").fetchall()
    return [
        (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in columns
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in naive UTC regardless of the system time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    naive_columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in c
        ]
        for c in columns
    ]
    return list(zip(*naive_columns, strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows are equal as multisets, using null-safe and NaN-safe equality with a float tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {tuple(row)}, expected {tuple(expected_row)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-10) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sort_key(row: Sequence) -> tuple[list[str], list[str]]:
    """Sort by non-float values first, so floating-point error can't reorder rows that differ in other columns."""
    exact_values = ["" if isinstance(value, float) else str(value) for value in row]
    return exact_values, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]
