"""Helpers for comparing query results against DuckDB results computed from the same files."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from fieldstream.tables import INPUT_TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(query))


def _sort_key(row: dict) -> tuple:
    """Sort by non-float columns first so that floating-point error can't change the row order."""
    values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row.values()
    ]
    exact_values = [
        repr(value)
        for value, original in zip(values, row.values())
        if not isinstance(original, float)
    ]
    return exact_values, [
        f"{value:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def diff_results(actual: pa.Table, expected: pa.Table) -> str:
    """Describe how two results differ, ignoring row order. Return an empty string if they match."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names}, expected {expected.column_names}"
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    row_count_message = f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(map(_values_match, actual_row.values(), expected_row.values())):
            return (
                f"{row_count_message}\n     got {actual_row}\nexpected {expected_row}"
            )
    return row_count_message if len(actual_rows) != len(expected_rows) else ""


def diff_against_rows(actual: pa.Table, expected: list[tuple]) -> str:
    """Like `diff_results`, but with expected rows given as tuples in the result's column order."""
    rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    return diff_results(actual, pa.Table.from_pylist(rows, actual.schema))
