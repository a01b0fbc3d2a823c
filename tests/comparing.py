"""Helpers to query Parquet tables with DuckDB and compare results, ignoring row order."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _split_exact_and_float_values(table: pa.Table) -> list[tuple[str, list[float]]]:
    """Split each row into a repr of its non-float values and a list of its floats, then sort."""
    rows = []
    for row in table.to_pylist():
        values = [
            v.timestamp().hex() if isinstance(v, datetime) else v for v in row.values()
        ]
        exact_values = [value for value in values if not isinstance(value, float)]
        rows.append(
            (
                repr(exact_values),
                [value for value in values if isinstance(value, float)],
            )
        )
    return sorted(rows)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and float rounding errors."""
    assert actual.column_names == expected.column_names, "columns differ"
    actual_rows = _split_exact_and_float_values(actual)
    expected_rows = _split_exact_and_float_values(expected)
    actual_keys, expected_keys = (
        [key for key, _ in rows] for rows in (actual_rows, expected_rows)
    )
    if actual_keys != expected_keys:
        extra = set(actual_keys) - set(expected_keys)
        missing = set(expected_keys) - set(actual_keys)
        raise AssertionError(
            f"{len(actual_rows)} rows instead of {len(expected_rows)}; "
            f"unexpected: {sorted(extra)[:2]}; missing: {sorted(missing)[:2]}"
        )
    for (key, actual_floats), (_, expected_floats) in zip(
        actual_rows, expected_rows, strict=True
    ):
        for actual_value, expected_value in zip(
            actual_floats, expected_floats, strict=True
        ):
            assert math.isclose(actual_value, expected_value, rel_tol=1e-9), (
                key,
                actual_value,
                expected_value,
            )
