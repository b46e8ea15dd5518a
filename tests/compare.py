"""Compare query results as multisets of rows, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of session or system time zone."""
    return [
        {
            name: v.astimezone(UTC) if isinstance(v, datetime) else v
            for name, v in row.items()
        }
        for row in _as_arrow(result).to_pylist()
    ]


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that both results have the same columns and rows, ignoring row order."""
    actual_rows = _sort_rows(collect_rows(actual))
    expected_rows = _sort_rows(
        expected if isinstance(expected, list) else collect_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, but {len(expected_rows)} are expected"


def assert_matches_sql(
    actual: DataFrame | pa.Table, query: str, data_dir: str | Path
) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    table = _as_arrow(actual)
    assert _column_types(table) == _column_types(expected)
    assert_rows_equal(table, expected)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_rows(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        exact_keys = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        float_keys = [
            (math.isnan(v), v if v == v else 0)
            for v in row.values()
            if isinstance(v, float)
        ]
        return exact_keys, float_keys

    return sorted(rows, key=sort_key)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
