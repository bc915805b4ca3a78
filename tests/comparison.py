"""Compare Spark and DuckDB results row by row, with a tolerance only for floating-point summation order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps as naive UTC datetimes regardless of the system time zone."""
    return [_strip_timezone(row) for row in df.toArrow().to_pylist()]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in row order, as tuples for multiple columns or scalars for a single column."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[dict]:
    return [
        _strip_timezone(row)
        for row in connect_duckdb(data_dir).sql(sql).to_arrow_table().to_pylist()
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _is_close(row, expected_row), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert_same_rows(
        _strip_timezone(actual.to_pylist()), _strip_timezone(expected.to_pylist())
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _strip_timezone(value):
    if isinstance(value, dict):
        return {name: _strip_timezone(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_strip_timezone(item) for item in value]
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _row_sort_key(row: dict) -> tuple:
    """Build a sort key with exact values first, so that floating-point error cannot misalign rows."""
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | list | dict)
    ]
    return (
        exact_values,
        [value for value in values if isinstance(value, float)],
        repr(values),
    )


def _is_close(one, other) -> bool:
    if isinstance(one, dict) and isinstance(other, dict):
        return one.keys() == other.keys() and all(
            _is_close(one[name], other[name]) for name in one
        )
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
