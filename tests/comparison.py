"""Order-insensitive comparison of Spark results with DuckDB results or literal rows."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from funnel_analytics.schemas import INPUT_TABLES

# JSON string columns, compared ignoring whitespace, key order and number formatting.
JSON_COLUMNS = {"json_value", "conversion_data", "tags"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return connection


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, converting timestamps to naive UTC datetimes."""
    result = result.select(list(columns)) if columns else result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `result` has exactly the expected rows, within floating-point tolerance."""
    _assert_rows_equal(rows_of(result), _sort_rows(expected))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same columns and rows as DuckDB returns for `sql`."""
    actual = result.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    _assert_rows_equal(
        rows_of(_canonicalize_json(actual)), rows_of(_canonicalize_json(expected))
    )


def _canonicalize_json(table: pa.Table) -> pa.Table:
    for name in JSON_COLUMNS.intersection(table.column_names):
        normalized = [
            text and json.dumps(json.loads(text, parse_int=float), sort_keys=True)
            for text in table[name].to_pylist()
        ]
        table = table.set_column(
            table.column_names.index(name), name, pa.array(normalized, pa.string())
        )
    return table


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[list[str], list[str]]:
        rounded_floats = [f"{value:.6g}" for value in row if isinstance(value, float)]
        return [
            "" if isinstance(value, float) else repr(value) for value in row
        ], rounded_floats

    return sorted(rows, key=sort_key)


def _assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
