"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import io
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

DATASETS = (
    "raw_trips",
    "trip_feed",
    "trip_files",
    "trip_file_lines",
    "report_requests",
)


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in _to_arrow(result).columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def plan_of(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = rows_of(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if actual_row != tuple(expected_row):
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that a result's column names, types and rows match those of a DuckDB query."""
    actual = _to_arrow(result)
    expected = run_sql(data_dir, query)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(rows_of(actual), rows_of(expected))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_key(row: tuple) -> list:
    def to_sortable(value) -> tuple:
        if isinstance(value, (int, float)):
            return 0, round(value, 7)
        return 1, value.isoformat() if isinstance(value, datetime) else repr(value)

    return [to_sortable(value) for value in row]
