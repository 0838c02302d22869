"""Helpers for comparing a job's output with a DuckDB query over the same tables."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def collect_column(df: DataFrame, value: Column | str) -> list:
    return [row[0] for row in df.select(value).collect()]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def job_name(value: object) -> str:
    """Return a short test id for either element of a (job, statement) pair."""
    return getattr(value, "__name__", "sql")


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame matches the query's column names, types and rows, ignoring row order."""
    expected = connect(data_dir).sql(sql)
    types = (str(data_type).lower() for data_type in expected.types)
    assert result_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, treating NaNs as equal and allowing for float rounding."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple[str, str]:
    floats = [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    return repr(
        [value if not isinstance(value, float) else float for value in row]
    ), repr(floats)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
