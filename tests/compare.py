"""Inspect Spark results and compare them with DuckDB's."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from draftlens.sqltext import load_sql

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def sql_to_pandas(data_dir, query):
    """Run a DuckDB query against a data folder and return a pandas DataFrame."""
    with connect(data_dir) as connection:
        return connection.sql(query).df()


def physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_matches_sql(actual_df, query_name, data_dir):
    """Assert that the columns, types and rows match the named SQL query, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(load_sql(query_name))
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    actual = _normalize_and_sort(actual)
    expected = _normalize_and_sort(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_and_sort(rows):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
        ]

    def normalize_timezone(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return sorted((tuple(map(normalize_timezone, row)) for row in rows), key=sort_key)


def _values_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
