"""Helpers for comparing results with expected rows, ignoring row order and floating-point error."""

import contextlib
import io
import math
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shelfwise.sources.tables import TABLE_SCHEMAS, get_table_path


def rows_of(result):
    """Collect a DataFrame or an iterable of dicts into a list of dicts."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def get_physical_plan(df, mode="simple"):
    """Return a DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def table(data_dir, name):
    """Read a Parquet table into a list of dicts without using Spark."""
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


def query_duckdb(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def _sort_key(row, columns):
    values = [
        row[name].timestamp() if isinstance(row[name], datetime) else row[name]
        for name in columns
    ]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | list)
    ]
    return exact_values, [value for value in values if isinstance(value, float)]


def _is_close(actual, expected):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(result, expected):
    """Assert that both inputs have the same columns and rows, ignoring order and floating-point error."""
    actual, expected = rows_of(result), rows_of(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = list(actual[0])
    assert sorted(columns) == sorted(expected[0])
    sorted_rows = (
        sorted(rows, key=lambda row: _sort_key(row, columns))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert not differences, actual_row
