"""Helpers for comparing query results regardless of row order."""

import io
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout

import duckdb
import pyarrow.parquet as pq

from tests.support.made_up import TABLE_NAMES


def plain(value):
    """Recursively convert structs and lists to nested tuples."""
    if isinstance(value, dict):
        value = value.values()
    elif not isinstance(value, (list, tuple)):
        return value
    return tuple(map(plain, value))


def collect_rows(df):
    return [plain(row) for row in df.toArrow().to_pylist()]


def _sort_key(value):
    if isinstance(value, tuple):
        return f"({','.join(map(_sort_key, value))})"
    return "" if isinstance(value, float) else repr(value)


def _values_equal(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order, comparing floats to float32 precision."""
    actual, expected = (
        sorted(rows, key=lambda row: (_sort_key(row), repr(row)))
        for rows in (collect_rows(df), map(plain, expected))
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{df.columns}\nfound    {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def contents(root_dir):
    """Count the occurrences of each row in each Parquet table under ``root_dir``, without using Spark."""
    return Counter(
        (path.parent.relative_to(root_dir), repr(list(row.values())))
        for path in root_dir.rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    )


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_duckdb(data_dir, sql):
    """Run a SQL query over the dataset's tables in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_NAMES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def started_together(request, check):
    """Run ``check`` concurrently for the selected cases of a test class and yield their futures, keyed by test name.

    Query planning dominates the runtime on small data, so this speeds up the suite considerably. Each case's
    ``shop`` parameter names a fixture, whose value is passed to ``check`` as ``folder``.
    """
    cases = {
        item.name: dict(item.callspec.params)
        for item in request.session.items
        if item.cls is request.cls
    }
    for case in cases.values():
        case["folder"] = request.getfixturevalue(case.pop("shop"))
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(check, **case) for name, case in cases.items()}
    finally:
        pool.shutdown(cancel_futures=True)
