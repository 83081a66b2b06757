"""Helpers for comparing results with DuckDB reference queries and with each other."""

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Execute SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.execute(sql)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the SQL query, ignoring row order."""
    expected = run_sql(sql, data_dir)
    assert result.columns == [
        column[0] for column in expected.description
    ], result.columns
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"{got} instead of {wanted}"


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    doubles = [value + 0.0 for value in row if isinstance(value, float)]
    lists = [
        list(map(_format_rounded, value)) for value in row if isinstance(value, list)
    ]
    return exact_values, doubles, lists


def _format_rounded(value: object) -> str:
    return f"{value:.6g}" if isinstance(value, float) else repr(value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
