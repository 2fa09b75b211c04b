"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import io
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _sort_key(row: Sequence) -> list:
    """Sort by non-float values first, so that floating-point error cannot change the row order."""
    exact_key = [
        (1, value) if not isinstance(value, float | None) else (0, 0) for value in row
    ]
    return exact_key + [value if isinstance(value, float) else 0 for value in row]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that rows match, within a tolerance of 1e-9 for doubles and exactly otherwise."""
    double_flags = [dtype == "double" for _, dtype in df.dtypes]
    actual = collect_rows(df)
    expected = [
        tuple(
            float(value) if is_double and value is not None else value
            for value, is_double in zip(row, double_flags, strict=True)
        )
        for row in expected
    ]
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def _to_spark_type(dtype: str) -> str:
    """Normalize a DuckDB or Spark type to its Spark name. Decimals keep scale but not precision."""
    return _SPARK_TYPE_NAMES.get(dtype) or re.sub(
        r"decimal\([0-9]+,", "decimal(_,", dtype.lower()
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        expected = [
            (name, _to_spark_type(str(dtype))) for name, dtype, *_ in result.description
        ]
        assert [(name, _to_spark_type(dtype)) for name, dtype in df.dtypes] == expected
        assert_rows_equal(df, result.fetchall())
