"""Assertion helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from labeltrail.definitions import definition
from labeltrail.sources.schemas import SCHEMAS

SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}


def open_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each source table in ``folder``."""
    conn = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return conn


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        )
        assert (
            rows_match
        ), f"{len(actual)} rows against {len(expected)}; first difference:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_definition(result_df: DataFrame, job_name: str, folder: str) -> int:
    """Run ``assert_matches_sql`` against the job's SQL definition and return the row count."""
    return assert_matches_sql(result_df, definition(job_name), folder)


def assert_matches_sql(result_df: DataFrame, query: str, folder: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    with open_duckdb(folder) as conn:
        expected = conn.sql(query)
        expected_types = [
            SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        rows = result_df.collect()
        assert_same_rows(rows, expected.fetchall())
    return len(rows)
