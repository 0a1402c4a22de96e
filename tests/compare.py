"""Helpers for comparing a job's output with its reference SQL query."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.sources.extracts import SCHEMAS


def connect_to_extracts(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per extract in `data_dir`."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
    return conn


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the extracts in `data_dir`."""
    with connect_to_extracts(data_dir) as conn:
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same schema and rows as the query result, ignoring row order."""
    assert_tables_equal(df.toArrow(), run_sql(data_dir, sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and row multisets match, within a floating-point tolerance."""
    actual_cols = _column_signatures(actual)
    expected_cols = _column_signatures(expected)
    assert (
        actual_cols == expected_cols
    ), f"got columns {actual_cols} instead of {expected_cols}"
    actual_rows = Counter(_to_rows(actual))
    expected_rows = Counter(_to_rows(expected))
    unexpected = sorted((actual_rows - expected_rows).elements(), key=_row_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_row_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
    for row, expected_row in zip(unexpected, missing):
        assert all(
            map(_values_match, row, expected_row)
        ), f"got {row} instead of {expected_row}"


def _column_signatures(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return value == wanted
