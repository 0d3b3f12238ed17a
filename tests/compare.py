"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from casemill.schemas import INPUT_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table present in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        _sort_rows(r.collect() if isinstance(r, DataFrame) else r)
        for r in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(map(_same, left, right))
        assert (
            rows_match
        ), f"{len(actual_rows)} rows against {len(expected_rows)}; first difference: {left} against {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unexpected: {actual_rows[len(expected_rows):][:3]}, missing: {expected_rows[len(actual_rows):][:3]}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame's columns and rows match a DuckDB query over the same tables."""
    with connect(data_dir) as connection:
        result = connection.execute(sql)
        assert actual.columns == [column[0] for column in result.description]
        assert_rows(actual, result.fetchall())
