"""Helpers for comparing a DataFrame with expected rows or DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as tuples in a deterministic order, selecting ``columns`` if given."""
    return _sort_rows((df.selectExpr(*columns) if columns else df).collect())


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(expected_rows)


def run_duckdb_sql(
    archive_dir: str | Path, query: str
) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the archive tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(archive_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, archive_dir: str | Path, query: str) -> None:
    columns, rows = run_duckdb_sql(archive_dir, query)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_reprs, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(want) and got == want
