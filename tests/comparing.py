"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lossbook.tables import TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table found in the folder."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: list[tuple],
    expected: list[tuple],
    float_indices: frozenset[int] = frozenset(),
) -> None:
    """Assert that the rows match in any order. Doubles, located at `float_indices`, are compared with a tolerance."""

    def sort_rows(rows):
        return sorted(
            map(tuple, rows),
            key=lambda row: _sort_key(
                [v for i, v in enumerate(row) if i not in float_indices]
            ),
        )

    pairs = zip(sort_rows(actual), sort_rows(expected))
    mismatches = [
        (row, expected_row)
        for row, expected_row in pairs
        if not all(map(_values_match, row, expected_row))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (got, expected): {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, query: str, folder) -> int:
    """Assert that column names, column order, types and rows match the query result. Return the row count."""
    expected = connect(folder).sql(query)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types))
    rows = result_df.collect()
    assert_same_rows(
        rows,
        expected.fetchall(),
        frozenset(i for i, dtype in enumerate(types) if dtype == "double"),
    )
    return len(rows)


def physical_plan(df: DataFrame) -> str:
    """Return the `explain` output, which shows the final plan if the DataFrame has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
