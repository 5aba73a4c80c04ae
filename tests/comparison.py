"""Helpers for comparing a DataFrame with the result of a reference SQL query on the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from linepulse.plain_sql import expand_includes
from linepulse.sources.registry import SCHEMAS

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `query` in DuckDB and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(expand_includes(query))
        dtypes = [str(dtype).lower() for dtype in result.types]
        return (
            list(
                zip(
                    result.columns,
                    [SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in dtypes],
                )
            ),
            result.fetchall(),
        )


def run_sql_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(query, data_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [value is None for value in row],
            [value for value in row if isinstance(value, float)],
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for left, right in zip(
        sorted(map(tuple, actual), key=sort_key),
        sorted(map(tuple, expected), key=sort_key),
    ):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} expected"


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df.collect(), expected_rows)
