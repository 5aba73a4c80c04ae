"""General-purpose column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import count, count_if, expr, when


def first_match(
    cases: Sequence[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. Null conditions are treated as false."""
    case_expr = when(*cases[0])
    for condition, value in cases[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def bucketize(
    value: Column, upper_bounds: Sequence[tuple[float, str]], default: str
) -> Column:
    """Return the label of the first upper bound >= `value`, or `default` for larger values and nulls."""
    return first_match(
        [(value <= bound, label) for bound, label in upper_bounds], default
    )


def fraction_true(flag: str | Column) -> Column:
    """Return an aggregate expression for the fraction of rows where `flag` is true."""
    return count_if(flag) / count("*")


def positive_or_null(col_name: str) -> Column:
    """Return the column value if it is positive, otherwise null."""
    return expr(f"CASE WHEN {col_name} > 0 THEN {col_name} END")


def non_negative_or_null(col_name: str) -> Column:
    """Return the column value if it is non-negative, otherwise null."""
    return expr(f"CASE WHEN {col_name} >= 0 THEN {col_name} END")


def valid_ratio_or_null(col_name: str) -> Column:
    """Return the column value if it is in [0, 1], otherwise null."""
    return expr(f"CASE WHEN {col_name} BETWEEN 0 AND 1 THEN {col_name} END")
