"""Per-column statistics of a table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame


def compute_column_statistics(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Compute one row of statistics per column in a single pass, even for an empty table.

    `statistics(column)` maps each output column name to a SQL aggregate over `column`.
    """

    def build_stats_struct(column: str) -> str:
        fields = (
            f"{aggregate} AS {name}" for name, aggregate in statistics(column).items()
        )
        return f"struct('{column}' AS column_name, {', '.join(fields)})"

    return df.selectExpr(
        f"array({', '.join(map(build_stats_struct, columns))}) AS columns"
    ).selectExpr("inline(columns)")


def counts(column: str) -> dict[str, str]:
    """Return SQL aggregates for `row_count`, `null_count` and exact `distinct_count`."""
    return {
        "row_count": "count(*)",
        "null_count": f"count(*) - count({column})",
        "distinct_count": f"count(DISTINCT {column})",
    }
