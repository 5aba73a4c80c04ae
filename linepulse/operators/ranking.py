"""Exact ranks, running totals and percentiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from linepulse.storage.scratch import materialize

_SLICE_KEYS = ["_group", "_slice"]


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Split `df` into sorted, evenly sized range partitions, regardless of group skew.

    The range boundaries are sampled, so the result is materialized: every downstream reader, and every retry
    after an executor failure, must see the same partitioning.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    materialized_df = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    return materialized_df.withColumn(
        "_group", struct(*group_cols) if group_cols else lit(0)
    )


def _with_offsets(partition_totals: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Replace the totals for each group and partition with the sum of preceding partitions and the group total."""
    group_window = Window.partitionBy("_group")
    cumulative_window = group_window.orderBy("_slice")
    offsets = {
        f"_{name}_offset": F.sum(name).over(cumulative_window) - col(name)
        for name in weight_cols
    }
    totals = {f"{name}_total": F.sum(name).over(group_window) for name in weight_cols}
    return partition_totals.withColumns(offsets | totals).drop(*weight_cols)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a 1-based `position` by ascending `order_cols`, and `group_size`. Empty `group_cols` ranks globally."""
    partitioned_df = _range_partition(df, group_cols, order_cols)
    partition_sizes = partitioned_df.groupBy(*_SLICE_KEYS).agg(
        count("*").alias("rows"), F.min("_row").alias("_first_row")
    )
    return partitioned_df.join(
        _with_offsets(partition_sizes, ["rows"]), _SLICE_KEYS
    ).selectExpr(
        *df.columns,
        "_rows_offset + _row - _first_row + 1 AS position",
        "rows_total AS group_size",
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total `<weight>_so_far` and the group total `<weight>_total` for each weight."""
    partitioned_df = _range_partition(df, group_cols, order_cols)
    partition_totals = partitioned_df.groupBy(*_SLICE_KEYS).agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
    partition_window = (
        Window.partitionBy(*_SLICE_KEYS)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(
        _with_offsets(partition_totals, weight_cols), _SLICE_KEYS
    ).select(
        *df.columns,
        *(
            (col(f"_{name}_offset") + F.sum(name).over(partition_window)).alias(
                f"{name}_so_far"
            )
            for name in weight_cols
        ),
        *(f"{name}_total" for name in weight_cols),
    )


def value_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the count `n`, cumulative count `n_so_far` and group total `n_total` per group and non-null value."""
    counts = (
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("n"))
    )
    return with_running_totals(counts, group_cols, [value_col], ["n"])


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
) -> DataFrame:
    """Return each group's `value_count` and one linearly interpolated percentile for each name in `levels`."""

    def build_value_at_expr(index: str) -> str:
        return f"min(CASE WHEN n_so_far > {index} THEN {value_col} END)"

    def build_percentile_expr(level: float) -> str:
        index = f"{level}D * (n_total - 1)"
        lower = build_value_at_expr(f"floor({index})")
        upper = build_value_at_expr(f"ceil({index})")
        return f"{lower} + max({index} - floor({index})) * ({upper} - {lower})"

    return (
        value_distribution(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("value_count"),
            *(
                expr(build_percentile_expr(level)).alias(name)
                for name, level in levels.items()
            ),
        )
    )
