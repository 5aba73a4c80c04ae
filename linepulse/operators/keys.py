"""Deduplication by key and hot key detection.

These operators use aggregations rather than windows, so a hot key's rows are combined map-side and only
one row per task is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, struct

# Sketches are merged in two stages, first within this many groups, to limit how many any one task merges.
SKETCH_MERGE_GROUPS = 256


def summarize_key_consistency(df: DataFrame, *keys: str) -> DataFrame:
    """Return one arbitrary row per non-null key, with its `row_count` and whether all its rows `agree`.

    Rows are compared by a null-safe 64-bit hash. This shuffles one row per key rather than a min and a max row,
    allows unused columns to be pruned, and keeps numeric columns in a hash aggregate.
    """
    value_cols = [name for name in df.columns if name not in keys]
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_expr = (
        f"xxhash64(0{''.join(f', {name}, isnull({name})' for name in value_cols)})"
    )
    return (
        df.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .selectExpr("*", f"{hash_expr} AS _digest")
        .groupBy(*keys)
        .agg(
            *(expr(f"any_value({name}) AS {name}") for name in value_cols),
            count("*").alias("row_count"),
            expr("min(_digest) = max(_digest) AS agree"),
        )
    )


def one_row_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by `keys`, dropping null keys and keys with conflicting rows, none of which can be trusted."""
    return (
        summarize_key_consistency(df, *keys).where("agree").drop("row_count", "agree")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_cols`. Tied rows must be exact duplicates."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    grouped = df.groupBy(*keys)
    if len(order_cols) == 1:
        # Aggregating each column separately allows column pruning and keeps numeric columns in a hash aggregate.
        latest = grouped.agg(
            *(
                expr(f"max_by({name}, {order_cols[0]}) AS {name}")
                for name in (*order_cols, *value_cols)
            )
        )
    else:
        latest = grouped.agg(
            F.max(struct(*order_cols, *value_cols)).alias("latest")
        ).select(*keys, "latest.*")
    return latest.select(*df.columns)


def flag_distinct_keys(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Return the distinct non-null keys with `flag_col` set to true, so an event log joins without fan-out."""
    return (
        df.where(f"{key} IS NOT NULL")
        .select(key)
        .distinct()
        .withColumn(flag_col, lit(True))
    )


def find_frequent_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return (key, `approx_rows`, `all_rows`) for every non-null key with at least `min_share` of the rows.

    Only sketches are shuffled. The estimation error is below a fifth of `min_share` and the threshold is three
    quarters of it, so there are no false negatives and no key below half of `min_share` is returned.
    """
    threshold = 0.75 * min_share
    max_keys = math.ceil(1 / threshold)
    max_items_tracked = 20 * max_keys
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_keys})"
    # The second stage groups by a constant so that empty input yields no rows rather than an untyped sketch.
    return (
        df.where(f"{key} IS NOT NULL")
        .select(key, (spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merger"))
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate({key}, {max_items_tracked}) AS sketch"),
            count("*").alias("all_rows"),
        )
        .groupBy(lit("all"))
        .agg(expr(f"{top_k_expr} AS top"), F.sum("all_rows").alias("all_rows"))
        .selectExpr(f"inline(top) AS ({key}, approx_rows)", "all_rows")
        .where(col("approx_rows") >= threshold * col("all_rows"))
    )
