"""Skew-resistant joins and unions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    last,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from linepulse.operators.keys import find_frequent_keys
from linepulse.storage.scratch import materialize

NUM_SALTS = 256
# A key is hot if it has more rows than this fraction of an average shuffle partition.
HOT_FRACTION = 0.25
# The smallest share of rows that the frequent-key sketch can resolve.
MIN_HOT_KEY_SHARE = 1 / 30_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def left_star_join(
    base_df: DataFrame, right_dfs: Iterable[DataFrame], *keys: str
) -> DataFrame:
    """Left-join each of `right_dfs` onto `base_df`. Inputs already aggregated by `keys` need no further shuffle."""
    return reduce(
        lambda joined, right: joined.join(right, list(keys), "left"), right_dfs, base_df
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the broadcast threshold. Unknown sizes exceed it."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str | None = None,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a materialized `lookup_df` that has at most one row per key.

    A lookup within the session's broadcast threshold is left for Spark to broadcast. Otherwise, each hot key,
    including null, is salted by the hash of `spread_by` in proportion to its row count, and only those keys'
    lookup rows are replicated. Hot keys are detected with one sketch of the key column, without shuffling rows.
    If `df` is expensive to compute, pass the materialized table that its keys come from as `keys_from`.

    Without `spread_by`, rows are salted by position, which also separates duplicates. They must then be read
    from files with no intervening shuffle, so that a retried task assigns the same salts.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, key, how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_share = max(HOT_FRACTION / num_partitions, MIN_HOT_KEY_SHARE)
    key_hash = xxhash64(key).alias("_hash")
    frequent_keys = find_frequent_keys(
        (df if keys_from is None else keys_from).select(key_hash), "_hash", min_share
    )
    # Fewer than 2 / min_share keys can be hot, so the broadcast size is bounded.
    hot_keys = broadcast(
        materialize(
            frequent_keys.selectExpr(
                "_hash", f"ceil(approx_rows / all_rows / {min_share}D) AS _salts"
            )
        )
    )

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        return (
            input_df.select("*", key_hash)
            .join(hot_keys, "_hash", "left")
            .fillna(1, ["_salts"])
            .drop("_hash")
        )

    salt_hash = xxhash64(spread_by or monotonically_increasing_id())
    salted_df = with_salt_count(df).withColumn("_salt", pmod(salt_hash, "_salts"))
    replicated_lookup = with_salt_count(lookup_df).withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    )
    return salted_df.join(replicated_lookup, [key, "_salt"], how).drop(
        "_salt", "_salts"
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    spread_by: str,
) -> DataFrame:
    """Left-join on `keys`, salting those that satisfy `is_hot`. Every hot key must be present in `right`."""
    salt_count = when(is_hot, NUM_SALTS).otherwise(1)
    replicated_left = left.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    salted_right = right.withColumns(
        {"_salt": pmod(F.hash(spread_by), salt_count), "_matched": lit(True)}
    )
    joined = replicated_left.join(salted_right, [*keys, "_salt"], "left")
    return joined.where((salt_count == 1) | col("_matched")).drop("_salt", "_matched")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on `keys`, treating nulls as equal, as GROUP BY does."""

    def pack_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("_keys", struct(*keys)).drop(*keys)

    joined = pack_keys(left).join(pack_keys(right), "_keys", how)
    return joined.select("_keys.*", *joined.drop("_keys").columns)


def asof_join(
    left: DataFrame, right: DataFrame, key: str, date_col: str, matched_day: str
) -> DataFrame:
    """Join each left row to its key's entire latest right row on or before `date_col`, or to nulls if none exists.

    Both sides must have at most one row per key and day, so the number of days bounds the sort size per key.
    Using a union and a forward fill instead of a range join keeps the work linear.
    """
    value_cols = [name for name in right.columns if name not in (key, date_col)]
    filtered_right = right.join(left.select(key), key, "left_semi")
    packed_right = filtered_right.select(
        key,
        date_col,
        struct(col(date_col).alias(matched_day), *value_cols).alias("_right"),
    )
    timeline = union_all([left.withColumn("_is_left", lit(True)), packed_right])
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_is_left")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "_right", last("_right", ignorenulls=True).over(fill_window)
        )
        .where("_is_left")
        .select(*left.columns, "_right.*")
    )


def with_group_aggregate(
    df: DataFrame,
    group_col: str,
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
    spread_by: str,
) -> DataFrame:
    """Add each non-null group's `agg_func(value_col)` to its rows, like a window aggregate but salted.

    `agg_func` must be able to merge its own partial results, as sum, min and max do. Groups are salted by the
    hash of `spread_by`, so only their partial aggregates are merged in a single task.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(NUM_SALTS)))
    aggregates = (
        salted_df.groupBy(group_col, "_salt")
        .agg(agg_func(value_col).alias(output_col))
        .withColumn(
            output_col, agg_func(output_col).over(Window.partitionBy(group_col))
        )
    )
    return salted_df.join(aggregates, [group_col, "_salt"]).drop("_salt")
