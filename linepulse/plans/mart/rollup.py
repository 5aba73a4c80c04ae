"""The definition of the KPI mart.

The mart is equivalent to left-joining the subscriber base to the other five sources on msisdn and aggregating,
so a line duplicated in several sources counts once per combination of its rows. That join fan-out is never
materialized. Instead, each source is pre-aggregated per line (row counts, sums, non-null counts), the summaries
are joined, and each sum is weighted by the product of the line's row counts in the other sources. A line
then has one row per mart group, which also turns the three distinct counts into plain counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from linepulse.functions.telecom import (
    TECHNICAL,
    is_technical,
    kbit_to_gb,
    site_id,
    tenure_bucket,
)
from linepulse.operators.joins import is_broadcastable, left_star_join, salted_left_join
from linepulse.operators.keys import find_frequent_keys
from linepulse.sources.registry import KEY, SOURCES

MART = "mart_cx_kpi_rollup"
MART_KEYS = (
    "site_id",
    "screen_type",
    "p_segment",
    "sr_classification",
    "tenure_bucket",
)
# A key with at least this share of a large location table may have too many sites for a single task.
HOT_KEY_MIN_SHARE = 0.001


class Metric(NamedTuple):
    name: str
    kind: Literal["mean", "sum", "gigabytes"]
    source: str
    column: str


# The mart's metrics in output column order, each with its aggregation type and source column.
METRICS = (
    Metric("avg_arpu", "mean", "subscribers", "arpu"),
    Metric("total_voice_traffic", "sum", "subscribers", "voice_traffic"),
    Metric("avg_call_success_2g", "mean", "network_voice", "call_success_ratio_2g"),
    Metric("avg_volte_success", "mean", "subscribers", "volte_success_ratio"),
    Metric("avg_call_drop_2g", "mean", "network_voice", "call_drop_ratio_2g"),
    Metric("avg_volte_drop", "mean", "subscribers", "volte_drop_ratio"),
    Metric("total_data_gb", "gigabytes", "network_data", "data_traffic"),
    Metric("total_dl_4g_gb", "gigabytes", "network_data", "dl_traffic_4g"),
    Metric("total_dl_5g_gb", "gigabytes", "network_data", "dl_traffic_5g"),
    Metric("avg_dl_throughput_4g", "mean", "network_data", "dl_throughput_4g"),
    Metric("avg_dl_throughput_5g", "mean", "network_data", "dl_throughput_5g"),
)


def build_kpi_rollup(
    sources: Mapping[str, DataFrame], unique_keys: bool = False, per: Sequence[str] = ()
) -> DataFrame:
    """Build the mart from the six sources, keyed by name, optionally also grouping by their shared `per` columns.

    Set `unique_keys` only when every source except complaints is known to have one row per line; the per-line
    aggregations are then skipped.
    """
    return roll_up(build_line_facts(sources, unique_keys, per), per)


def build_line_facts(
    sources: Mapping[str, DataFrame], unique_keys: bool = False, per: Sequence[str] = ()
) -> DataFrame:
    """Join the per-line summaries of subscribers, their locations and any other given sources."""
    summaries = {
        name: summarise_source(name, df, unique_keys, per)
        for name, df in sources.items()
    }
    subscribers_df = summaries.pop("subscribers")
    sites_df = summaries.pop("device_location")
    # Only sites can have many rows per line, so join them last and salt the hot keys to mitigate skew.
    facts_df = left_star_join(subscribers_df, summaries.values(), KEY, *per)
    join_keys = [KEY, *per]
    if not unique_keys and (hot_keys := _find_hot_keys(sources["device_location"])):
        return salted_left_join(
            facts_df, sites_df, join_keys, col(KEY).isin(hot_keys), spread_by="site_id"
        )
    return facts_df.join(sites_df, join_keys, "left")


def summarise_source(
    source: str, df: DataFrame, unique_keys: bool = False, per: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate a source to one row per line and combination of the mart keys that it provides."""
    if source == "complaints":
        complainants_df = df.where(is_technical()).select(KEY, *per).distinct()
        return complainants_df.withColumn("sr_classification", lit(TECHNICAL))
    measure_exprs = {f"{source}_rows": "1L"}
    for metric in METRICS:
        if metric.source == source:
            measure_exprs[f"{metric.column}_sum"] = metric.column
            if metric.kind == "mean":
                measure_exprs[f"{metric.column}_count"] = (
                    f"nvl2({metric.column}, 1L, 0L)"
                )
    group_keys = [KEY, *per, *_mart_keys_from(source)]
    if unique_keys:
        return df.select(
            *group_keys,
            *(F.expr(f"{expr} AS {name}") for name, expr in measure_exprs.items()),
        )
    return df.groupBy(*group_keys).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in measure_exprs.items())
    )


def roll_up(facts_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate the joined summaries of all six sources to the mart grain."""
    return facts_df.groupBy(*per, *MART_KEYS).agg(
        count(KEY).alias("total_subs"),
        count("sr_classification").alias("total_technical_complaints"),
        count("churn_label_rows").alias("total_churned_users"),
        *(_weighted_aggregate(metric).alias(metric.name) for metric in METRICS),
    )


def _find_hot_keys(locations_df: DataFrame) -> list[int]:
    return (
        []
        if is_broadcastable(locations_df)
        else [
            row[KEY]
            for row in find_frequent_keys(
                locations_df, KEY, HOT_KEY_MIN_SHARE
            ).collect()
        ]
    )


def _mart_keys_from(source: str) -> list[str | Column]:
    if source == "subscribers":
        return ["screen_type", "p_segment", tenure_bucket().alias("tenure_bucket")]
    if source == "device_location":
        return [site_id().alias("site_id")]
    return []


def _weighted_aggregate(metric: Metric) -> Column:
    other_sources = (
        name
        for name, source in SOURCES.items()
        if source.one_row_per_line and name != metric.source
    )
    weight_sql = " * ".join(
        f"coalesce(double({name}_rows), 1D)" for name in other_sources
    )
    weighted_sum = F.expr(f"sum({metric.column}_sum * ({weight_sql}))")
    if metric.kind == "mean":
        return try_divide(
            weighted_sum, F.expr(f"sum({metric.column}_count * ({weight_sql}))")
        )
    return kbit_to_gb(weighted_sum) if metric.kind == "gigabytes" else weighted_sum
