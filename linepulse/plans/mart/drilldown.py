"""Subscriber-level drill-down and subtotals for the KPI mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping_id, try_divide

from linepulse.functions.telecom import kbit_to_gb, tenure_days
from linepulse.plans.lines import LineViews, join_lines
from linepulse.storage.warehouse import MARTS, Warehouse

SUBTOTAL_KEYS = ("site_id", "screen_type", "p_segment")


def build_line_profiles(line_views: LineViews) -> DataFrame:
    """Join the six sources into one profile row per subscriber."""
    joined_df = join_lines(
        line_views.subscribers(),
        line_views.sites(),
        line_views.voice(),
        line_views.data(),
        line_views.tickets(),
        line_views.churned(),
    )
    return joined_df.fillna(0, ["tickets", "technical_tickets"]).select(
        "msisdn",
        "site_id",
        "line_type",
        "screen_type",
        "p_segment",
        tenure_days().alias("tenure_days"),
        "arpu",
        "voice_traffic",
        "volte_success_ratio",
        "volte_drop_ratio",
        "call_success_ratio_2g",
        "call_drop_ratio_2g",
        kbit_to_gb(col("data_traffic")).alias("data_gb"),
        "dl_throughput_4g",
        "dl_throughput_5g",
        "tickets",
        "technical_tickets",
        "churned",
    )


def subscriber_cx_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store one row per subscriber, for drilling down from a KPI to the underlying lines."""
    profiles_df = build_line_profiles(LineViews(spark, data_dir))
    return Warehouse(spark, warehouse_dir).replace(
        MARTS, "subscriber_cx_profile", profiles_df
    )


def additive_kpis() -> list[Column]:
    """Return additive sums and counts over subscribers that can be re-aggregated to any coarser grain."""
    return [
        count("*").alias("subs"),
        count_if("technical").alias("technical_subs"),
        count_if("churned").alias("churned_subs"),
        F.sum("arpu").alias("arpu_sum"),
        count("arpu").alias("arpu_count"),
        F.sum("dl_throughput_4g").alias("speed_sum"),
        count("dl_throughput_4g").alias("speed_count"),
        F.sum("data_traffic").alias("data_traffic"),
    ]


def derived_kpis() -> dict[str, Column]:
    """Return the KPI expressions derived from the columns of `additive_kpis`."""
    return {
        **{name: col(name) for name in ("subs", "technical_subs", "churned_subs")},
        "avg_arpu": try_divide("arpu_sum", "arpu_count"),
        "avg_dl_throughput_4g": try_divide("speed_sum", "speed_count"),
        "total_data_gb": kbit_to_gb(col("data_traffic")),
    }


def cx_kpi_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals for every grouping set of site, device and segment, averaging over subscribers.

    The cube runs on sums and counts pre-aggregated at the finest grain, to avoid expanding each subscriber eightfold.
    """
    line_views = LineViews(spark, data_dir)
    preaggregated_df = (
        join_lines(
            line_views.subscribers(),
            line_views.sites(),
            line_views.data(),
            line_views.technical(),
            line_views.churned(),
        )
        .groupBy(*SUBTOTAL_KEYS)
        .agg(*additive_kpis())
    )
    subtotals_df = preaggregated_df.cube(*SUBTOTAL_KEYS).agg(
        grouping_id().cast("int").alias("rollup_level"),
        *(
            F.sum(name).alias(name)
            for name in preaggregated_df.columns
            if name not in SUBTOTAL_KEYS
        ),
    )
    kpi_columns = (expr.alias(name) for name, expr in derived_kpis().items())
    return subtotals_df.select("rollup_level", *SUBTOTAL_KEYS, *kpi_columns)
