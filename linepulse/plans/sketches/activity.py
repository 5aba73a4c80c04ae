"""Approximate network feed metrics: distinct line counts, throughput quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
)

from linepulse.functions.telecom import unpivot_speed_by_technology
from linepulse.operators.joins import union_all
from linepulse.operators.keys import find_frequent_keys
from linepulse.operators.sequences import explode_days
from linepulse.plans.lines import HAS_KEY_AND_DATE, LineViews, join_lines, valid_records
from linepulse.sources.registry import KEY
from linepulse.sources.tables import read_table
from linepulse.storage.warehouse import MARTS, Warehouse

# 2^14 registers take about 8 KB and give a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

FEEDS = ("complaints", "network_voice_history", "network_data_history")


def _read_active_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "network_data_history").where(
        f"{HAS_KEY_AND_DATE} AND data_traffic > 0"
    )


def approx_weekly_site_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct lines that used data per site and week.

    The site join requires a shuffle by line, so records are pre-aggregated to one row per line and week.
    Counting those rows is cheaper than building a sketch per site and week, so the result is exact.
    """
    line_weeks = (
        _read_active_records(spark, data_dir)
        .groupBy(KEY, trunc("dt", "week").alias("week_start"))
        .agg(count("*").alias("records"))
    )
    return (
        join_lines(line_weeks, LineViews(spark, data_dir).sites())
        .groupBy("site_id", "week_start")
        .agg(F.sum("records").alias("row_count"), count("*").alias("approx_lines"))
    )


def build_daily_line_sketches(records: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of the lines per `dt`."""
    return records.groupBy("dt").agg(hll_sketch_agg(KEY, HLL_BITS).alias("sketch"))


def estimate_rolling_distinct_lines(
    sketches: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Estimate distinct lines over trailing `windows`, given in days, for each date that has a sketch."""
    return (
        sketches.withColumn("window_days", explode(lit(list(windows))))
        .withColumn("end_dt", explode_days("dt", col("window_days") - 1))
        .groupBy("end_dt", "window_days")
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_lines"),
            F.max("dt").alias("last_dt"),
        )
        .where("last_dt = end_dt")
        .drop("last_dt")
    )


def approx_rolling_active_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    windows: Sequence[int] = (1, 7, 31),
) -> DataFrame:
    """Store daily sketches of active lines and estimate all rolling counts from the stored sketches."""
    sketches = build_daily_line_sketches(_read_active_records(spark, data_dir))
    return estimate_rolling_distinct_lines(
        Warehouse(spark, warehouse_dir).replace(
            MARTS, "active_line_sketches", sketches
        ),
        windows,
    )


def approx_throughput_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of download speed per day and technology."""
    return (
        valid_records(read_table(spark, data_dir, "network_data_history"))
        .select("dt", unpivot_speed_by_technology())
        .where("speed >= 0")
        .groupBy("dt", "technology")
        .agg(
            count("*").alias("measured_lines"),
            percentile_approx("speed", [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(
                "levels"
            ),
        )
        .selectExpr(
            "dt",
            "technology",
            "measured_lines",
            "levels[0] AS p05",
            "levels[1] AS p50",
            "levels[2] AS p95",
        )
    )


def approx_frequent_reporters(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the lines that account for at least `share` of a feed's rows and would skew counts and joins."""
    return union_all(
        find_frequent_keys(read_table(spark, data_dir, feed), KEY, share).selectExpr(
            f"'{feed}' AS source_name", KEY, "approx_rows", "all_rows AS source_rows"
        )
        for feed in FEEDS
    )
