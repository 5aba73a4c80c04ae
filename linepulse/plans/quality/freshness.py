"""Freshness and completeness reports that detect late or partial deliveries, which content checks miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lag, lit, when

from linepulse.operators.joins import union_all
from linepulse.plans.history.calendar import SnapshotCalendar
from linepulse.plans.ingest.load import list_run_dates
from linepulse.plans.lines import HAS_KEY_AND_DATE
from linepulse.sources.landing import resolve_file_layouts, route_lines
from linepulse.sources.registry import HISTORIES, KEY, SOURCES
from linepulse.sources.tables import read_table, create_small_df


def feed_arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many days each feed took to deliver 95%, 99% and 100% of a day's subscriber lines.

    This shows how long a report must wait for late-arriving data. A line's arrival time is that of its first
    record, and it is on time if loaded by the next day. `corrected_lines` counts lines with multiple versions.
    """

    def count_arrivals_by_lag(feed: str) -> DataFrame:
        return (
            read_table(spark, data_dir, feed)
            .where(HAS_KEY_AND_DATE)
            .groupBy(KEY, "dt")
            .agg(
                F.min("loaded_at").alias("first_arrival"),
                expr("min(record_id) < max(record_id) AS corrected"),
            )
            .groupBy("dt", expr("datediff(date(first_arrival), dt) AS lag_days"))
            .agg(
                count("*").alias("lines"),
                count_if("corrected").alias("corrected_lines"),
            )
            .withColumn("source_name", lit(feed))
        )

    day_window = Window.partitionBy("source_name", "dt")
    return (
        union_all(map(count_arrivals_by_lag, HISTORIES))
        .withColumns(
            {
                "arrived": F.sum("lines").over(day_window.orderBy("lag_days")),
                "total": F.sum("lines").over(day_window),
            }
        )
        .groupBy("source_name", "dt")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("corrected_lines").alias("corrected_lines"),
            expr("sum(if(lag_days <= 1, lines, 0)) / sum(lines) AS on_time_share"),
            *(
                expr(
                    f"min(if(100 * arrived >= {percent} * total, lag_days, NULL)) AS days_to_{percent}"
                )
                for percent in (95, 99, 100)
            ),
        )
    )


def delivery_volume_change(
    spark: SparkSession, data_dir: str, max_turnover: float = 0.2
) -> DataFrame:
    """Compare each source's subscriber lines with its previous delivery to detect truncated or wrong extracts.

    A partial extract passes every key and accepted-value check. A delivery is flagged as `suspect` if added
    plus dropped lines exceed `max_turnover` times the previous line count. The ticket log covers different
    lines every day, so only the change in its line count is considered.
    """
    landing_df = read_table(spark, data_dir, "landing_lines")
    calendar = SnapshotCalendar(list_run_dates(landing_df))
    key_window = Window.partitionBy("source_name", KEY).orderBy("run_date")
    volumes_df = (
        route_lines(landing_df, resolve_file_layouts(landing_df))
        .groupBy(col("destination").alias("source_name"), KEY, "run_date")
        .count()
        .withColumn(
            "stayed", lag("run_date").over(key_window) == calendar.previous("run_date")
        )
        .groupBy("run_date", "source_name")
        .agg(
            F.sum("count").alias("loaded_rows"),
            count(KEY).alias("lines"),
            count_if(col("stayed") & isnotnull(KEY)).alias("stayed"),
        )
    )
    is_snapshot = col("source_name").isin(
        [name for name, source in SOURCES.items() if source.one_row_per_line]
    )
    turnover = when(is_snapshot, expr("added_lines + dropped_lines")).otherwise(
        expr("abs(lines - lines_before)")
    )
    expected_deliveries = [(day, source) for day in calendar.days for source in SOURCES]
    return (
        create_small_df(spark, expected_deliveries, "run_date date, source_name string")
        .join(volumes_df, ["run_date", "source_name"], "left")
        .fillna(0)
        .withColumn(
            "lines_before",
            lag("lines").over(Window.partitionBy("source_name").orderBy("run_date")),
        )
        .withColumn("added_lines", expr("nvl2(lines_before, lines - stayed, NULL)"))
        .withColumn("dropped_lines", expr("lines_before - stayed"))
        .withColumn("suspect", turnover > max_turnover * col("lines_before"))
        .drop("stayed")
    )
