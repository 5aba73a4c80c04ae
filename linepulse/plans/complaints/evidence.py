"""Point-in-time line attributes and network measurements around each complaint.

Complaints and measurements are reduced to one row per line and day and unioned into one timeline per line,
which avoids join fan-out for lines with many of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    expr,
    isnotnull,
    trunc,
    unix_date,
)

from linepulse.operators.joins import asof_join, union_all
from linepulse.plans.lines import (
    count_daily_technical_tickets,
    count_daily_tickets,
    valid_records,
)
from linepulse.sources.registry import KEY, NETWORK_VOICE
from linepulse.sources.tables import read_table


def voice_quality_at_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line's daily technical ticket counts to its latest voice measurement as of that day."""
    complaints = count_daily_technical_tickets(
        read_table(spark, data_dir, "complaints")
    )
    voice = valid_records(read_table(spark, data_dir, "network_voice_history"))
    joined = asof_join(
        complaints,
        voice.select(*NETWORK_VOICE.columns),
        KEY,
        "dt",
        matched_day="measured_dt",
    )
    return joined.selectExpr(
        *complaints.columns,
        "measured_dt",
        "datediff(dt, measured_dt) AS age_days",
        *NETWORK_VOICE.measures,
    )


def throughput_around_complaint(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compare a line's average 4G throughput over the `days` days before and after a technical complaint."""
    complaints = count_daily_technical_tickets(
        read_table(spark, data_dir, "complaints")
    ).selectExpr(KEY, "dt", "true AS complained")
    throughput = (
        valid_records(read_table(spark, data_dir, "network_data_history"))
        .where("dl_throughput_4g > 0")
        .join(complaints.select(KEY), KEY, "left_semi")
        .selectExpr(KEY, "dt", "dl_throughput_4g AS speed")
    )
    line_window = Window.partitionBy(KEY).orderBy("day_no")
    before_window = line_window.rangeBetween(-days, -1)
    after_window = line_window.rangeBetween(1, days)
    return (
        union_all([complaints, throughput])
        .withColumn("day_no", unix_date("dt"))
        .withColumns(
            {
                "days_before": count("speed").over(before_window),
                "days_after": count("speed").over(after_window),
                "throughput_before": avg("speed").over(before_window),
                "throughput_after": avg("speed").over(after_window),
            }
        )
        .where("complained AND days_before > 0 AND days_after > 0")
        .withColumn("recovery_ratio", expr("throughput_after / throughput_before"))
        .drop("complained", "speed", "day_no")
    )


def complaints_by_segment_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly tickets by the line's device and segment as of the ticket date.

    Joining to the current subscriber base would reattribute past tickets whenever a line changes. Tickets with
    no snapshot on or before their date are grouped separately, with `known_line` set to false.
    """
    snapshots = valid_records(read_table(spark, data_dir, "subscriber_history"))
    attributes = snapshots.select(KEY, "dt", "screen_type", "p_segment")
    return (
        asof_join(
            count_daily_tickets(read_table(spark, data_dir, "complaints")),
            attributes,
            KEY,
            "dt",
            matched_day="snapshot_dt",
        )
        .withColumns(
            {"week_start": trunc("dt", "week"), "known_line": isnotnull("snapshot_dt")}
        )
        .groupBy("week_start", "known_line", "screen_type", "p_segment")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("technical_tickets").alias("technical_tickets"),
            count_distinct(KEY).alias("complainants"),
        )
    )
