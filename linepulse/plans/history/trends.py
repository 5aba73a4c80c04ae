"""Drivers of KPI changes between snapshots: segment mix, device changes and tenure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    isnull,
    lead,
    struct,
)

from linepulse.functions.telecom import tenure_days
from linepulse.plans.history.calendar import SnapshotCalendar
from linepulse.plans.lines import LineViews, get_snapshot_for_day, valid_records
from linepulse.report_dates import DEFAULT_END_DATE
from linepulse.sources.registry import KEY, SUBSCRIBERS
from linepulse.sources.tables import read_table
from linepulse.storage.scratch import materialize

DAYS_PER_MONTH = 30


def arpu_mix_rate_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the ARPU change between consecutive snapshots into mix and rate effects by segment.

    `mix_effect` comes from a change in the share of a segment whose ARPU differs from the previous overall mean.
    `rate_effect` comes from a change in the segment's own ARPU. Summed over all segments, the two equal the total
    change exactly. Null and negative revenues are excluded.
    """
    history_df = read_table(spark, data_dir, "subscriber_history")
    calendar = SnapshotCalendar.of(history_df)
    sum_columns = ("subs_before", "revenue_before", "subs_after", "revenue_after")
    segments_df = materialize(
        valid_records(history_df)
        .where("arpu >= 0")
        .groupBy("dt", "p_segment")
        .agg(
            count("*").alias("subs"),
            F.sum("arpu").alias("revenue"),
            calendar.previous("dt").alias("previous_dt"),
        )
        .selectExpr(
            "p_segment",
            f"stack(2, dt, subs, revenue, 0L, 0D, previous_dt, 0L, 0D, subs, revenue) AS (from_dt, {', '.join(sum_columns)})",
        )
        .groupBy("from_dt", "p_segment")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    totals_df = segments_df.groupBy("from_dt").agg(
        *(F.sum(name).alias(f"all_{name}") for name in sum_columns)
    )
    # The totals have at most one row per date, so they are small enough to broadcast.
    shares_df = segments_df.join(
        broadcast(totals_df.where("all_subs_before > 0 AND all_subs_after > 0")),
        "from_dt",
    ).select(
        "from_dt",
        calendar.next("from_dt").alias("to_dt"),
        "p_segment",
        *(
            expr(f"subs_{period} / all_subs_{period} AS share_{period}")
            for period in ("before", "after")
        ),
        *(
            expr(f"try_divide(revenue_{period}, subs_{period}) AS arpu_{period}")
            for period in ("before", "after")
        ),
        expr("all_revenue_before / all_subs_before AS overall_before"),
    )
    midpoint_arpu_sql = (
        "coalesce((arpu_before + arpu_after) / 2, arpu_before, arpu_after)"
    )
    return shares_df.selectExpr(
        "* EXCEPT (overall_before)",
        f"(share_after - share_before) * ({midpoint_arpu_sql} - overall_before) AS mix_effect",
        "coalesce(arpu_after - arpu_before, 0) * (share_before + share_after) / 2 AS rate_effect",
    )


def device_change_effect(
    spark: SparkSession,
    data_dir: str,
    from_date: date = date(2025, 5, 31),
    to_date: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Estimate the effect of a device type change on speed and traffic, to evaluate upgrade offers.

    Each ratio is the geometric mean of after / before. Each effect divides it by the ratio of the control group
    (lines that stayed on the same original device type) to remove the common trend. The margin is multiplicative:
    the 95% confidence interval runs from effect / margin to effect * margin.
    """
    views = LineViews(spark, data_dir)
    measures = {"speed": "dl_throughput_4g", "traffic": "data_traffic"}

    def read_device_usage(snapshot_date: date, period: str) -> DataFrame:
        return (
            get_snapshot_for_day(views.table("subscriber_history"), snapshot_date)
            .where(col("screen_type").isin(*SUBSCRIBERS.accepted_values["screen_type"]))
            .join(
                get_snapshot_for_day(
                    views.table("network_data_history"), snapshot_date
                ),
                KEY,
            )
            .where("dl_throughput_4g > 0 AND data_traffic > 0")
            .select(
                KEY,
                col("screen_type").alias(f"device_{period}"),
                struct(*measures.values()).alias(period),
            )
        )

    def summarize_log_ratio(name: str, column: str) -> Column:
        log_ratio_sql = f"ln(after.{column}) - ln(before.{column})"
        return expr(
            f"struct(avg({log_ratio_sql}) AS mean, var_samp({log_ratio_sql}) / count(*) AS variance) AS {name}"
        )

    def build_effect_exprs(name: str) -> list[str]:
        control_sql = f"(max(if(device_after = device_before, {name}, NULL)) OVER (PARTITION BY device_before))"
        margin_sql = f"exp(1.96D * sqrt({name}.variance + {control_sql}.variance))"
        return [
            f"exp({name}.mean) AS {name}_ratio",
            f"exp({name}.mean - {control_sql}.mean) AS {name}_effect",
            f"if(device_after = device_before, NULL, {margin_sql}) AS {name}_margin",
        ]

    return (
        read_device_usage(from_date, "before")
        .join(read_device_usage(to_date, "after"), KEY)
        .groupBy("device_before", "device_after")
        .agg(
            count("*").alias("lines"),
            *(summarize_log_ratio(*measure) for measure in measures.items()),
        )
        .selectExpr(
            "device_before",
            "device_after",
            "lines",
            *build_effect_exprs("speed"),
            *build_effect_exprs("traffic"),
        )
    )


def tenure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly churn hazard and survival probability by line type and tenure month.

    A line is at risk from each snapshot it appears in until the next, and has churned if it appears in no later
    snapshot. It contributes exposure only at observed tenures, which avoids survivorship bias in the early months.
    `survival` is based on the Nelson-Aalen estimator. Lines with unknown or negative tenure are excluded.
    """
    history_df = read_table(spark, data_dir, "subscriber_history")
    calendar = SnapshotCalendar.of(history_df)
    tenure_window = Window.partitionBy("line_type").orderBy("tenure_month")
    return (
        valid_records(history_df)
        .select(
            "line_type",
            tenure_days().alias("tenure"),
            datediff(calendar.next("dt"), "dt").alias("days_watched"),
            isnull(lead("dt").over(Window.partitionBy(KEY).orderBy("dt"))).alias(
                "last_seen"
            ),
        )
        .where("tenure >= 0 AND days_watched IS NOT NULL")
        .groupBy("line_type", expr(f"int(tenure DIV {DAYS_PER_MONTH}) AS tenure_month"))
        .agg(
            (F.sum("days_watched") / DAYS_PER_MONTH).alias("months_watched"),
            count_if("last_seen").alias("leavers"),
        )
        .withColumn("leave_rate", expr("leavers / months_watched"))
        .withColumn("survival", exp(-F.sum("leave_rate").over(tenure_window)))
    )
