"""Service quality scorecards per site. Lines without a site are grouped under a null `site_id`."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    row_number,
    try_divide,
    when,
)

from linepulse.functions.scalar import fraction_true
from linepulse.functions.telecom import kbit_to_gb, unpivot_speed_by_technology
from linepulse.operators.ranking import exact_percentiles
from linepulse.plans.lines import LineViews, join_lines, get_snapshot_for_day
from linepulse.report_dates import DEFAULT_END_DATE, ReportDates
from linepulse.sources.registry import KEY, SUBSCRIBERS
from linepulse.storage.scratch import materialize

MAX_PLAUSIBLE_REVENUE = 1e12


def site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's subscriber count, complaint and churn rates, coverage and network quality.

    `complaint_index` is the site's complaint rate divided by the overall rate.
    """
    line_views = LineViews(spark, data_dir)
    subscribers_df = join_lines(
        line_views.subscribers(),
        line_views.sites(),
        line_views.voice(),
        line_views.data(),
        line_views.technical(),
        line_views.churned(),
    )
    sites_df = materialize(
        subscribers_df.groupBy("site_id").agg(
            count("*").alias("subs"),
            count_if("technical").alias("technical_subs"),
            fraction_true("technical").alias("complaint_rate"),
            fraction_true("churned").alias("churn_rate"),
            fraction_true("has_voice").alias("voice_coverage"),
            fraction_true("has_data").alias("data_coverage"),
            avg("volte_drop_ratio").alias("avg_volte_drop"),
            avg("call_drop_ratio_2g").alias("avg_call_drop_2g"),
            avg("dl_throughput_4g").alias("avg_dl_throughput_4g"),
        )
    )
    overall_rate = sites_df.selectExpr("sum(technical_subs) / sum(subs)").scalar()
    return sites_df.withColumn(
        "complaint_index", try_divide("complaint_rate", overall_rate)
    ).drop("technical_subs")


def worst_sites_per_segment(
    spark: SparkSession,
    data_dir: str,
    end_date: date = DEFAULT_END_DATE,
    top: int = 10,
    min_subs: int = 5,
) -> DataFrame:
    """Return the `top` sites per segment by share of subscribers with a recent technical ticket.

    Spark applies the `top` limit per segment within each task before the shuffle.
    """
    line_views = LineViews(spark, data_dir)
    rank_window = Window.partitionBy("p_segment").orderBy(
        desc("complaint_rate"), desc("subs"), "site_id"
    )
    return (
        join_lines(
            line_views.subscribers(),
            line_views.sites(),
            line_views.technical(ReportDates(end_date).complaint_window),
        )
        .where(
            isnotnull("site_id")
            & col("p_segment").isin(*SUBSCRIBERS.accepted_values["p_segment"])
        )
        .groupBy("p_segment", "site_id")
        .agg(
            count("*").alias("subs"),
            count_if("technical").alias("technical_subs"),
            fraction_true("technical").alias("complaint_rate"),
        )
        .where(col("subs") >= min_subs)
        .withColumn("site_rank", row_number().over(rank_window))
        .where(col("site_rank") <= top)
        .select(
            "p_segment",
            "site_rank",
            "site_id",
            "subs",
            "technical_subs",
            "complaint_rate",
        )
    )


def revenue_at_risk(
    spark: SparkSession, data_dir: str, end_date: date = DEFAULT_END_DATE
) -> DataFrame:
    """Sum each site's total revenue, revenue lost to churn and revenue at risk from tickets, to the cent."""
    line_views = LineViews(spark, data_dir)
    revenue = (
        when(F.abs("arpu") < MAX_PLAUSIBLE_REVENUE, col("arpu"))
        .otherwise(0)
        .cast("decimal(18,2)")
    )
    recent_complainants_df = line_views.technical(
        ReportDates(end_date).complaint_window
    )
    return (
        join_lines(
            line_views.subscribers(),
            line_views.sites(),
            recent_complainants_df,
            line_views.churned(),
        )
        .withColumns({"revenue": revenue, "at_risk": expr("technical AND NOT churned")})
        .groupBy("site_id")
        .agg(
            count("*").alias("subs"),
            count_if("churned").alias("lost_subs"),
            count_if("at_risk").alias("at_risk_subs"),
            F.sum("revenue").alias("total_revenue"),
            expr("sum(if(churned, revenue, 0)) AS lost_revenue"),
            expr("sum(if(at_risk, revenue, 0)) AS at_risk_revenue"),
        )
    )


def site_throughput_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p10, p50 and p90 download speeds per site and technology to show the spread averages hide."""
    line_views = LineViews(spark, data_dir)
    speeds_df = (
        join_lines(line_views.data(), line_views.sites())
        .select("site_id", unpivot_speed_by_technology())
        .where("speed >= 0")
    )
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    percentiles_df = exact_percentiles(
        speeds_df, ["site_id", "technology"], "speed", quantiles
    )
    return percentiles_df.withColumnRenamed("value_count", "measured_lines")


def site_period_change(
    spark: SparkSession,
    data_dir: str,
    end_date: date = DEFAULT_END_DATE,
    days_back: int = 30,
) -> DataFrame:
    """Compare each site's 4G speed and traffic with an earlier snapshot, using only lines measured in both."""
    line_views = LineViews(spark, data_dir)

    def get_measurements(snapshot_date: date, suffix: str) -> DataFrame:
        return (
            get_snapshot_for_day(
                line_views.table("network_data_history"), snapshot_date
            )
            .where("dl_throughput_4g > 0")
            .selectExpr(
                KEY,
                f"dl_throughput_4g AS speed_{suffix}",
                f"data_traffic AS traffic_{suffix}",
            )
        )

    paired_df = get_measurements(end_date - timedelta(days=days_back), "before").join(
        get_measurements(end_date, "after"), KEY
    )
    return (
        join_lines(paired_df, line_views.sites())
        .groupBy("site_id")
        .agg(
            count("*").alias("paired_lines"),
            expr("count_if(speed_after < speed_before) AS slower_lines"),
            avg("speed_before").alias("throughput_before"),
            avg("speed_after").alias("throughput_after"),
            expr("avg(speed_after) / avg(speed_before) AS throughput_ratio"),
            kbit_to_gb(F.sum("traffic_before")).alias("data_gb_before"),
            kbit_to_gb(F.sum("traffic_after")).alias("data_gb_after"),
        )
    )
