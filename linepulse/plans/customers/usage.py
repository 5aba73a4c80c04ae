"""Subscriber profile and network usage reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
    xxhash64,
)

from linepulse.functions.scalar import positive_or_null, fraction_true
from linepulse.functions.telecom import kbit_to_gb, tenure_bucket, tenure_days
from linepulse.operators.ranking import value_distribution, with_row_number
from linepulse.plans.lines import LineViews, join_lines, valid_records
from linepulse.report_dates import DEFAULT_END_DATE, ReportDates
from linepulse.sources.registry import KEY


def tenure_bucket_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate subscribers, revenue and churn by line type and tenure, counting unknown and negative tenures."""
    views = LineViews(spark, data_dir)
    return (
        join_lines(views.subscribers(), views.churned())
        .withColumn("tenure", tenure_days())
        .groupBy("line_type", tenure_bucket().alias("tenure_bucket"))
        .agg(
            count("*").alias("subs"),
            expr("count_if(tenure IS NULL) AS unknown_tenure_subs"),
            expr("count_if(tenure < 0) AS negative_tenure_subs"),
            avg("tenure").alias("avg_tenure_days"),
            avg("arpu").alias("avg_arpu"),
            count_if("churned").alias("churned_subs"),
            fraction_true("churned").alias("churn_rate"),
        )
    )


def traffic_gb_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate data volume, 5G adoption and traffic-weighted 4G throughput by device type and segment."""
    views = LineViews(spark, data_dir)

    def sum_gb(column: str) -> Column:
        return kbit_to_gb(coalesce(F.sum(positive_or_null(column)), lit(0.0)))

    dl_4g_gb = sum_gb("dl_traffic_4g")
    dl_5g_gb = sum_gb("dl_traffic_5g")
    throughput = col("dl_throughput_4g")
    weight = when(throughput > 0, positive_or_null("dl_traffic_4g"))
    return (
        join_lines(views.subscribers(), views.data())
        .groupBy("screen_type", "p_segment")
        .agg(
            count("*").alias("subs"),
            count_if("has_data").alias("covered_subs"),
            count(positive_or_null("dl_traffic_5g")).alias("subs_on_5g"),
            sum_gb("data_traffic").alias("total_data_gb"),
            dl_4g_gb.alias("total_dl_4g_gb"),
            dl_5g_gb.alias("total_dl_5g_gb"),
            try_divide(dl_5g_gb, dl_4g_gb + dl_5g_gb).alias("share_5g"),
            try_divide(F.sum(weight * throughput), F.sum(weight)).alias(
                "weighted_throughput_4g"
            ),
        )
    )


def data_traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data traffic share of the top 1% and 10% of users, and the Gini index, for each segment."""
    views = LineViews(spark, data_dir)
    users_df = views.subscribers().join(views.data().where("data_traffic >= 0"), KEY)
    total_traffic = expr("sum(n * data_traffic)")

    def sum_top_user_traffic(one_in: int) -> Column:
        rank_cutoff_sql = f"n_total - (n_total + {one_in - 1}) DIV {one_in}"
        return expr(
            f"sum(least(n, greatest(n_so_far - ({rank_cutoff_sql}), 0)) * data_traffic)"
        )

    # The n users tied on a value have consecutive ranks, so their Gini terms can be summed in closed form.
    gini_sum = expr("sum((2 * n_so_far - n - n_total) / n_total * n * data_traffic)")
    return (
        value_distribution(users_df, ["p_segment"], "data_traffic")
        .groupBy("p_segment")
        .agg(
            F.sum("n").alias("users"),
            kbit_to_gb(total_traffic).alias("total_data_gb"),
            try_divide(sum_top_user_traffic(100), total_traffic).alias("top_1_share"),
            try_divide(sum_top_user_traffic(10), total_traffic).alias("top_10_share"),
            try_divide(gini_sum, total_traffic).alias("gini"),
        )
    )


def fading_usage_lines(
    spark: SparkSession,
    data_dir: str,
    end_date: date = DEFAULT_END_DATE,
    days: int = 30,
    below: float = 0.25,
    min_days: int = 3,
) -> DataFrame:
    """List non-churned subscribers whose data usage has dropped sharply, for retention calls.

    Compares the last `days` days with the preceding baseline period of equal length, in which the line must have
    nonzero usage and at least `min_days` daily readings. A line is 'silent' if it has no recent reports, including
    reports without a valid reading. It is 'fading' if it has at least `min_days` recent readings and their mean is
    less than `below` times the baseline mean. `technical` flags a recent technical complaint.
    """
    views = LineViews(spark, data_dir)
    is_recent = col("dt") > end_date - timedelta(days=days)
    in_date_range = col("dt").between(end_date - timedelta(days=2 * days - 1), end_date)

    def avg_gb(in_period: Column) -> Column:
        readings = when(
            in_period & (col("data_traffic") >= 0), kbit_to_gb(col("data_traffic"))
        )
        return when(count(readings) >= min_days, avg(readings))

    status = when(col("recent_reports") == 0, "silent").when(
        expr(f"recent_gb < {below}D * earlier_gb"), "fading"
    )
    declining_usage_df = (
        valid_records(views.table("network_data_history").where(in_date_range))
        .groupBy(KEY)
        .agg(
            avg_gb(~is_recent).alias("earlier_gb"),
            avg_gb(is_recent).alias("recent_gb"),
            count_if(~is_recent).alias("earlier_reports"),
            count_if(is_recent).alias("recent_reports"),
            F.max("dt").alias("last_dt"),
        )
        .withColumn("status", status)
        .where("earlier_gb > 0 AND status IS NOT NULL")
    )
    recent_tickets_df = views.technical(ReportDates(end_date).complaint_window)
    usage_columns = (
        "earlier_gb",
        "recent_gb",
        "earlier_reports",
        "recent_reports",
        "last_dt",
    )
    return (
        join_lines(
            views.subscribers().join(declining_usage_df, KEY),
            views.churned(),
            recent_tickets_df,
        )
        .where("NOT churned")
        .select(KEY, "p_segment", "arpu", "status", *usage_columns, "technical")
    )


def stratified_survey_sample(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 1
) -> DataFrame:
    """Sample one in `one_in` subscribers, rounded up, from each (segment, technical ticket flag) stratum.

    Lines are ranked by a seeded hash, so the sample doesn't depend on row order or partitioning.
    The sampling weights sum to the total subscriber count.
    """
    views = LineViews(spark, data_dir)
    strata_columns = ["p_segment", "technical"]
    hashed_df = join_lines(views.subscribers(), views.technical()).select(
        KEY, *strata_columns, xxhash64(lit(seed), KEY).alias("lot")
    )
    return (
        with_row_number(hashed_df, strata_columns, ["lot", KEY])
        .withColumn("drawn", expr(f"(group_size + {one_in - 1}) DIV {one_in}"))
        .where("position <= drawn")
        .selectExpr(KEY, *strata_columns, "group_size / drawn AS weight")
    )
