"""Ticket reports by line and by site.

Tickets are pre-aggregated per line and day before any window or join, so even a high-volume line contributes
at most one row per calendar day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    isnotnull,
    lead,
    least,
    lit,
    try_divide,
    unix_date,
)

from linepulse.functions.telecom import is_technical
from linepulse.operators.sequences import explode_days, merge_spans
from linepulse.plans.lines import (
    HAS_KEY_AND_DATE,
    LineViews,
    join_lines,
    count_daily_technical_tickets,
    count_daily_tickets,
)
from linepulse.report_dates import COMPLAINT_WINDOW_DAYS, DEFAULT_END_DATE, ReportDates
from linepulse.sources.registry import COMPLAINTS, KEY
from linepulse.sources.tables import read_table
from linepulse.storage.scratch import materialize

SR_CLASSIFICATIONS = COMPLAINTS.accepted_values["sr_classification"]


def complaint_window_counts(
    spark: SparkSession, data_dir: str, end_date: date = DEFAULT_END_DATE
) -> DataFrame:
    """Aggregate the tickets in the complaint window to one row per line, which joins without fan-out."""
    ticket_class = col("sr_classification")
    return (
        read_table(spark, data_dir, "complaints")
        .where(
            isnotnull(KEY) & col("dt").between(*ReportDates(end_date).complaint_window)
        )
        .groupBy(KEY)
        .agg(
            count("*").alias("tickets"),
            *(
                count_if(ticket_class == name).alias(f"{name.lower()}_tickets")
                for name in SR_CLASSIFICATIONS
            ),
            (count("*") - count_if(ticket_class.isin(*SR_CLASSIFICATIONS))).alias(
                "unclassified_tickets"
            ),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )


def complaint_episodes(
    spark: SparkSession, data_dir: str, max_gap_days: int = 7
) -> DataFrame:
    """Sessionize each line's tickets into episodes, to find repeat contacts about unresolved problems."""
    daily_spans = count_daily_tickets(
        read_table(spark, data_dir, "complaints")
    ).selectExpr("*", "dt AS first_dt", "dt AS last_dt")
    aggregates = [
        F.sum("tickets").alias("tickets"),
        F.sum("technical_tickets").alias("technical_tickets"),
        count("*").alias("contact_days"),
    ]
    return merge_spans(daily_spans, KEY, max_gap_days, aggregates).withColumnRenamed(
        "span_no", "episode_no"
    )


def rolling_complainants_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's technical tickets and exact distinct complainants in the window ending on each ticket day.

    Tickets are added on their date and subtracted when they expire from the window. The complainant is subtracted
    at expiry or on its next ticket day, whichever is earlier. Running sums of these deltas per site give every
    window's counts, without replicating a ticket into each of the 31 windows that contain it.
    """
    lines = LineViews(spark, data_dir)
    complaints = lines.table("complaints")
    site_window = Window.partitionBy("site_id").orderBy("dt")
    rolling_counts = (
        join_lines(count_daily_technical_tickets(complaints), lines.sites())
        .withColumn("expires", date_add("dt", COMPLAINT_WINDOW_DAYS + 1))
        .withColumn(
            "hands_over",
            least("expires", lead("dt").over(Window.partitionBy(KEY).orderBy("dt"))),
        )
        .selectExpr(
            "site_id",
            "stack(3, dt, tickets, 1, expires, -tickets, 0, hands_over, 0L, -1) AS (dt, tickets, complainants)",
        )
        .groupBy("site_id", "dt")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("complainants").alias("complainants"),
        )
        .withColumns(
            {
                name: F.sum(name).over(site_window)
                for name in ("tickets", "complainants")
            }
        )
        .withColumn("days_unchanged", datediff(lead("dt").over(site_window), "dt") - 1)
        .where("tickets > 0")
    )
    end_dates = (
        complaints.where(HAS_KEY_AND_DATE)
        .where(is_technical())
        .selectExpr("dt AS end_dt")
        .distinct()
    )
    # There is at most one end date per calendar day, so the broadcast size is bounded.
    return (
        rolling_counts.withColumn("end_dt", explode_days("dt", col("days_unchanged")))
        .join(broadcast(end_dates), "end_dt", "left_semi")
        .select("site_id", "end_dt", "tickets", "complainants")
    )


def site_complaint_spikes(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = 28,
    factor: int = 3,
    min_complainants: int = 3,
) -> DataFrame:
    """Return the days when a site's technical complainants exceed `factor` times its baseline, suggesting an outage."""
    lines = LineViews(spark, data_dir)
    daily_counts = materialize(
        count_daily_technical_tickets(lines.table("complaints"))
        .join(lines.sites().dropna(), KEY)
        .groupBy("site_id", "dt")
        .agg(count("*").alias("complainants"))
    )
    baseline_window = (
        Window.partitionBy("site_id")
        .orderBy(unix_date("dt"))
        .rangeBetween(-baseline_days, -1)
    )
    first_eligible_date = date_add(
        daily_counts.agg(F.min("dt")).scalar(), baseline_days
    )
    projected_total = baseline_days * col("complainants")
    return (
        daily_counts.withColumn(
            "baseline_total",
            coalesce(F.sum("complainants").over(baseline_window), lit(0)),
        )
        .where(
            (col("dt") >= first_eligible_date)
            & (col("complainants") >= min_complainants)
        )
        .where(projected_total > factor * col("baseline_total"))
        .withColumn("spike_ratio", try_divide(projected_total, "baseline_total"))
    )
