"""Forecasting ticket volume."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean, median

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, greatest, least, lit, sqrt, when

from linepulse.plans.lines import HAS_KEY_AND_DATE, LineViews
from linepulse.sources.registry import KEY
from linepulse.storage.scratch import materialize

DAYS_PER_WEEK = 7
LEVEL_WEEKS = 3
SHARE_HALF_LIFE_DAYS = 42
WEEKDAY_HALF_LIFE_DAYS = 364
# Pseudo-count that shrinks each weekday factor towards 1, so that sparse data does not distort it.
WEEKDAY_PRIOR_TICKETS = 10


def site_complaint_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 6, 24)
) -> DataFrame:
    """Forecast each site's daily tickets for the week from `first_day`, with actual and previous-week counts.

    Most sites have too few tickets to model individually, so the forecast is top-down: the level and weekly
    seasonality are estimated network-wide, then allocated by each site's recent share of tickets. Outage
    spikes are capped at a Poisson upper bound before fitting, and the fit uses only tickets before `first_day`.
    """
    views = LineViews(spark, data_dir)
    daily_df = materialize(
        views.table("complaints")
        .where(HAS_KEY_AND_DATE)
        .groupBy(KEY, "dt")
        .count()
        .join(views.sites().dropna(), KEY)
        .groupBy("site_id", datediff("dt", lit(first_day)).alias("day"))
        .agg(F.sum("count").alias("tickets"))
    )
    past_tickets = when(col("day") < 0, col("tickets"))
    site_window = Window.partitionBy("site_id")
    mean = F.sum(past_tickets).over(site_window) / greatest(
        -F.min("day").over(site_window), lit(DAYS_PER_WEEK)
    )
    capped_df = daily_df.withColumn(
        "calm", when(col("day") < 0, least("tickets", mean + 3 * sqrt(mean) + 1))
    )

    daily_totals = dict(
        capped_df.where("day < 0").groupBy("day").agg(F.sum("calm")).collect()
    )
    latest_day = max(daily_totals, default=-1)
    weighted_total = sum(
        n * 0.5 ** ((latest_day - day) / SHARE_HALF_LIFE_DAYS)
        for day, n in daily_totals.items()
    )
    day_structs = (
        f"""struct(DATE '{first_day + timedelta(days=day)}' AS dt,
                   sum(if(day = {day}, tickets, 0)) AS actual_tickets,
                   sum(if(day = {day - DAYS_PER_WEEK}, tickets, 0)) AS last_week_tickets,
                   sum(calm * pow(0.5D, ({latest_day} - day) / {SHARE_HALF_LIFE_DAYS})) / {weighted_total or 1}D
                       * {network_forecast}D AS forecast_tickets)"""
        for day, network_forecast in enumerate(forecast_network_week(daily_totals))
    )
    return (
        capped_df.groupBy("site_id")
        .agg(
            F.min("day").alias("first_seen"),
            expr(f"array({', '.join(day_structs)}) AS week"),
        )
        .where("first_seen < 0")
        .selectExpr("site_id", "inline(week)")
    )


def forecast_network_week(tickets: Mapping[int, float]) -> list[float]:
    """Forecast network-wide tickets for days 0 to 6 from daily totals keyed by negative day offset.

    Weekday factors use the full history with exponentially decaying weights. The level is the median of the
    last `LEVEL_WEEKS` weekly means, which makes it robust to a single outlier week.
    """
    if not tickets:
        return [0.0] * DAYS_PER_WEEK
    history_days = range(min(tickets), 0)
    weighted_days = [0.0] * DAYS_PER_WEEK
    weighted_totals = [0.0] * DAYS_PER_WEEK
    for day in history_days:
        weight = 0.5 ** (-day / WEEKDAY_HALF_LIFE_DAYS)
        weighted_days[day % DAYS_PER_WEEK] += weight
        weighted_totals[day % DAYS_PER_WEEK] += weight * tickets.get(day, 0.0)
    overall_mean = sum(weighted_totals) / sum(weighted_days)
    factors = [
        (total + WEEKDAY_PRIOR_TICKETS) / (count * overall_mean + WEEKDAY_PRIOR_TICKETS)
        for total, count in zip(weighted_totals, weighted_days)
    ]
    adjusted = [
        tickets.get(day, 0.0) / factors[day % DAYS_PER_WEEK]
        for day in reversed(history_days)
    ][: LEVEL_WEEKS * DAYS_PER_WEEK]
    level = median(
        fmean(adjusted[start : start + DAYS_PER_WEEK])
        for start in range(0, len(adjusted), DAYS_PER_WEEK)
    )
    return [level * factor for factor in factors]
