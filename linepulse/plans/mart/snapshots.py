"""Point-in-time builds and backfills of the mart from snapshot history tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff, explode, isnotnull, lit

from linepulse.operators.keys import latest_per_key, one_row_per_key
from linepulse.plans.lines import LineViews
from linepulse.plans.mart.rollup import MART, build_kpi_rollup
from linepulse.report_dates import (
    BASE_LAG_DAYS,
    CHURN_LAG_DAYS,
    COMPLAINT_WINDOW_DAYS,
    DEFAULT_END_DATE,
    ReportDates,
)
from linepulse.sources.registry import KEY
from linepulse.storage.table import StoredTable
from linepulse.storage.warehouse import MARTS, Warehouse


def build_as_of_rollups(views: LineViews, end_dates: Sequence[date]) -> DataFrame:
    """Build the mart for each `end_date`, reading every source at its own as-of date.

    Each source is read once regardless of the number of dates, and date filters are pushed down to the scans.
    """
    dates = sorted(set(end_dates))

    def read_as_of(table: str, lag_days: int) -> DataFrame:
        as_of = col("dt").isin([day - timedelta(days=lag_days) for day in dates])
        return (
            views.table(table)
            .where(isnotnull(KEY) & as_of)
            .withColumn("end_date", date_add("dt", lag_days))
        )

    def read_snapshots(history_table: str, lag_days: int) -> DataFrame:
        return latest_per_key(
            read_as_of(history_table, lag_days), [KEY, "end_date"], ["record_id"]
        )

    def explode_end_dates(df: DataFrame) -> DataFrame:
        return df.withColumn("end_date", explode(lit(dates)))

    min_ticket_date, _ = ReportDates(dates[0]).complaint_window
    tickets_df = explode_end_dates(
        views.table("complaints").where(col("dt").between(min_ticket_date, dates[-1]))
    )
    sources = {
        "subscribers": read_snapshots("subscriber_history", BASE_LAG_DAYS),
        "device_location": one_row_per_key(
            explode_end_dates(views.table("device_location")), KEY, "end_date"
        ),
        "network_voice": read_snapshots("network_voice_history", 0),
        "network_data": read_snapshots("network_data_history", 0),
        "complaints": tickets_df.where(
            datediff("end_date", "dt").between(0, COMPLAINT_WINDOW_DAYS)
        ),
        "churn_label": read_as_of("churn_label", CHURN_LAG_DAYS)
        .select(KEY, "end_date")
        .distinct(),
    }
    return build_kpi_rollup(sources, unique_keys=True, per=["end_date"])


def snapshot_aligned_rollup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    end_date: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Build and store the mart for `end_date` from the snapshot history tables."""
    mart_df = build_as_of_rollups(LineViews(spark, data_dir), [end_date]).drop(
        "end_date"
    )
    return Warehouse(spark, warehouse_dir).replace(MARTS, MART, mart_df)


def backfill(
    warehouse: Warehouse, views: LineViews, end_dates: Sequence[date]
) -> StoredTable:
    """Overwrite only the partitions for `end_dates` in the mart's history table."""
    history_table = warehouse.table(MARTS, f"{MART}_history", "end_date")
    if end_dates:
        history_table.overwrite(
            build_as_of_rollups(views, end_dates),
            {day.isoformat() for day in end_dates},
        )
    return history_table


def mart_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    end_dates: Sequence[date] = (date(2025, 5, 1), date(2025, 5, 31), DEFAULT_END_DATE),
    rerun_dates: Sequence[date] = (date(2025, 5, 31),),
) -> DataFrame:
    """Backfill the mart's history for `end_dates`, reprocess `rerun_dates` and return the full history."""
    warehouse = Warehouse(spark, warehouse_dir)
    views = LineViews(spark, data_dir)
    backfill(warehouse, views, end_dates)
    return backfill(warehouse, views, rerun_dates).read()
