"""Streaming jobs for customer care, built on the ticket log and the voice feed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, isnotnull, lit, when

from linepulse.functions.telecom import TECHNICAL, is_technical
from linepulse.operators.joins import lookup_join, union_all
from linepulse.operators.sequences import explode_days
from linepulse.plans.complaints.tickets import SR_CLASSIFICATIONS
from linepulse.plans.lines import HAS_KEY_AND_DATE
from linepulse.report_dates import COMPLAINT_WINDOW_DAYS
from linepulse.sources.registry import KEY
from linepulse.storage.merged import MergeOnReadTable
from linepulse.storage.warehouse import Warehouse
from linepulse.streaming.feeds import StreamJob, is_batch_committed, replay

# Voice quality is poor above this call drop ratio; ratios above 1 are input errors.
POOR_DROP_RATIO = 0.03

# Merge overlapping or adjacent date ranges. Deduplicating first bounds a line's window size by its distinct ranges.
_MERGED_RUNS_SQL = f"""
    WITH runs AS (
        SELECT {KEY}, first_dt, last_dt, max(worst_drop_ratio) AS worst_drop_ratio FROM {{rows}} GROUP BY ALL
    ), reached AS (
        SELECT *, max(last_dt) OVER (
            PARTITION BY {KEY} ORDER BY first_dt, last_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reached_dt
        FROM runs
    ), numbered AS (
        SELECT *, count_if(datediff(first_dt, reached_dt) > 1)
            OVER (PARTITION BY {KEY} ORDER BY first_dt, last_dt) AS gaps
        FROM reached
    )
    SELECT {KEY}, min(first_dt) AS first_dt, max(last_dt) AS last_dt, max(worst_drop_ratio) AS worst_drop_ratio
    FROM numbered GROUP BY {KEY}, gaps"""


def filter_poor_voice_reports(voice_df: DataFrame) -> DataFrame:
    return voice_df.where(
        f"{HAS_KEY_AND_DATE} AND call_drop_ratio_2g > {POOR_DROP_RATIO}D AND call_drop_ratio_2g <= 1"
    )


class RollingComplaints(StreamJob):
    """Counts tickets per class over the rolling window ending on each day.

    The streaming state holds one count per day and class; only those counts are exploded into windows.
    """

    name = "rolling_complaints"
    feeds = ("complaints",)
    output_mode = "complete"

    def transform(self, tickets_df: DataFrame) -> DataFrame:
        raw_class = col("sr_classification")
        ticket_class = when(raw_class.isin(*SR_CLASSIFICATIONS), raw_class).otherwise(
            "Unclassified"
        )
        return (
            tickets_df.where("dt IS NOT NULL")
            .groupBy("dt", ticket_class.alias("complaint_class"))
            .count()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.overwrite(
            batch_df.withColumn("end_dt", explode_days("dt", COMPLAINT_WINDOW_DAYS))
            .groupBy("end_dt", "complaint_class")
            .agg(
                F.sum("count").alias("tickets"),
                expr("sum(if(dt = end_dt, count, 0)) AS tickets_on_end_day"),
            )
        )


class TechnicalComplainants(StreamJob):
    """Appends each line once, when its first technical ticket arrives.

    `dropDuplicates` would shuffle every ticket for a hot key to one task. An aggregation combines them
    map-side first, and a line is new when its earliest and latest batch timestamps are equal.
    """

    name = "technical_complainants"
    feeds = ("complaints",)
    output_mode = "update"

    def transform(self, tickets_df: DataFrame) -> DataFrame:
        return (
            tickets_df.where(is_technical() & isnotnull(KEY))
            .withColumn("batch_time", current_timestamp())
            .groupBy(KEY)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_lines_df = batch_df.where("is_new").select(
            KEY, lit(TECHNICAL).alias("sr_classification")
        )
        if is_batch_committed(self.table, batch_id):
            # Spark commits a batch's state only once the batch is fully consumed.
            new_lines_df.write.format("noop").mode("append").save()
        else:
            self.table.append(new_lines_df, batch_id=batch_id)


class ComplaintsAfterDrops(StreamJob):
    """Joins each technical complaint date to the line's poor voice reports in the lookback window ending that day.

    Both sides are persisted in weekly partitions, so they may arrive in any order and arbitrarily late. A batch reads
    only the weeks it can affect and appends only new matches. Reports for hot keys are salted to handle skew.
    """

    name = "complaints_after_drops"
    feeds = ("complaints", "network_voice_history")
    LOOKBACK_DAYS = 3

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "trunc(complaint_dt, 'week')")
        self._events = self.state_table("events", "trunc(dt, 'week')")

    def transform(self, tickets_df: DataFrame, voice_df: DataFrame) -> DataFrame:
        complaints_df = (
            tickets_df.where(HAS_KEY_AND_DATE).where(is_technical()).select(KEY, "dt")
        )
        return union_all(
            [
                complaints_df,
                filter_poor_voice_reports(voice_df).select(
                    KEY, "dt", "record_id", "call_drop_ratio_2g"
                ),
            ]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_weeks = self._events.upsert(batch_df, lambda df: df.distinct())
        weeks = _with_adjacent_weeks(updated_weeks, 1)
        join_key_expr = f"struct({KEY}, complaint_dt) AS line_day"
        complaints_df = (
            self._events.read(weeks)
            .where("record_id IS NULL")
            .withColumnRenamed("dt", "complaint_dt")
        )
        reports_df = (
            self._events.read(_with_adjacent_weeks(weeks, -1))
            .where("record_id IS NOT NULL")
            .withColumn("complaint_dt", explode_days("dt", self.LOOKBACK_DAYS))
            .selectExpr("*", join_key_expr)
        )
        matches_df = lookup_join(
            reports_df,
            complaints_df.selectExpr(join_key_expr),
            "line_day",
            "record_id",
            "left_semi",
        )
        if self.table.current:
            matches_df = matches_df.join(
                self.table.read(weeks), ["complaint_dt", "record_id"], "left_anti"
            )
        columns = (
            KEY,
            "complaint_dt",
            "record_id",
            "dt AS measured_dt",
            "call_drop_ratio_2g",
        )
        self.table.append(matches_df.selectExpr(*columns))


class PoorVoiceAlerts(StreamJob):
    """Emits an alert for each run of consecutive days on which a line reports poor voice quality.

    Runs below the alert threshold are persisted too, because a late report can extend one or merge two.
    """

    name = "poor_voice_alerts"
    feeds = ("network_voice_history",)
    MIN_RUN_DAYS = 3

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        alerts_sql = f"""
            SELECT {KEY}, first_dt, last_dt, datediff(last_dt, first_dt) + 1 AS run_days, worst_drop_ratio
            FROM {{rows}} WHERE datediff(last_dt, first_dt) + 1 >= {self.MIN_RUN_DAYS}"""
        self._runs = MergeOnReadTable(self.table, _MERGED_RUNS_SQL, alerts_sql)

    def transform(self, voice_df: DataFrame) -> DataFrame:
        return filter_poor_voice_reports(voice_df).selectExpr(
            KEY,
            "dt AS first_dt",
            "dt AS last_dt",
            "call_drop_ratio_2g AS worst_drop_ratio",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._runs.add(batch_df)


def _with_adjacent_weeks(weeks: list[str], offset: int) -> list[str]:
    """Return `weeks` (ISO dates of Mondays) together with each one shifted by `offset` weeks."""
    return sorted(
        {
            *weeks,
            *(
                str(date.fromisoformat(week_start) + timedelta(weeks=offset))
                for week_start in weeks
            ),
        }
    )


def stream_rolling_complaints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the ticket log and return counts per class over the rolling complaint window."""
    return replay(RollingComplaints(Warehouse(spark, warehouse_dir)), data_dir)


def stream_technical_complainants(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the ticket log and return the lines with a technical ticket, used as the mart's complaint input."""
    return replay(TechnicalComplainants(Warehouse(spark, warehouse_dir)), data_dir)


def stream_complaints_after_drops(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the ticket log and voice feed and return the poor voice reports matched to each technical complaint."""
    return replay(ComplaintsAfterDrops(Warehouse(spark, warehouse_dir)), data_dir)


def stream_poor_voice_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the voice feed and return alerts for lines with a high drop ratio on three or more consecutive days."""
    return replay(PoorVoiceAlerts(Warehouse(spark, warehouse_dir)), data_dir)
