"""Streaming jobs built on the voice and data feeds."""

from __future__ import annotations

from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, max_by

from linepulse.functions.telecom import kbit_to_gb
from linepulse.operators.joins import union_all
from linepulse.operators.keys import flag_distinct_keys
from linepulse.plans.history.upserts import (
    build_latest_record_merge_sql,
    upsert_by_line,
)
from linepulse.plans.lines import (
    HAS_KEY_AND_DATE,
    LineViews,
    join_lines,
    get_latest_records,
    valid_records,
)
from linepulse.plans.mart.incremental import IncrementalMart
from linepulse.sources.registry import KEY, NETWORK_DATA, NETWORK_VOICE
from linepulse.sources.tables import read_sources, read_table
from linepulse.storage.scratch import materialize
from linepulse.storage.warehouse import Warehouse
from linepulse.streaming.feeds import StreamJob, is_batch_committed, replay


class SiteNetworkKpis(StreamJob):
    """Aggregates daily data traffic and throughput per site.

    A correction must replace the original record, so the valid record per line and day is kept in state, and
    the dates affected by a batch are re-aggregated.
    """

    name = "site_network_kpis"
    feeds = ("network_data_history",)
    reads_tables = True

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse, "trunc(dt, 'month')")
        self._records = self.state_table("records", "dt")
        self._sites = self.static_table(
            "sites", LineViews(warehouse.spark, data_dir).sites()
        )

    def transform(self, records_df: DataFrame) -> DataFrame:
        measures = ("data_traffic", "dl_throughput_4g", "dl_throughput_5g")
        return records_df.where(HAS_KEY_AND_DATE).select(
            KEY, "dt", "record_id", *measures
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_days = self._records.upsert(batch_df, valid_records)
        kpis_df = (
            join_lines(self._records.read(updated_days), self._sites)
            .groupBy("site_id", "dt")
            .agg(
                count("*").alias("reporting_lines"),
                kbit_to_gb(F.sum("data_traffic")).alias("total_data_gb"),
                avg("dl_throughput_4g").alias("avg_dl_throughput_4g"),
                avg("dl_throughput_5g").alias("avg_dl_throughput_5g"),
            )
        )
        updated_months = {
            str(date.fromisoformat(day).replace(day=1)) for day in updated_days
        }
        if self.table.current:
            kpis_df = kpis_df.unionByName(
                self.table.read(updated_months).where(~col("dt").isin(updated_days))
            )
        self.table.overwrite(kpis_df, updated_months)


class LatestVoiceSnapshot(StreamJob):
    """Maintains the latest voice record per line. A late-arriving older record never overwrites it."""

    name = "latest_voice_snapshot"
    feeds = ("network_voice_history",)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = [*NETWORK_VOICE.columns, "record_id"]
        upsert_by_line(
            self.warehouse,
            self.name,
            batch_df,
            columns,
            build_latest_record_merge_sql(NETWORK_VOICE),
        )


class VoiceDataAlignment(StreamJob):
    """Combines each feed's valid record into one row per line and day, even if one side is late or missing.

    A stream-stream outer join would need a watermark and could not handle corrections, so the feeds are
    unioned and each side of a row is merged independently.
    """

    name = "voice_data_alignment"
    feeds = ("network_voice_history", "network_data_history")
    SIDES: ClassVar[dict[str, tuple[str, ...]]] = {
        "voice_record_id": ("call_drop_ratio_2g",),
        "data_record_id": ("data_traffic", "dl_throughput_4g"),
    }

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "dt")

    def transform(self, voice_df: DataFrame, data_df: DataFrame) -> DataFrame:
        return union_all(
            feed_df.where(HAS_KEY_AND_DATE).selectExpr(
                KEY, "dt", f"record_id AS {id_col}", *value_cols
            )
            for feed_df, (id_col, value_cols) in zip(
                (voice_df, data_df), self.SIDES.items()
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_exprs = [
            max_by(name, id_col).alias(name)
            for id_col, value_cols in self.SIDES.items()
            for name in (id_col, *value_cols)
        ]
        self.table.upsert(batch_df, lambda df: df.groupBy(KEY, "dt").agg(*latest_exprs))


class FeedChecks(StreamJob):
    """Runs key, referential integrity, range and lateness checks on the data feed, per load date."""

    name = "feed_checks"
    feeds = ("network_data_history",)
    reads_tables = True
    TALLIES = ("null_key_rows", "orphan_rows", "negative_rows", "late_rows")

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse)
        self._seen = self.state_table("record_ids", "load_date")
        subscribers_df = read_table(warehouse.spark, data_dir, "subscribers")
        self._subscribers = self.static_table(
            "subscribers", flag_distinct_keys(subscribers_df, KEY, "is_subscriber")
        )

    def transform(self, records_df: DataFrame) -> DataFrame:
        return records_df.selectExpr(
            KEY,
            "record_id",
            "date(loaded_at) AS load_date",
            "datediff(date(loaded_at), dt) AS lag_days",
            f"NOT ({HAS_KEY_AND_DATE}) AS null_key",
            f"least({', '.join(NETWORK_DATA.measures)}) < 0 AS negative",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.table, batch_id):
            return
        updated_days = self._seen.upsert(
            batch_df.select("load_date", "record_id"), lambda df: df.distinct()
        )
        distinct_counts_df = (
            self._seen.read(updated_days)
            .groupBy("load_date")
            .agg(count("*").alias("records"))
        )
        count_dfs = [
            self._tally(batch_df).withColumn("repeated_rows", lit(0)),
            distinct_counts_df,
        ]
        if self.table.current:
            count_dfs.append(self.table.read())
        report_df = (
            union_all(count_dfs)
            .groupBy("load_date")
            .agg(
                F.sum("row_count").alias("row_count"),
                expr(
                    "coalesce(sum(row_count) - sum(records), sum(repeated_rows)) AS repeated_rows"
                ),
                *(F.sum(name).alias(name) for name in self.TALLIES),
                F.max("max_lag_days").alias("max_lag_days"),
            )
        )
        self.table.overwrite(report_df, batch_id=batch_id)

    def _tally(self, batch_df: DataFrame) -> DataFrame:
        """Pre-aggregate the batch's counts by line and load date, so a hot key is joined only once per date."""
        line_counts_df = batch_df.groupBy(KEY, "load_date").agg(
            count("*").alias("row_count"),
            count_if("null_key").alias("null_key_rows"),
            count_if("negative").alias("negative_rows"),
            count_if(col("lag_days") > 1).alias("late_rows"),
            F.max("lag_days").alias("max_lag_days"),
        )
        orphan_rows = expr("if(msisdn IS NULL OR is_subscriber, 0, row_count)")
        return join_lines(line_counts_df, self._subscribers).withColumn(
            "orphan_rows", orphan_rows
        )


class MartRefresh(StreamJob):
    """Maintains the full KPI mart using each line's latest data feed record instead of a daily extract."""

    name = "mart_cx_kpi_rollup_live"
    feeds = ("network_data_history",)
    reads_tables = True

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse)
        merge_sql = build_latest_record_merge_sql(NETWORK_DATA, ["slot", KEY])
        self._mart = IncrementalMart(
            warehouse,
            self.name,
            read_sources(warehouse.spark, data_dir),
            "network_data",
            merge_sql,
        )

    def transform(self, records_df: DataFrame) -> DataFrame:
        return records_df.where(HAS_KEY_AND_DATE).select(
            *NETWORK_DATA.columns, "record_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._mart.update(materialize(get_latest_records(batch_df)))


def stream_site_network_kpis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the data feed and return daily traffic and throughput per site, including late records and corrections."""
    return replay(SiteNetworkKpis(Warehouse(spark, warehouse_dir), data_dir), data_dir)


def stream_latest_network_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the voice feed and return the latest record for each line."""
    return replay(LatestVoiceSnapshot(Warehouse(spark, warehouse_dir)), data_dir)


def stream_voice_data_alignment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the voice and data feeds and return one combined row per line and day."""
    return replay(VoiceDataAlignment(Warehouse(spark, warehouse_dir)), data_dir)


def stream_feed_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the data feed and return its data quality check results per load date."""
    return replay(FeedChecks(Warehouse(spark, warehouse_dir), data_dir), data_dir)


def stream_mart_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the data feed into the KPI mart, updating the affected groups after each batch."""
    return replay(MartRefresh(Warehouse(spark, warehouse_dir), data_dir), data_dir)
