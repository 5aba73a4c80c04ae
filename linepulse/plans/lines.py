"""Sources reduced to one row per subscriber line, the input to most reports.

Each per-line aggregation is partitioned by msisdn with at most one row per line, so any number of them
can be joined without an extra shuffle or skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from linepulse.functions.telecom import is_technical, site_id
from linepulse.operators.joins import left_star_join
from linepulse.operators.keys import flag_distinct_keys, latest_per_key, one_row_per_key
from linepulse.sources.registry import KEY
from linepulse.sources.tables import read_table

HAS_KEY_AND_DATE = "msisdn IS NOT NULL AND dt IS NOT NULL"


@dataclass(frozen=True)
class LineViews:
    """Per-line views of the tables in `data_dir`."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def subscribers(self) -> DataFrame:
        return one_row_per_key(self.table("subscribers"), KEY)

    def locations(self) -> DataFrame:
        return one_row_per_key(self.table("device_location"), KEY)

    def sites(self) -> DataFrame:
        return self.locations().select(KEY, site_id().alias("site_id"))

    def voice(self) -> DataFrame:
        """Return voice measurements per line with a `has_voice` flag."""
        return (
            one_row_per_key(self.table("network_voice"), KEY)
            .drop("dt")
            .withColumn("has_voice", lit(True))
        )

    def data(self) -> DataFrame:
        """Return data measurements per line with a `has_data` flag."""
        return (
            one_row_per_key(self.table("network_data"), KEY)
            .drop("dt")
            .withColumn("has_data", lit(True))
        )

    def tickets(self, before: date | None = None) -> DataFrame:
        """Count `tickets` and `technical_tickets` per line with complaints, optionally only `before` a date."""
        tickets_df = self.table("complaints")
        if before:
            tickets_df = tickets_df.where(col("dt") < before)
        return tickets_df.groupBy(KEY).agg(
            count("*").alias("tickets"),
            count_if(is_technical()).alias("technical_tickets"),
        )

    def technical(self, window: tuple[date, date] | None = None) -> DataFrame:
        """Return a `technical` flag for lines with a technical ticket, optionally restricted to `window`."""
        tickets_df = self.table("complaints").where(is_technical())
        if window:
            tickets_df = tickets_df.where(col("dt").between(*window))
        return flag_distinct_keys(tickets_df, KEY, "technical")

    def churned(self) -> DataFrame:
        """Return a `churned` flag for lines with a churn label on any date."""
        return flag_distinct_keys(self.table("churn_label"), KEY, "churned")


def join_lines(base_df: DataFrame, *right_dfs: DataFrame) -> DataFrame:
    """Left-join per-line DataFrames to `base_df`. Unmatched rows get false flags and null values."""
    return left_star_join(base_df, right_dfs, KEY).fillna(False)


def valid_records(history: DataFrame) -> DataFrame:
    """Deduplicate `history` by line and day, keeping the latest correction and dropping null keys and dates."""
    return latest_per_key(history.where(HAS_KEY_AND_DATE), [KEY, "dt"], ["record_id"])


def get_snapshot_for_day(history: DataFrame, snapshot_date: date) -> DataFrame:
    """Return each line's latest correction for `snapshot_date`, with no fallback to other dates."""
    snapshot_df = history.where(HAS_KEY_AND_DATE).where(col("dt") == snapshot_date)
    return latest_per_key(snapshot_df, [KEY], ["record_id"])


def get_latest_records(history: DataFrame) -> DataFrame:
    """Return the latest record for each line, by date and then `record_id`."""
    return latest_per_key(history.where(HAS_KEY_AND_DATE), [KEY], ["dt", "record_id"])


def count_daily_tickets(complaints_df: DataFrame) -> DataFrame:
    """Count `tickets` and `technical_tickets` for each line and day with a ticket."""
    grouped = complaints_df.where(HAS_KEY_AND_DATE).groupBy(KEY, "dt")
    return grouped.agg(
        count("*").alias("tickets"), count_if(is_technical()).alias("technical_tickets")
    )


def count_daily_technical_tickets(complaints_df: DataFrame) -> DataFrame:
    """Count technical tickets as `tickets` for each line and day with at least one."""
    tickets_df = complaints_df.where(HAS_KEY_AND_DATE).where(is_technical())
    return tickets_df.groupBy(KEY, "dt").agg(count("*").alias("tickets"))
