"""As-of alignment of sources for report dates without a full snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit

from linepulse.plans.lines import join_lines, get_latest_records
from linepulse.report_dates import ReportDates
from linepulse.sources.registry import KEY
from linepulse.sources.tables import read_table


def snapshot_asof_alignment(
    spark: SparkSession, data_dir: str, end_date: date = date(2025, 6, 15)
) -> DataFrame:
    """Join each line's latest records on or before each source's as-of date, and report their age."""
    dates = ReportDates(end_date)

    def read_as_of(
        table_name: str, as_of_date: date, prefix: str, *columns: str
    ) -> DataFrame:
        history_df = read_table(spark, data_dir, table_name).where(
            col("dt") <= as_of_date
        )
        return get_latest_records(
            history_df.select(KEY, "dt", "record_id", *columns)
        ).select(
            KEY,
            col("dt").alias(f"{prefix}_dt"),
            datediff(lit(as_of_date), "dt").alias(f"{prefix}_age_days"),
            *columns,
        )

    return join_lines(
        read_as_of("subscriber_history", dates.base, "base", "p_segment", "arpu").drop(
            "base_age_days"
        ),
        read_as_of(
            "network_voice_history", dates.network, "voice", "call_drop_ratio_2g"
        ),
        read_as_of(
            "network_data_history",
            dates.network,
            "data",
            "data_traffic",
            "dl_throughput_4g",
        ),
    )
