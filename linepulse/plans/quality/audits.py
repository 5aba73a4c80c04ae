"""Audits of mart assumptions that the key and accepted-value checks do not cover."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, least, lit

from linepulse.functions.telecom import is_technical, kbit_to_gb
from linepulse.operators.joins import left_star_join, union_all
from linepulse.operators.profile import compute_column_statistics
from linepulse.plans.lines import LineViews
from linepulse.plans.mart.rollup import build_kpi_rollup
from linepulse.report_dates import DEFAULT_END_DATE, ReportDates
from linepulse.sources.registry import KEY, SOURCES
from linepulse.sources.tables import read_sources, read_table

RECONCILIATION_TOLERANCE = 1e-9

TRAFFIC_TOTALS = {
    "total_data_gb": "data_traffic",
    "total_dl_4g_gb": "dl_traffic_4g",
    "total_dl_5g_gb": "dl_traffic_5g",
}


def compute_control_totals(line_views: LineViews) -> DataFrame:
    """Compute one row of the mart's additive measures directly from the sources, counting each row once."""
    base_df = (
        line_views.table("subscribers")
        .groupBy(KEY)
        .agg(F.sum("voice_traffic").alias("voice_traffic"))
    )
    traffic_df = (
        line_views.table("network_data")
        .groupBy(KEY)
        .agg(*(F.sum(c).alias(c) for c in TRAFFIC_TOTALS.values()))
    )
    return left_star_join(
        base_df, [traffic_df, line_views.technical(), line_views.churned()], KEY
    ).agg(
        count(KEY).alias("total_subs"),
        count("technical").alias("total_technical_complaints"),
        count("churned").alias("total_churned_users"),
        F.sum("voice_traffic").alias("total_voice_traffic"),
        *(
            kbit_to_gb(F.sum(column)).alias(measure)
            for measure, column in TRAFFIC_TOTALS.items()
        ),
    )


def reconcile(mart_df: DataFrame, controls_df: DataFrame) -> DataFrame:
    """Return one row per control total, with the mart's total and whether they match within tolerance."""

    def unpivot_totals(totals_df: DataFrame, value_column: str) -> DataFrame:
        return totals_df.unpivot([], controls_df.columns, "measure", value_column)

    mart_totals_df = mart_df.agg(
        *(F.sum(measure).alias(measure) for measure in controls_df.columns)
    )
    return (
        union_all(
            [
                unpivot_totals(controls_df, "source_total"),
                unpivot_totals(mart_totals_df, "mart_total"),
            ]
        )
        .groupBy("measure")
        .agg(
            *(
                expr(f"coalesce(sum({column}), 0D) AS {column}")
                for column in ("source_total", "mart_total")
            )
        )
        .withColumn(
            "balanced",
            F.abs(col("source_total") - col("mart_total"))
            <= RECONCILIATION_TOLERANCE
            * greatest(F.abs("source_total"), F.abs("mart_total")),
        )
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the mart against source control totals to detect inflated or missing amounts."""
    return reconcile(
        build_kpi_rollup(read_sources(spark, data_dir)),
        compute_control_totals(LineViews(spark, data_dir)),
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the row fan-out and sum inflation of each join to the subscriber base, using per-key counts."""
    sources = read_sources(spark, data_dir)
    base_df = (
        sources.pop("subscribers")
        .groupBy(KEY)
        .agg(count("*").alias("copies"), F.sum("voice_traffic").alias("voice"))
    )
    ticket_counts_df = (
        sources.pop("complaints")
        .groupBy(KEY)
        .agg(
            count("*").alias("complaints"),
            count_if(is_technical()).alias("technical_tickets"),
            least(count_if(is_technical()), lit(1)).alias("technical_complainants"),
        )
    )
    key_count_dfs = [
        df.groupBy(KEY).agg(count("*").alias(name)) for name, df in sources.items()
    ]
    joined_df = left_star_join(base_df, [*key_count_dfs, ticket_counts_df], KEY)

    def build_stat_exprs(count_column: str) -> dict[str, str]:
        return {
            "base_rows": "coalesce(sum(copies), 0)",
            "matched_rows": f"coalesce(sum(if({count_column} > 0, copies, 0)), 0)",
            "joined_rows": f"coalesce(sum(copies * greatest({count_column}, 1)), 0)",
            "max_matches": f"coalesce(max({count_column}), 0)",
            "base_voice_traffic": "sum(voice)",
            "joined_voice_traffic": f"sum(voice * greatest({count_column}, 1))",
        }

    count_columns = [name for name in joined_df.columns if name not in base_df.columns]
    return compute_column_statistics(
        joined_df, count_columns, build_stat_exprs
    ).withColumnRenamed("column_name", "right_side")


def snapshot_date_audit(
    spark: SparkSession, data_dir: str, end_date: date = DEFAULT_END_DATE
) -> DataFrame:
    """Count each dated source's rows before, within and after the date range the report expects."""
    dates = ReportDates(end_date)
    expected_ranges = {
        "subscribers": (dates.base, dates.base),
        "network_voice": (dates.network, dates.network),
        "network_data": (dates.network, dates.network),
        "complaints": dates.complaint_window,
        "churn_label": (dates.churn, dates.churn),
    }
    return union_all(
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}' AS source_name",
            f"DATE '{range_start}' AS expected_from",
            f"DATE '{range_end}' AS expected_to",
            f"count_if(dt BETWEEN DATE '{range_start}' AND DATE '{range_end}') AS rows_in_range",
            f"count_if(dt < DATE '{range_start}') AS rows_before",
            f"count_if(dt > DATE '{range_end}') AS rows_after",
            "count_if(dt IS NULL) AS rows_undated",
            "min(dt) AS min_dt",
            "max(dt) AS max_dt",
        )
        for name, (range_start, range_end) in expected_ranges.items()
    )


def kpi_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the mart's input measures and count out-of-range values (negatives and ratios above 1)."""

    def build_stat_exprs(measure: str) -> dict[str, str]:
        out_of_range = (
            f"{measure} NOT BETWEEN 0 AND 1" if "ratio" in measure else f"{measure} < 0"
        )
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({measure})",
            "zero_count": f"count_if({measure} = 0)",
            "out_of_range": f"count_if({out_of_range})",
            "min_value": f"min({measure})",
            "max_value": f"max({measure})",
            "mean_value": f"avg({measure})",
            "stddev_value": f"stddev_samp({measure})",
        }

    return union_all(
        compute_column_statistics(
            read_table(spark, data_dir, name), source.measures, build_stat_exprs
        ).select(lit(name).alias("source_name"), "*")
        for name, source in SOURCES.items()
        if source.measures
    )
