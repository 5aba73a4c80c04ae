"""Export and import of the six sources between systems through fixed CSV directories."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, length, lit, when

from linepulse.operators.joins import union_all
from linepulse.plans.ingest.load import load_delivery
from linepulse.session import run_concurrently
from linepulse.sources.csv_files import export_csv, read_delivery
from linepulse.sources.landing import REJECTED_TABLE
from linepulse.sources.registry import SOURCES, Source
from linepulse.sources.tables import create_small_df
from linepulse.storage.warehouse import RAW, Warehouse


def export_sources(sources: Mapping[str, DataFrame], export_dir: str) -> None:
    """Write each of the six `sources` as CSV to `export_dir/<source>`, overwriting the previous export."""
    spark = sources["subscribers"].sparkSession
    run_concurrently(
        spark, lambda name: export_csv(sources[name], f"{export_dir}/{name}"), sources
    )


def load_exported_sources(
    warehouse: Warehouse, export_dir: str, run_date: date
) -> DataFrame:
    """Overwrite the raw tables from the CSV files in `export_dir` and return reconciliation metrics for the sender.

    Per source: loaded_rows, rejected_rows, distinct_rows, multiline_rows (with LF in a value) and text_chars.
    """

    def compute_content_metrics(source: Source) -> DataFrame:
        string_columns = [
            name for name, data_type in source.columns.items() if data_type == "string"
        ]
        text = concat_ws("", *string_columns)
        row_count = col("count")
        return (
            warehouse.read(RAW, source.name)
            .groupBy(*source.columns)
            .count()
            .select(
                lit(source.name).alias("source_name"),
                lit(1).alias("distinct_rows"),
                when(text.contains("\n"), row_count).alias("multiline_rows"),
                (length(text) * row_count).alias("text_chars"),
            )
        )

    spark = warehouse.spark
    loaded_counts = load_delivery(warehouse, read_delivery(spark, export_dir, run_date))
    metric_dfs = [
        create_small_df(
            spark, list(loaded_counts.items()), "source_name string, loaded_rows bigint"
        ),
        warehouse.read(RAW, REJECTED_TABLE).selectExpr(
            "source_name", "1 AS rejected_rows"
        ),
        *map(compute_content_metrics, SOURCES.values()),
    ]
    metrics_df = union_all(metric_dfs)
    return (
        metrics_df.groupBy("source_name")
        .agg(*(F.sum(name).alias(name) for name in metrics_df.columns[1:]))
        .fillna(0)
    )
