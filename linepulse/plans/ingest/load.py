"""Load a delivery into the raw layer as a full refresh."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from linepulse.operators.joins import union_all
from linepulse.session import run_concurrently
from linepulse.sources.landing import (
    DESTINATION_SCHEMAS,
    REJECTED_TABLE,
    UNKNOWN_SOURCE,
    resolve_file_layouts,
    route_lines,
)
from linepulse.sources.registry import SOURCES
from linepulse.sources.tables import read_table, create_small_df
from linepulse.storage.scratch import split_by_partition
from linepulse.storage.table import TableVersion, write_draft_tables
from linepulse.storage.warehouse import LOADS, RAW, Warehouse

log = logging.getLogger(__name__)

MAX_FILES_IN_MESSAGE = 50


def list_run_dates(lines_df: DataFrame) -> list[date]:
    """Return the distinct run dates, oldest first."""
    return sorted(
        row.run_date for row in lines_df.select("run_date").distinct().collect()
    )


def read_all_deliveries(spark: SparkSession, data_dir: str) -> dict[date, DataFrame]:
    """Return the landing lines by run date, oldest first, partitioned once so each run scans only its own data."""
    partitions = split_by_partition(
        read_table(spark, data_dir, "landing_lines"), "run_date"
    )
    return {
        date.fromisoformat(run_date): lines_df
        for run_date, lines_df in partitions.items()
    }


def read_latest_delivery(
    spark: SparkSession, data_dir: str
) -> tuple[date | None, DataFrame]:
    """Return the latest run date and its landing lines."""
    lines_df = read_table(spark, data_dir, "landing_lines")
    latest_run_date = max(list_run_dates(lines_df), default=None)
    return latest_run_date, lines_df.where(col("run_date") == lit(latest_run_date))


def write_draft_raw_tables(
    warehouse: Warehouse, lines_df: DataFrame
) -> dict[str, TableVersion]:
    """Write the typed source rows and the rejected lines in one pass, without publishing them."""
    return write_draft_tables(
        route_lines(lines_df, resolve_file_layouts(lines_df)),
        warehouse.path(LOADS),
        DESTINATION_SCHEMAS,
    )


def stray_files(rejected_df: DataFrame) -> list[str]:
    """Return an error message for each file rejected for an unknown source, up to `MAX_FILES_IN_MESSAGE`."""
    files_df = (
        rejected_df.where(col("reason") == UNKNOWN_SOURCE)
        .select("file_name")
        .distinct()
    )
    return [
        f"{row.file_name} belongs to no source"
        for row in files_df.orderBy("file_name").take(MAX_FILES_IN_MESSAGE)
    ]


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table using a single query."""
    tagged_df = union_all(
        df.select(lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(tagged_df.groupBy("name").count().collect())


def load_delivery(warehouse: Warehouse, lines_df: DataFrame) -> dict[str, int]:
    """Replace the six raw tables and `raw.rejected_lines`, and count each source as it is then stored."""
    drafts = write_draft_raw_tables(warehouse, lines_df)
    run_concurrently(
        warehouse.spark, lambda name: warehouse.publish(RAW, name, drafts[name]), drafts
    )
    row_counts = count_table_rows({name: warehouse.read(RAW, name) for name in SOURCES})
    for name, row_count in row_counts.items():
        log.info("%s holds %d rows", warehouse.name(RAW, name), row_count)
    return row_counts


def raw_load_full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest delivery and return audit counts of files, loaded rows and rejected lines per source."""
    warehouse = Warehouse(spark, warehouse_dir)
    _, lines_df = read_latest_delivery(spark, data_dir)
    row_counts = load_delivery(warehouse, lines_df)
    audit_df = union_all(
        [
            create_small_df(
                spark,
                list(row_counts.items()),
                "source_name string, loaded_rows bigint",
            ),
            lines_df.select("source_name", "file_name").distinct(),
            warehouse.read(RAW, REJECTED_TABLE).select("source_name", "reason"),
        ]
    )
    return (
        audit_df.where(col("source_name").isin(*SOURCES))
        .groupBy("source_name")
        .agg(
            count("file_name").alias("files"),
            F.sum("loaded_rows").alias("loaded_rows"),
            count("reason").alias("rejected_rows"),
        )
    )
