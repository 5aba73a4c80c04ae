"""A resumable daily run that commits each table independently, so a restart reprocesses only incomplete tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from linepulse.plans.ingest.daily_run import RunFailed
from linepulse.plans.ingest.layers import create_staging_views
from linepulse.plans.ingest.load import (
    write_draft_raw_tables,
    read_latest_delivery,
    count_table_rows,
    stray_files,
)
from linepulse.plans.mart.rollup import MART, build_kpi_rollup
from linepulse.session import run_concurrently
from linepulse.sources.landing import IS_EXPECTED, REJECTED_TABLE, REJECTED_SCHEMA
from linepulse.sources.registry import SOURCES
from linepulse.sources.tables import create_small_df
from linepulse.storage.scratch import split_by_partition
from linepulse.storage.table import TableVersion
from linepulse.storage.warehouse import MARTS, RAW, Warehouse

RUN_TABLES = (*((RAW, name) for name in SOURCES), (MARTS, MART))
NO_SOURCE = "none"


def get_completed_tables(
    warehouse: Warehouse, run_date: date | None
) -> dict[tuple[str, str], int]:
    """Map each table completed for `run_date` to the number of the attempt that completed it.

    The attempt is recorded in the commit that publishes the table, so metadata and data stay consistent.
    """
    metadata_by_table = {table: warehouse.table(*table).note for table in RUN_TABLES}
    return {
        table: metadata["attempt"]
        for table, metadata in metadata_by_table.items()
        if "attempt" in metadata and metadata["run_date"] == str(run_date)
    }


def resume_run(
    warehouse: Warehouse,
    lines_df: DataFrame,
    run_date: date | None,
    should_stop: Callable[[str], bool] = lambda source: False,
) -> bool:
    """Build the raw tables and the mart for a delivery, skipping those completed by earlier attempts.

    `should_stop` is called between writing a source and publishing it, so a caller can end the attempt early,
    e.g. when a batch window closes. Returns whether the run is complete. Each source's rejected lines are added to
    `raw.rejected_lines` just before the source is published. Raises `RunFailed` if a file has an unknown source.
    """
    completed_tables = get_completed_tables(warehouse, run_date)
    metadata = {
        "run_date": str(run_date),
        "attempt": max(completed_tables.values(), default=0) + 1,
    }
    pending_sources = [name for name in SOURCES if (RAW, name) not in completed_tables]
    run_concurrently(
        warehouse.spark, lambda table: warehouse.register(*table), completed_tables
    )
    pending_df = lines_df.where(IS_EXPECTED).where(
        coalesce(col("source_name").isin(pending_sources), lit(True))
    )
    partitions = (
        split_by_partition(pending_df, f"coalesce(source_name, '{NO_SOURCE}')")
        if pending_sources
        else {}
    )
    rejected_table = warehouse.table(RAW, REJECTED_TABLE)
    publish_lock = Lock()

    def publish_rejected_lines(source: str, draft: TableVersion) -> None:
        with publish_lock:
            existing_folders = (
                rejected_table.current.folders
                if rejected_table.note.get("run_date") == metadata["run_date"]
                else {}
            )
            folders = {
                name: paths
                for name, paths in existing_folders.items()
                if name in SOURCES
            } | {source: draft.paths()}
            rejected_table.publish(TableVersion(REJECTED_SCHEMA, folders), **metadata)

    def load_source(source: str) -> bool:
        drafts = write_draft_raw_tables(
            warehouse, partitions.get(source, lines_df.where("false"))
        )
        if should_stop(source):
            return False
        publish_rejected_lines(source, drafts[REJECTED_TABLE])
        warehouse.publish(RAW, source, drafts[source], **metadata)
        return True

    if NO_SOURCE in partitions:
        publish_rejected_lines(
            NO_SOURCE,
            write_draft_raw_tables(warehouse, partitions[NO_SOURCE])[REJECTED_TABLE],
        )
        if errors := stray_files(rejected_table.read()):
            raise RunFailed("; ".join(errors))
    if not all(run_concurrently(warehouse.spark, load_source, pending_sources)):
        return False
    if pending_sources or (MARTS, MART) not in completed_tables:
        warehouse.replace(
            MARTS, MART, build_kpi_rollup(create_staging_views(warehouse)), **metadata
        )
    return True


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stop_at: str = "network_data",
) -> DataFrame:
    """Simulate recovery: interrupt the latest run with `stop_at` and later sources unpublished, then resume twice.

    Each attempt uses only persisted state. Returns each table's row count and the attempt that completed it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_date, lines_df = read_latest_delivery(spark, data_dir)
    interrupted_sources = list(SOURCES)[list(SOURCES).index(stop_at) :]
    resume_run(
        warehouse.reopened(),
        lines_df,
        run_date,
        should_stop=lambda source: source in interrupted_sources,
    )
    resume_run(warehouse.reopened(), lines_df, run_date)
    resume_run(warehouse, lines_df, run_date)

    attempts = {
        warehouse.name(*table): attempt
        for table, attempt in get_completed_tables(warehouse, run_date).items()
    }
    row_counts = count_table_rows({name: spark.table(name) for name in attempts})
    return create_small_df(
        spark,
        [(name, row_counts[name], attempt) for name, attempt in attempts.items()],
        "table_name string, row_count bigint, finished_in_attempt int",
    )
