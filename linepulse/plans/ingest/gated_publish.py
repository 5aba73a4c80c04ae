"""Write-audit-publish for the mart. If a delivery fails any check, readers keep the last valid version."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators.checks import run_checks
from linepulse.plans.ingest.load import (
    read_all_deliveries,
    write_draft_raw_tables,
    stray_files,
)
from linepulse.plans.mart.rollup import MART, build_kpi_rollup
from linepulse.plans.quality.suites import ALL_CHECKS, check_report, models_by_name
from linepulse.session import run_concurrently
from linepulse.sources.landing import REJECTED_TABLE
from linepulse.sources.registry import SOURCES
from linepulse.sources.tables import create_small_df
from linepulse.storage.table import TableVersion
from linepulse.storage.warehouse import MARTS, QUALITY, Warehouse


@dataclass(frozen=True)
class CandidateMart:
    """A written but unpublished mart version and its validation results."""

    run_date: date
    mart: TableVersion
    empty_sources: list[str]
    failed_checks: list[str]
    stray_files: list[str]

    @property
    def problems(self) -> list[str]:
        return [
            *(f"{name} is empty" for name in self.empty_sources),
            *self.stray_files,
            *self.failed_checks,
        ]

    @property
    def is_sound(self) -> bool:
        return not self.problems


def prepare_candidate(
    warehouse: Warehouse, landing_df: DataFrame, run_date: date
) -> CandidateMart:
    """Load one delivery, build its mart and write its check report, all in the run date's warehouse namespace."""
    spark = warehouse.spark
    run_warehouse = warehouse.section(f"{run_date:%Y%m%d}")
    raw_drafts = write_draft_raw_tables(run_warehouse, landing_df)
    sources = {name: raw_drafts[name].read(spark) for name in SOURCES}
    mart_draft = run_warehouse.table(MARTS, MART).draft(build_kpi_rollup(sources))
    results = run_checks(ALL_CHECKS, models_by_name(sources, mart_draft.read(spark)))
    run_warehouse.replace(QUALITY, "check_report", check_report(spark, results))
    row_counts = {result.check.table: result.checked_rows for result in results}
    return CandidateMart(
        run_date,
        mart_draft,
        empty_sources=[
            name for name, source in SOURCES.items() if row_counts[source.view] == 0
        ],
        failed_checks=[str(result) for result in results if not result.passed],
        stray_files=stray_files(raw_drafts[REJECTED_TABLE].read(spark)),
    )


def publish_if_valid(warehouse: Warehouse, candidate: CandidateMart) -> bool:
    """Atomically publish the candidate if it passed validation; otherwise leave the published mart unchanged."""
    if candidate.is_sound:
        warehouse.publish(
            MARTS, MART, candidate.mart, run_date=candidate.run_date.isoformat()
        )
    return candidate.is_sound


def gated_mart_publish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish valid deliveries in date order and report the state of the published mart after every delivery."""
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = read_all_deliveries(spark, data_dir)
    candidates = run_concurrently(
        spark,
        lambda day: prepare_candidate(warehouse, deliveries[day], day),
        deliveries,
    )
    report_rows = []
    published_stats = _get_published_mart_stats(warehouse)
    for candidate in candidates:
        if published := publish_if_valid(warehouse, candidate):
            published_stats = _get_published_mart_stats(warehouse)
        failure_counts = len(candidate.empty_sources), len(candidate.failed_checks)
        report_rows.append(
            (candidate.run_date, *failure_counts, published, *published_stats)
        )
    return create_small_df(
        spark,
        report_rows,
        "run_date date, empty_sources int, failed_checks int, published boolean, "
        "live_run_date date, live_rows bigint, live_total_subs bigint",
    )


def _get_published_mart_stats(
    warehouse: Warehouse,
) -> tuple[date | None, int | None, int | None]:
    mart = warehouse.table(MARTS, MART)
    if mart.current is None:
        return None, None, None
    row_count, total_subs = (
        mart.read().selectExpr("count(*)", "sum(total_subs)").first()
    )
    run_date_iso = mart.note.get("run_date")
    return run_date_iso and date.fromisoformat(run_date_iso), row_count, total_subs
