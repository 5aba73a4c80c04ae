"""Daily pipeline that runs the load, models, tests and checks stages in order, stopping at the first failure."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict, astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators.checks import Check, ChecksFailed, run_checks
from linepulse.plans.ingest.layers import create_staging_views
from linepulse.plans.ingest.load import (
    read_all_deliveries,
    read_latest_delivery,
    load_delivery,
    stray_files,
)
from linepulse.plans.ingest.run_log import RunLog
from linepulse.plans.mart.rollup import MART, build_kpi_rollup
from linepulse.plans.quality.suites import DATA_CHECKS, KEY_TESTS, models_by_name
from linepulse.session import run_concurrently
from linepulse.sources.landing import REJECTED_TABLE
from linepulse.sources.registry import SOURCES
from linepulse.sources.tables import create_small_df
from linepulse.storage.warehouse import MARTS, RAW, STAGING, Warehouse

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"
STAGES = ("load", "models", "tests", "checks")


@dataclass(frozen=True)
class StageResult:
    stage: str
    status: str
    failures: int | None = None
    rows_written: int | None = None


class RunFailed(ChecksFailed):
    """Raised when a stage of a daily run fails in strict mode."""


class DailyRun:
    """A full refresh of `warehouse` from one delivery. Only the load stage reads the landing lines."""

    def __init__(
        self,
        warehouse: Warehouse,
        lines: DataFrame | None,
        run_date: date | None,
        log: RunLog | None = None,
    ):
        self._warehouse = warehouse
        self._lines = lines
        self._run_date = run_date
        self._log = log or RunLog(warehouse)

    def execute(
        self, strict: bool = False, only: Collection[str] = STAGES
    ) -> list[StageResult]:
        """Run and log the stages. With `strict`, a failed stage raises `RunFailed`.

        Each stage reads its input from the catalog, so a scheduler can use `only` to run one stage per task.
        """
        runners = (
            self._load,
            self._build_models,
            lambda: self._check(KEY_TESTS),
            lambda: self._check(DATA_CHECKS),
        )
        results = []
        for stage, run_stage in zip(STAGES, runners):
            if stage not in only or any(result.status == FAILED for result in results):
                results.append(StageResult(stage, SKIPPED))
                continue
            result, problems = StageResult(stage, FAILED), ["ended by an error"]
            try:
                problems, rows_written = run_stage()
                result = StageResult(
                    stage, FAILED if problems else PASSED, len(problems), rows_written
                )
            finally:
                self._log.append(self._run_date, **asdict(result), problems=problems)
            if strict and problems:
                message = f"stage '{stage}' of the run of {self._run_date} failed: {'; '.join(problems)}"
                raise RunFailed(message, self.mart(built=stage != "load"))
            results.append(result)
        return results

    def mart(self, built: bool) -> DataFrame:
        """Return the stored mart if this run built it, otherwise an empty DataFrame with the mart's schema."""
        if built:
            return self._warehouse.read(MARTS, MART)
        return build_kpi_rollup(
            {name: self._warehouse.read(RAW, name) for name in SOURCES},
            unique_keys=True,
        ).where("false")

    def _load(self) -> tuple[list[str], int]:
        row_counts = load_delivery(self._warehouse, self._lines)
        empty_source_errors = [
            f"{name} is empty"
            for name, row_count in row_counts.items()
            if row_count == 0
        ]
        return empty_source_errors + stray_files(
            self._warehouse.read(RAW, REJECTED_TABLE)
        ), sum(row_counts.values())

    def _build_models(self) -> tuple[list[str], int]:
        return (
            [],
            self._warehouse.replace(
                MARTS, MART, build_kpi_rollup(create_staging_views(self._warehouse))
            ).count(),
        )

    def _check(self, checks: tuple[Check, ...]) -> tuple[list[str], None]:
        staging_views = {
            name: self._warehouse.read(STAGING, source.view)
            for name, source in SOURCES.items()
        }
        results = run_checks(
            checks, models_by_name(staging_views, self._warehouse.read(MARTS, MART))
        )
        return [str(result) for result in results if not result.passed], None


def csv_to_mart_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the full pipeline on the latest CSV delivery and return the stored mart.

    Each stage's status is written to the run log. With `strict`, a failed stage raises `RunFailed` with the result
    attached. If the load fails, no mart is built and the result is empty.
    """
    run_date, landing_df = read_latest_delivery(spark, data_dir)
    run = DailyRun(Warehouse(spark, warehouse_dir), landing_df, run_date)
    load_result, *_ = run.execute(strict)
    return run.mart(built=load_result.status == PASSED)


def daily_run_stage_status(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process each delivery independently and report which stages passed, failed or were skipped.

    Each run has its own warehouse namespace (`raw_20250701`, ...), so the runs execute concurrently and
    share only the run log.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    log = RunLog(warehouse)
    deliveries = read_all_deliveries(spark, data_dir)

    def process_delivery(run_date: date) -> list[tuple]:
        run_warehouse = warehouse.section(f"{run_date:%Y%m%d}")
        results = DailyRun(run_warehouse, deliveries[run_date], run_date, log).execute()
        return [
            (run_date, stage_no, *astuple(result))
            for stage_no, result in enumerate(results, start=1)
        ]

    return create_small_df(
        spark,
        [
            row
            for rows in run_concurrently(spark, process_delivery, deliveries)
            for row in rows
        ],
        "run_date date, stage_no int, stage string, status string, failures bigint, rows_written bigint",
    )
