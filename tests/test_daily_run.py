"""Tests for daily run stages, resuming a run, pre-publish validation and the staging layer."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from linepulse.plans.ingest.daily_run import DailyRun, RunFailed, csv_to_mart_run
from linepulse.plans.ingest.gated_publish import prepare_candidate, publish_if_valid
from linepulse.plans.ingest.layers import create_staging_views
from linepulse.plans.ingest.load import load_delivery
from linepulse.plans.ingest.restart import RUN_TABLES, get_completed_tables, resume_run
from linepulse.plans.ingest.run_log import RunLog
from linepulse.plans.mart.rollup import MART
from linepulse.plans.quality.freshness import delivery_volume_change
from linepulse.sources.registry import SOURCES
from linepulse.sources.tables import read_table
from linepulse.storage.warehouse import MARTS, RAW, Warehouse
from tests.datasets import make_delivery_lines, make_valid_files, write_tables

DAY, NEXT_DAY = date(2025, 7, 1), date(2025, 7, 2)

# Synthetic churn files that each fail one stage of an otherwise valid delivery.
INVALID_CHURN_BY_STAGE = {
    "load": ["number,dt", "1,2025-05-31"],
    "tests": ["msisdn,dt", "1,2025-05-31", "1,2025-05-31"],
    "checks": ["msisdn,dt", "404,2025-05-31"],
}


@pytest.fixture
def delivered(spark, tmp_path_factory):
    """Return a function that builds a landing lines DataFrame from a delivery's file contents."""

    def build_lines_df(files):
        data_dir = write_tables(
            tmp_path_factory.mktemp("delivery"),
            landing_lines=make_delivery_lines(DAY, files),
        )
        return read_table(spark, data_dir, "landing_lines")

    return build_lines_df


def count_published_subscribers(spark) -> int:
    return spark.sql("SELECT sum(total_subs) FROM marts.mart_cx_kpi_rollup").first()[0]


@pytest.mark.parametrize(
    ("broken", "statuses"),
    [
        (None, "passed passed passed passed"),
        ("load", "failed skipped skipped skipped"),
        ("tests", "passed passed failed skipped"),
        ("checks", "passed passed passed failed"),
    ],
)
def test_run_stops_at_first_failure_and_logs_executed_stages(
    warehouse, delivered, broken, statuses
):
    files = make_valid_files() | (
        {"churn_label": INVALID_CHURN_BY_STAGE[broken]} if broken else {}
    )
    results = DailyRun(warehouse, delivered(files), DAY).execute()
    assert [result.status for result in results] == statuses.split()
    log_rows = (
        RunLog(warehouse)
        .read()
        .orderBy("logged_at")
        .select("run_date", "stage", "status")
        .collect()
    )
    assert log_rows == [
        (DAY, result.stage, result.status)
        for result in results
        if result.status != "skipped"
    ]
    assert (warehouse.table(MARTS, MART).current is None) == (broken == "load")


def test_failed_load_returns_no_rows_or_raises_in_strict_mode(spark, tmp_path):
    files = make_valid_files() | {"churn_label": INVALID_CHURN_BY_STAGE["load"]}
    data_dir = write_tables(tmp_path, landing_lines=make_delivery_lines(DAY, files))
    assert csv_to_mart_run(spark, data_dir).isEmpty()
    with pytest.raises(RunFailed, match="load"):
        csv_to_mart_run(spark, data_dir, strict=True)


def test_staging_views_reflect_overwritten_raw_tables_without_rebuild(
    spark, warehouse, delivered
):
    assert load_delivery(warehouse, delivered(make_valid_files(3))) == dict.fromkeys(
        SOURCES, 3
    )
    create_staging_views(warehouse)
    assert spark.table("staging.stg_churn").count() == 3
    assert load_delivery(warehouse, delivered(make_valid_files(2))) == dict.fromkeys(
        SOURCES, 2
    )
    assert spark.table("staging.stg_churn").count() == 2


def test_staging_fails_on_missing_source_column(warehouse, delivered):
    load_delivery(warehouse, delivered(make_valid_files()))
    warehouse.replace(
        RAW, "subscribers", warehouse.read(RAW, "subscribers").drop("arpu")
    )
    with pytest.raises(AnalysisException, match="arpu"):
        create_staging_views(warehouse)


def test_resume_skips_completed_tables_and_is_noop_after_completion(
    spark, tmp_path, delivered
):
    def reopen_warehouse() -> Warehouse:
        return Warehouse(spark, str(tmp_path))

    lines_df = delivered(make_valid_files())
    pending_sources = ("network_data", "complaints", "churn_label")
    assert not resume_run(
        reopen_warehouse(),
        lines_df,
        DAY,
        should_stop=lambda source: source in pending_sources,
    )
    assert reopen_warehouse().table(RAW, "network_data").current is None
    completed_versions = {
        table: reopen_warehouse().table(*table).current
        for table in get_completed_tables(reopen_warehouse(), DAY)
    }

    assert resume_run(reopen_warehouse(), lines_df, DAY)
    assert get_completed_tables(reopen_warehouse(), DAY) == dict(
        zip(RUN_TABLES, (1, 1, 1, 2, 2, 2, 2))
    )
    assert all(
        reopen_warehouse().table(*table).current == version
        for table, version in completed_versions.items()
    )

    paths_before = set(tmp_path.rglob("*"))
    assert resume_run(reopen_warehouse(), lines_df, DAY)
    assert (set(tmp_path.rglob("*")), count_published_subscribers(spark)) == (
        paths_before,
        3,
    )
    assert get_completed_tables(reopen_warehouse(), NEXT_DAY) == {}


def test_failed_validation_preserves_last_published_mart(spark, warehouse, delivered):
    assert publish_if_valid(
        warehouse, prepare_candidate(warehouse, delivered(make_valid_files(3)), DAY)
    )
    invalid_candidate = prepare_candidate(
        warehouse,
        delivered(
            make_valid_files(5) | {"churn_label": INVALID_CHURN_BY_STAGE["checks"]}
        ),
        NEXT_DAY,
    )
    assert not publish_if_valid(warehouse, invalid_candidate)
    assert count_published_subscribers(spark) == 3
    failed_checks = (
        spark.table("quality_20250702.check_report").where("NOT passed").collect()
    )
    assert [row.check_name for row in failed_checks] == [
        "churn_msisdn_exists_in_subscribers"
    ]


def test_volume_report_flags_truncated_but_otherwise_valid_extract(spark, tmp_path):
    truncated_files = make_valid_files(8) | {
        "network_data": make_valid_files(4)["network_data"]
    }
    lines = make_delivery_lines(DAY, make_valid_files(8)) + make_delivery_lines(
        NEXT_DAY, truncated_files
    )
    report_df = delivery_volume_change(
        spark, write_tables(tmp_path, landing_lines=lines)
    )
    flagged_df = report_df.where("suspect").select(
        "run_date", "source_name", "dropped_lines"
    )
    assert flagged_df.collect() == [(NEXT_DAY, "network_data", 4)]
