"""Data quality suites for the mart and its staging views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators.checks import (
    AcceptedValues,
    Check,
    CheckResult,
    NotNull,
    Relationship,
    Unique,
    raise_on_failed_checks,
    run_checks,
)
from linepulse.plans.ingest.layers import stage_in_place
from linepulse.plans.mart.rollup import MART, build_kpi_rollup
from linepulse.sources.registry import KEY, SOURCES
from linepulse.sources.tables import create_small_df
from linepulse.storage.scratch import materialize
from linepulse.storage.warehouse import Warehouse

# Unique, non-null join keys ensure that the mart's joins cannot duplicate or drop a subscriber.
KEY_TESTS = (
    *(
        check_cls(source.view, KEY)
        for source in SOURCES.values()
        if source.one_row_per_line
        for check_cls in (Unique, NotNull)
    ),
    NotNull(MART, "total_subs"),
)

DATA_CHECKS = (
    *(
        AcceptedValues(source.view, column, values)
        for source in SOURCES.values()
        for column, values in source.accepted_values.items()
    ),
    Relationship(
        "stg_churn",
        KEY,
        "stg_subscribers",
        KEY,
        name="churn_msisdn_exists_in_subscribers",
    ),
    Relationship(
        "stg_complaints",
        KEY,
        "stg_subscribers",
        KEY,
        name="complaint_msisdn_exists_in_subscribers",
    ),
    NotNull(MART, "total_subs"),
)

ALL_CHECKS = KEY_TESTS + DATA_CHECKS


def models_by_name(
    sources: Mapping[str, DataFrame], mart_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the six sources and the mart, keyed by the model names used in the checks."""
    return {SOURCES[name].view: df for name, df in sources.items()} | {MART: mart_df}


def check_report(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    """Build a report with one row per check, numbered from 1."""
    rows = [
        (
            check_no,
            r.check.kind,
            r.check.name,
            r.check.table,
            r.check.column,
            r.checked_rows,
            r.failures,
            r.passed,
        )
        for check_no, r in enumerate(results, start=1)
    ]
    return create_small_df(
        spark,
        rows,
        "check_no int, check_type string, check_name string, table_name string, column_name string, "
        "checked_rows bigint, failures bigint, passed boolean",
    )


def model_key_tests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Test the staging views' join keys and the mart's subscriber count, and return the report.

    If `strict` is set and any test fails, raise `ChecksFailed` with the report attached.
    """
    results = _build_and_check(Warehouse(spark, warehouse_dir), data_dir, KEY_TESTS)
    report_df = check_report(spark, results).selectExpr(
        "table_name AS model_name",
        "check_type AS test_type",
        "column_name",
        "failures",
        "passed",
    )
    if strict:
        raise_on_failed_checks(results, report_df)
    return report_df


def declared_data_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check accepted values, subscriber referential integrity and the mart, and return the report.

    If `strict` is set and any check fails, raise `ChecksFailed` with the report attached.
    """
    results = _build_and_check(Warehouse(spark, warehouse_dir), data_dir, DATA_CHECKS)
    report_df = (
        check_report(spark, results)
        .drop("table_name")
        .withColumnRenamed("failures", "failing_rows")
    )
    if strict:
        raise_on_failed_checks(results, report_df)
    return report_df


def _build_and_check(
    warehouse: Warehouse, data_dir: str, checks: Sequence[Check]
) -> list[CheckResult]:
    """Run the checks against a draft of the mart, so that the published mart is never affected."""
    staged_sources = stage_in_place(warehouse, data_dir)
    return run_checks(
        checks,
        models_by_name(staged_sources, materialize(build_kpi_rollup(staged_sources))),
    )
