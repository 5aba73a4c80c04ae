"""Build and store the KPI mart from either unvalidated or validated source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from linepulse.operators.checks import raise_on_failed_checks, run_checks
from linepulse.plans.ingest.layers import stage_in_place
from linepulse.plans.mart.rollup import MART, MART_KEYS, build_kpi_rollup
from linepulse.plans.quality.quarantine import validate_sources
from linepulse.plans.quality.suites import ALL_CHECKS, models_by_name
from linepulse.sources.tables import read_sources
from linepulse.storage.warehouse import MARTS, Warehouse


def cx_kpi_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the KPI mart by site, device, segment, complaint class and tenure, and return the stored table."""
    return _build(Warehouse(spark, warehouse_dir), data_dir)


def cx_kpi_rollup_validated(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the mart from validated rows only, so that duplicate keys can't inflate its sums.

    Invalid rows are quarantined, and the mart is published only after all tests and checks have passed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    valid_sources = validate_sources(warehouse, read_sources(spark, data_dir)).kept
    draft = warehouse.table(MARTS, MART).draft(
        build_kpi_rollup(valid_sources, unique_keys=True)
    )
    raise_on_failed_checks(
        run_checks(ALL_CHECKS, models_by_name(valid_sources, draft.read(spark)))
    )
    warehouse.publish(MARTS, MART, draft)
    return warehouse.read(MARTS, MART)


def preview_mart(warehouse: Warehouse, rows: int = 10) -> DataFrame:
    """Return the first rows of the stored mart, sorted by key so that the preview is deterministic."""
    return (
        warehouse.read(MARTS, MART).orderBy(*map(asc_nulls_last, MART_KEYS)).limit(rows)
    )


def mart_preview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, rows: int = 10
) -> DataFrame:
    """Build the mart and read its first rows back by table name."""
    warehouse = Warehouse(spark, warehouse_dir)
    _build(warehouse, data_dir)
    return preview_mart(warehouse, rows)


def _build(warehouse: Warehouse, data_dir: str) -> DataFrame:
    return warehouse.replace(
        MARTS, MART, build_kpi_rollup(stage_in_place(warehouse, data_dir))
    )
