"""Split the sources into valid and quarantined rows using key, accepted-value and referential integrity rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, isnull

from linepulse.functions.scalar import first_match
from linepulse.operators.checks import AcceptedValues
from linepulse.operators.joins import lookup_join, union_all
from linepulse.operators.keys import summarize_key_consistency
from linepulse.session import run_concurrently
from linepulse.sources.registry import KEY, SOURCES, Source
from linepulse.sources.tables import read_sources
from linepulse.storage.table import write_draft_tables
from linepulse.storage.warehouse import QUALITY, Warehouse

VALID_OUTCOME = "kept"


@dataclass(frozen=True)
class ValidationResult:
    """Stored validation output: each source's valid rows, unchanged, and the quarantined rows.

    A quarantine row has `source_name`, `outcome`, the source's own columns and `copies`. Exact duplicates
    are stored once with their count, so that no single task has to write every duplicate of a hot key.
    """

    kept: dict[str, DataFrame]
    quarantine: DataFrame


def validate_sources(
    warehouse: Warehouse, sources: Mapping[str, DataFrame]
) -> ValidationResult:
    """Write each source's valid rows to `quality.valid_<source>` and the rest to `quality.quarantine`."""
    quarantine_dfs = []
    for requires_subscriber in (False, True):
        quarantine_dfs += run_concurrently(
            warehouse.spark,
            lambda source: _validate_source(warehouse, source, sources[source.name]),
            [
                source
                for source in SOURCES.values()
                if source.must_be_subscriber == requires_subscriber
            ],
        )
    return ValidationResult(
        kept={name: warehouse.read(QUALITY, f"valid_{name}") for name in SOURCES},
        quarantine=warehouse.replace(
            QUALITY, "quarantine", union_all(quarantine_dfs).hint("rebalance")
        ),
    )


def source_row_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the six sources and count rows and MSISDNs per source and outcome from the stored tables."""
    result = validate_sources(
        Warehouse(spark, warehouse_dir), read_sources(spark, data_dir)
    )
    valid_dfs = (
        df.selectExpr(
            f"'{name}' AS source_name",
            f"'{VALID_OUTCOME}' AS outcome",
            KEY,
            "1L AS copies",
        )
        for name, df in result.kept.items()
    )
    return (
        union_all(
            [
                *valid_dfs,
                result.quarantine.select("source_name", "outcome", KEY, "copies"),
            ]
        )
        .groupBy("source_name", "outcome")
        .agg(F.sum("copies").alias("row_count"), count_distinct(KEY).alias("msisdns"))
    )


def _validate_source(warehouse: Warehouse, source: Source, df: DataFrame) -> DataFrame:
    """Publish the source's valid rows and return the rows to quarantine.

    Classified rows are written once, partitioned by validity, and the valid partition becomes the table.
    """
    spark = warehouse.spark
    classified_df = _classify_rows(warehouse, source, df)
    routed_df = classified_df.selectExpr(
        "*",
        f"if(outcome = '{VALID_OUTCOME}', '{VALID_OUTCOME}', 'refused') AS destination",
    )
    schemas = dict.fromkeys(
        (VALID_OUTCOME, "refused"), classified_df.schema.toNullable().toDDL()
    )
    drafts = write_draft_tables(
        routed_df, warehouse.path(QUALITY, f"valid_{source.name}"), schemas
    )
    warehouse.publish(
        QUALITY,
        f"valid_{source.name}",
        replace(drafts[VALID_OUTCOME], schema=source.schema),
    )
    rejected_df = drafts["refused"].read(spark)
    stored_df = drafts[VALID_OUTCOME].read(spark).unionByName(rejected_df)

    def tag_rows(
        subset_df: DataFrame, outcome_expr: str, copies_expr: str = "1L"
    ) -> DataFrame:
        metadata_exprs = (
            f"'{source.name}' AS source_name",
            f"{outcome_expr} AS outcome",
            f"{copies_expr} AS copies",
        )
        return subset_df.selectExpr(*metadata_exprs, *source.columns)

    quarantine_dfs = [
        tag_rows(df.where(isnull(KEY)), "'null_key'"),
        tag_rows(rejected_df.where("agree"), "outcome"),
    ]
    if source.one_row_per_line:
        conflicting_df = lookup_join(
            df, rejected_df.where("NOT agree").select(KEY), KEY, how="inner"
        )
        quarantine_dfs += [
            tag_rows(conflicting_df, "'conflicting_key'"),
            tag_rows(
                stored_df.where("agree AND row_count > 1"),
                "'repeated_row'",
                "row_count - 1",
            ),
        ]
    return union_all(quarantine_dfs)


def _classify_rows(warehouse: Warehouse, source: Source, df: DataFrame) -> DataFrame:
    """Return one row per key (per ticket for the ticket log) with its `outcome`. Null keys are excluded."""
    if source.one_row_per_line:
        keyed_df = summarize_key_consistency(df, KEY)
    else:
        keyed_df = df.where(isnotnull(KEY)).selectExpr(
            "*", "1L AS row_count", "true AS agree"
        )
    cases: list[tuple[Column, str]] = [(~col("agree"), "conflicting_key")]
    for column, values in source.accepted_values.items():
        cases.append(
            (AcceptedValues(source.name, column, values).offends(), "unaccepted_value")
        )
    if source.must_be_subscriber:
        subscribers_df = warehouse.read(QUALITY, "valid_subscribers").selectExpr(
            KEY, "true AS is_subscriber"
        )
        keyed_df = lookup_join(
            keyed_df,
            subscribers_df,
            KEY,
            KEY if source.one_row_per_line else None,
            keys_from=df,
        )
        cases.append((isnull("is_subscriber"), "orphan"))
    return keyed_df.select(
        *source.columns,
        "row_count",
        "agree",
        first_match(cases, VALID_OUTCOME).alias("outcome"),
    )
