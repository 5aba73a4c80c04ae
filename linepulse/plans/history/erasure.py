"""Erasure of all stored data about former subscribers.

The job works on temporary copies and deletes them once the cleaned tables are written, so no erased rows remain
in anything it wrote. The input is not modified; its owner must replace it with the cleaned tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from linepulse.operators.joins import lookup_join
from linepulse.operators.keys import flag_distinct_keys
from linepulse.plans.mart.rollup import MART, build_kpi_rollup
from linepulse.session import run_concurrently
from linepulse.sources.registry import HISTORIES, KEY, SOURCES
from linepulse.sources.tables import read_table, create_small_df
from linepulse.storage.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from linepulse.storage.warehouse import MARTS, QUALITY, RAW, Warehouse

LANDING = "landing_lines"
TABLES = (*SOURCES, *HISTORIES, LANDING)
AUDIT_SCHEMA = (
    "table_name string, rows_before bigint, rows_after bigint, erased_msisdns bigint"
)
# Matches a complete digit sequence formatted like a bigint: up to 19 digits, with no leading zeros.
_NUMBER_PATTERN = r"(?<![0-9])(?:0|[1-9][0-9]{0,18})(?![0-9])"


def find_lines_to_erase(tables: Mapping[str, DataFrame], cut_off: date) -> DataFrame:
    """Return the keys of lines that churned before `cut_off` and are absent from the latest subscriber snapshot."""
    history_df = tables["subscriber_history"]
    active_df = (
        history_df.where(col("dt") == lit(history_df.agg(F.max("dt")).first()[0]))
        .select(KEY)
        .distinct()
    )
    churned_df = flag_distinct_keys(
        tables["churn_label"].where(col("dt") < cut_off), KEY, "is_due"
    )
    return churned_df.join(active_df, KEY, "left_anti").select(KEY)


def without_lines(rows: DataFrame, due: DataFrame) -> tuple[DataFrame, int]:
    """Drop `rows` whose key is in `due`. Return the remaining rows and the number of distinct keys removed."""
    erased_key_count = rows.select(KEY).distinct().join(due, KEY, "left_semi").count()
    return (
        lookup_join(rows, due, KEY, how="left_anti").select(*rows.columns),
        erased_key_count,
    )


def without_mentions(lines: DataFrame, due: DataFrame) -> tuple[DataFrame, int]:
    """Drop non-header landing lines, including malformed ones, whose text contains a key in `due`.

    Return the remaining lines and the number of distinct keys matched.
    """
    numbers = explode(regexp_extract_all("line_text", lit(_NUMBER_PATTERN), 0))
    tokens_df = lines.where("line_no > 1").select(
        "file_name", "line_no", numbers.alias("digits")
    )
    min_key, max_key = due.agg(F.min(KEY), F.max(KEY)).first()
    tokens_df = tokens_df.withColumn(KEY, col("digits").try_cast("bigint")).where(
        col(KEY).between(min_key, max_key)
    )
    matched_df = materialize(
        lookup_join(tokens_df, due, KEY, spread_by="line_no", how="left_semi")
    )
    cleaned_df = lines.join(
        matched_df.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"
    )
    return cleaned_df, matched_df.select(KEY).distinct().count()


def former_subscriber_erasure(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut_off: date = date(2025, 5, 31),
) -> DataFrame:
    """Write all sources, histories, landing lines and the mart, excluding subscribers who left before `cut_off`.

    The audit table, `quality.erasure_audit`, contains no subscriber identifiers. It records each table's row count
    before and after, and the number of erased keys (for the mart, the decrease in subscribers). The job is
    idempotent: rerunning it on the cleaned tables leaves them unchanged.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def copy_to_scratch(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        df.write.parquet(f"{scratch_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch_dir}/{name}")

    def erase_from_table(name: str) -> tuple[str, int, int, int]:
        with short_lived_scratch():
            cleaned_df, key_count = (
                without_mentions if name == LANDING else without_lines
            )(copies[name], to_erase_df)
            return (
                name,
                copies[name].count(),
                warehouse.replace(RAW, name, cleaned_df).count(),
                key_count,
            )

    def get_mart_counts(mart_df: DataFrame) -> tuple[int, int]:
        return mart_df.selectExpr("count(*)", "coalesce(sum(total_subs), 0)").first()

    with short_lived_scratch():
        scratch_dir = create_scratch_folder(spark, "erasure")
        copies = dict(zip(TABLES, run_concurrently(spark, copy_to_scratch, TABLES)))
        to_erase_df = materialize(find_lines_to_erase(copies, cut_off))
        rows_before, subs_before = get_mart_counts(
            materialize(build_kpi_rollup({name: copies[name] for name in SOURCES}))
        )
        audit_rows = run_concurrently(spark, erase_from_table, TABLES)
    cleaned_sources = {name: warehouse.read(RAW, name) for name in SOURCES}
    rows_after, subs_after = get_mart_counts(
        warehouse.replace(MARTS, MART, build_kpi_rollup(cleaned_sources))
    )
    audit_rows.append((MART, rows_before, rows_after, subs_before - subs_after))
    return warehouse.replace(
        QUALITY, "erasure_audit", create_small_df(spark, audit_rows, AUDIT_SCHEMA)
    )
