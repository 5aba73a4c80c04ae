"""Incremental upserts that keep stored tables current without a full reload.

Each merge keeps the latest record per key, so it is idempotent and independent of batch order and boundaries.
Tables keyed by line accept a batch without reading or rewriting existing data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, to_date

from linepulse.functions.telecom import kbit_to_gb
from linepulse.plans.lines import HAS_KEY_AND_DATE, valid_records
from linepulse.session import run_concurrently
from linepulse.sources.registry import KEY, SUBSCRIBERS, Source
from linepulse.sources.tables import read_table
from linepulse.storage.merged import SELECT_DISTINCT_SQL, MergeOnReadTable
from linepulse.storage.scratch import split_by_partition, materialize
from linepulse.storage.table import StoredTable
from linepulse.storage.warehouse import MARTS, QUALITY, Warehouse

ARRIVAL_MONTH = "trunc(date(loaded_at), 'month')"


def build_latest_record_merge_sql(
    source: Source, keys: Sequence[str] = (KEY,), earliest: Sequence[str] = ()
) -> str:
    """Build merge SQL that selects the latest full record per `keys` and the minimum of each `earliest` column."""
    value_columns = [name for name in source.columns if name not in (KEY, "dt")]
    latest_record_sql = f"max(struct(dt, record_id, {', '.join(value_columns)}))"
    select_exprs = [
        f"{latest_record_sql}.{name} AS {name}"
        for name in ("dt", *value_columns, "record_id")
    ]
    select_exprs += [f"min({name}) AS {name}" for name in earliest]
    return f"SELECT {', '.join([*keys, *select_exprs])} FROM {{rows}} GROUP BY {', '.join(keys)}"


def upsert_by_line(
    warehouse: Warehouse,
    name: str,
    batch_df: DataFrame,
    columns: Sequence[str],
    merge_sql: str,
) -> StoredTable:
    """Upsert the batch's `columns` into `marts.<name>`, a table with one row per line.

    Records missing a key or date are deduplicated and quarantined in `quality.<name>_set_aside`.
    """
    target = MergeOnReadTable(warehouse.table(MARTS, name), merge_sql)
    quarantine = MergeOnReadTable(
        warehouse.table(QUALITY, f"{name}_set_aside"), SELECT_DISTINCT_SQL
    )
    writes = (
        lambda: target.add(batch_df.where(HAS_KEY_AND_DATE).selectExpr(*columns)),
        lambda: quarantine.add(batch_df.where(f"NOT ({HAS_KEY_AND_DATE})")),
    )
    run_concurrently(warehouse.spark, lambda write: write(), writes)
    return target.table


def upsert_subscribers(warehouse: Warehouse, batch_df: DataFrame) -> StoredTable:
    """Upsert a batch into the table of each line's latest record and first-seen date (`first_dt`)."""
    columns = [*SUBSCRIBERS.columns, "record_id", "dt AS first_dt"]
    merge_sql = build_latest_record_merge_sql(SUBSCRIBERS, earliest=["first_dt"])
    return upsert_by_line(warehouse, "subscriber_current", batch_df, columns, merge_sql)


def subscriber_current_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the subscriber history, batched by arrival month, into a table with one row per line.

    The oldest batch is replayed at the end to simulate an upstream retry; the result is unchanged.
    """
    history_df = read_table(spark, data_dir, "subscriber_history")
    warehouse = Warehouse(spark, warehouse_dir)
    batches = list(split_by_partition(history_df, ARRIVAL_MONTH).values()) or [
        history_df
    ]
    for batch_df in batches:
        upsert_subscribers(warehouse, batch_df)
    return upsert_subscribers(warehouse, batches[0]).read()


def daily_traffic_restatement(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the on-time data records, merge the late-arriving ones and report daily totals before and after.

    A date partition is rewritten only if a late record adds a line or supersedes a stored record.
    """
    records_df = read_table(spark, data_dir, "network_data_history").where(
        HAS_KEY_AND_DATE
    )
    is_on_time = datediff(to_date("loaded_at"), "dt") <= 1
    daily_table = Warehouse(spark, warehouse_dir).table(
        MARTS, "network_data_daily", "dt"
    )
    daily_table.overwrite(valid_records(records_df.where(is_on_time)))
    initial_df = daily_table.read()
    upserts_df = merge_corrections(daily_table, records_df.where(~is_on_time))

    def compute_daily_totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("dt").agg(
            count("*").alias(f"{prefix}_lines"),
            kbit_to_gb(F.sum("data_traffic")).alias(f"{prefix}_data_gb"),
        )

    return (
        compute_daily_totals(daily_table.read(), "final")
        .join(compute_daily_totals(initial_df, "first"), "dt", "left")
        .join(
            upserts_df.groupBy("dt").agg(count("stored_id").alias("replaced_lines")),
            "dt",
            "left",
        )
        .fillna(0, ["first_lines", "replaced_lines"])
        .select(
            "dt",
            "first_lines",
            "final_lines",
            "replaced_lines",
            "first_data_gb",
            "final_data_gb",
        )
    )


def merge_corrections(daily_table: StoredTable, batch_df: DataFrame) -> DataFrame:
    """Upsert a batch into a date-partitioned table. Return the applied records and any `stored_id` they replaced."""
    stored_df = daily_table.read(daily_table.partitions_of(batch_df)).selectExpr(
        KEY, "dt", "record_id AS stored_id"
    )
    upserts_df = materialize(
        valid_records(batch_df)
        .join(stored_df, [KEY, "dt"], "left")
        .where("stored_id IS NULL OR record_id > stored_id")
    )
    daily_table.upsert(upserts_df.drop("stored_id"), valid_records)
    return upserts_df
