"""Diagnostic reports listing the keys and values that cause checks to fail."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    btrim,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    translate,
)

from linepulse.functions.scalar import first_match
from linepulse.operators.checks import AcceptedValues
from linepulse.operators.joins import lookup_join, union_all
from linepulse.operators.keys import flag_distinct_keys
from linepulse.plans.lines import join_lines
from linepulse.sources.registry import KEY, SOURCES, Source
from linepulse.sources.tables import read_sources, read_table
from linepulse.storage.scratch import materialize

TRIM_CHARS = " \N{NO-BREAK SPACE}"


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every duplicate key and the columns in which its rows differ (empty for exact duplicates).

    Keys are counted first so that full rows are shuffled only for the few keys that have duplicates.
    """
    unique_key_sources = [
        source for source in SOURCES.values() if source.one_row_per_line
    ]
    tables = read_sources(spark, data_dir)
    duplicate_keys_df = materialize(
        _union_keyed_rows([tables[source.name] for source in unique_key_sources])
        .groupBy(KEY)
        .agg(expr("count(*) > bit_count(bit_or(source_bit)) AS repeats"))
        .where("repeats")
    )

    def summarize_duplicates(source: Source) -> DataFrame:
        diff_exprs = (
            f"if(min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
            for name in source.columns
            if name != KEY
        )
        return (
            lookup_join(tables[source.name], duplicate_keys_df, KEY, how="left_semi")
            .groupBy(*source.columns)
            .agg(count("*").alias("copies"))
            .groupBy(KEY)
            .agg(
                F.sum("copies").alias("row_count"),
                count("*").alias("distinct_rows"),
                expr(f"concat_ws(',', {', '.join(diff_exprs)}) AS differing_columns"),
            )
            .where("row_count > 1")
            .select(lit(source.name).alias("source_name"), "*")
        )

    return union_all(map(summarize_duplicates, unique_key_sources))


def unaccepted_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid categorical values, suggesting the accepted value if only case or surrounding spaces differ."""

    def summarize_invalid_values(check: AcceptedValues) -> DataFrame:
        trimmed = btrim("bad_value", lit(TRIM_CHARS))
        lowercased = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
        suggestion = first_match(
            [(lowercased == value.lower(), value) for value in check.values]
        )
        return (
            read_table(spark, data_dir, check.table)
            .where(check.offends())
            .groupBy(col(check.column).alias("bad_value"))
            .agg(count("*").alias("row_count"), count_distinct(KEY).alias("msisdns"))
            .select(
                lit(check.column).alias("column_name"),
                "*",
                suggestion.alias("suggested_value"),
            )
        )

    return union_all(
        summarize_invalid_values(AcceptedValues(source.name, column, values))
        for source in SOURCES.values()
        for column, values in source.accepted_values.items()
    )


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's MSISDNs missing from the subscriber base, flagging those found in subscriber history."""
    sources = read_sources(spark, data_dir)
    history_keys_df = flag_distinct_keys(
        read_table(spark, data_dir, "subscriber_history"), KEY, "known_in_history"
    )
    source_bits = {name: 1 << index for index, name in enumerate(sources)}
    base_bit = source_bits.pop("subscribers")
    source_stats_sql = ", ".join(
        f"""struct('{name}' AS source_name, count_if(source_bit = {bit}) AS row_count,
                   min(if(source_bit = {bit}, dt, NULL)) AS first_dt,
                   max(if(source_bit = {bit}, dt, NULL)) AS last_dt)"""
        for name, bit in source_bits.items()
    )
    orphans_df = (
        _union_keyed_rows(sources.values())
        .groupBy(KEY)
        .agg(
            expr(f"any(source_bit = {base_bit}) AS in_base"),
            expr(f"array({source_stats_sql}) AS findings"),
        )
        .where("NOT in_base")
    )
    return (
        join_lines(orphans_df, history_keys_df)
        .selectExpr("*", "inline(findings)")
        .where("row_count > 0")
        .select(
            "source_name", KEY, "row_count", "first_dt", "last_dt", "known_in_history"
        )
    )


def source_coverage_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count MSISDNs by the combination of sources they appear in, using one shuffle by key and no join."""
    keyed_df = _union_keyed_rows(read_sources(spark, data_dir).values())
    patterns_df = (
        keyed_df.groupBy(KEY)
        .agg(bit_or("source_bit").alias("pattern"))
        .groupBy("pattern")
        .count()
    )
    # Six sources give at most 63 patterns, so it is safe to collect them into one row with the grand total.
    return (
        patterns_df.selectExpr(
            "collect_list(struct(pattern, count AS msisdns)) AS patterns",
            "sum(count) AS total",
        )
        .selectExpr("inline(patterns)", "total")
        .selectExpr(
            *(
                f"getbit(pattern, {bit}) = 1 AS in_{name}"
                for bit, name in enumerate(SOURCES)
            ),
            "msisdns",
            "msisdns / total AS share",
        )
    )


def _union_keyed_rows(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the rows with non-null keys, tagging each with a `source_bit` mask for its table's index."""
    return union_all(
        df.where(isnotnull(KEY)).withColumn("source_bit", lit(1 << index))
        for index, df in enumerate(tables)
    )
