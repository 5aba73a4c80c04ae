"""Reassemble CSV records that contain quoted line breaks, without reading a whole file in one task.

A multiline record runs from a line with an odd number of quotes to the next such line. With quote counting alone,
one truncated line would corrupt every record after it. A span between two such lines is therefore a record only if
its first line opens a quoted field, every middle line stays inside one, and its last line closes it. All other lines
are left unmerged, to be loaded or rejected individually.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from linepulse.functions.csv_text import matches_multiline_part, has_odd_quotes
from linepulse.storage.scratch import materialize

# Lines per chunk, the unit in which a file is sorted and distributed across tasks.
CHUNK_LINES = 100_000
_CHUNK_KEYS = ["file_name", "chunk"]


def merge_multiline_records(lines: DataFrame, count: int) -> DataFrame:
    """Merge each multiline record into one row with the line_no of its first line.

    `lines` has `count` rows with file_name, line_no, line_text and any file-level columns.
    """
    odd_quote_flag = col("is_odd").cast("long")
    line_text = col("line_text")
    flagged_df = lines.withColumn("is_odd", expr(has_odd_quotes("line_text")))
    odd_counts_df = materialize(
        _with_running_aggregate(
            flagged_df,
            count,
            "line_no",
            F.sum,
            lambda a, b: a + b,
            odd_quote_flag,
            "odd_lines",
        )
    )
    assigned_df = materialize(
        _with_first_line(
            odd_counts_df.select(*lines.columns), _records(odd_counts_df, count), count
        )
    )
    sorted_texts = sort_array(collect_list(struct("line_no", line_text)))["line_text"]
    merged_df = (
        assigned_df.where("first_line IS NOT NULL")
        .groupBy(
            "first_line",
            *(name for name in lines.columns if name not in ("line_no", "line_text")),
        )
        .agg(array_join(sorted_texts, "\n").alias("line_text"))
        .withColumnRenamed("first_line", "line_no")
    )
    return (
        assigned_df.where("first_line IS NULL")
        .select(*lines.columns)
        .unionByName(merged_df)
    )


def repartition_by_chunk(
    rows: DataFrame, count: int, order_col: str = "line_no"
) -> DataFrame:
    """Add a `chunk` column and repartition by file and chunk if `count`, the maximum row count, exceeds one chunk.

    Spark sizes tasks by compressed bytes. Lines compress so well that a task would otherwise sort millions of them.
    """
    rows = _with_chunk(rows, order_col)
    return (
        rows
        if count <= CHUNK_LINES
        else rows.repartition(math.ceil(count / CHUNK_LINES), *_CHUNK_KEYS)
    )


def _with_chunk(rows: DataFrame, order_col: str) -> DataFrame:
    return rows.withColumn("chunk", expr(f"{order_col} DIV {CHUNK_LINES}"))


def _cumulative_chunk_window(*order_cols: str | Column) -> WindowSpec:
    return (
        Window.partitionBy(*_CHUNK_KEYS)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_first_line(
    lines: DataFrame, record_ranges: DataFrame, count: int
) -> DataFrame:
    """Add the first_line of the record range that contains each line, or null if there is none.

    A marker row is sorted ahead of a record's lines in every chunk it overlaps. This avoids a join, where Spark
    would underestimate the ranges from their on-disk size and broadcast millions of rows.
    """
    chunks_sql = f"explode(sequence(first_line DIV {CHUNK_LINES}, last_line DIV {CHUNK_LINES})) AS chunk"
    markers = record_ranges.selectExpr("*", chunks_sql).selectExpr(
        "*", f"greatest(first_line, chunk * {CHUNK_LINES}) AS line_no"
    )
    cumulative_window = _cumulative_chunk_window(
        "line_no", asc_nulls_last("first_line")
    )
    first_line, last_line = (
        F.max(name).over(cumulative_window) for name in ("first_line", "last_line")
    )
    return (
        repartition_by_chunk(
            lines.unionByName(markers, allowMissingColumns=True), count
        )
        .withColumn("first_line", when(col("line_no") <= last_line, first_line))
        .where("last_line IS NULL")
        .select(*lines.columns, "first_line")
    )


def _records(odd_counts_df: DataFrame, count: int) -> DataFrame:
    """Return the line ranges of multiline records. Adjacent valid spans share a line, so every other one is kept."""
    is_middle_sql = f"""NOT contains(line_text, '"') OR {matches_multiline_part('line_text', 'middle')}"""
    span_matches_sql = f"""if(is_odd,
        array(struct(odd_lines AS stretch, {matches_multiline_part('line_text', 'first')} AS fits),
              struct(odd_lines - 1 AS stretch, {matches_multiline_part('line_text', 'last')} AS fits)),
        array(struct(odd_lines AS stretch, {is_middle_sql} AS fits)))"""
    spans = (
        odd_counts_df.selectExpr(
            "file_name", "line_no", "is_odd", f"inline({span_matches_sql})"
        )
        .groupBy("file_name", "stretch")
        .agg(
            expr("every(fits) AND count_if(is_odd) = 2 AS is_valid"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )
    invalid_span_id = expr("if(is_valid, 0, stretch)")
    return (
        _with_running_aggregate(
            materialize(spans),
            count,
            "stretch",
            F.max,
            greatest,
            invalid_span_id,
            "last_invalid",
        )
        .where("(stretch - last_invalid) % 2 = 1")
        .select("file_name", "first_line", "last_line")
    )


def _with_running_aggregate(
    rows: DataFrame,
    count: int,
    order_col: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add a per-file running `aggregate` of a non-negative `value`, combining each chunk with the preceding ones."""
    preceding_chunks = (
        Window.partitionBy("file_name")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        _with_chunk(rows, order_col)
        .groupBy(*_CHUNK_KEYS)
        .agg(aggregate(value).alias("carried"))
        .withColumn(
            "carried",
            coalesce(aggregate(col("carried")).over(preceding_chunks), lit(0)),
        )
    )
    within_chunk_df = repartition_by_chunk(rows, count, order_col).withColumn(
        name, aggregate(value).over(_cumulative_chunk_window(order_col))
    )
    running_value = combine(col("carried"), col(name))
    return (
        within_chunk_df.join(carryover_df, _CHUNK_KEYS)
        .withColumn(name, running_value)
        .drop("chunk", "carried")
    )
