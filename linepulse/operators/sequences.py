"""Operators for merging and expanding date ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
)


def merge_spans(
    spans: DataFrame, key: str, max_gap_days: int, aggregates: Sequence[Column]
) -> DataFrame:
    """Merge each key's spans (`first_dt`, `last_dt`) that overlap or are at most `max_gap_days` apart.

    Returns one row per merged span, numbered from 1 in `span_no`, with `aggregates` over its input spans.
    Pre-aggregate events to one span per key and day, so that the number of days bounds the sort size per key.
    """
    key_window = Window.partitionBy(key).orderBy("first_dt", "last_dt")
    previous_max_end = F.max("last_dt").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens",
            coalesce(datediff("first_dt", previous_max_end) > max_gap_days, lit(True)),
        )
        .withColumn("span_no", count_if("_opens").over(key_window).cast("int"))
        .groupBy(key, "span_no")
        .agg(
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            *aggregates,
        )
    )


def explode_days(date_col: str, days_after: int | Column) -> Column:
    """Generate one row for `date_col` and for each of the next `days_after` days."""
    end_offset = lit(days_after) if isinstance(days_after, int) else days_after
    return explode(sequence(col(date_col), date_add(date_col, end_offset)))
