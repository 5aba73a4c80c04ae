"""Changes in the subscriber base between snapshots.

The history is first deduplicated to one record per line and snapshot, so each line's window partition has at
most as many rows as there are snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lead, struct, when

from linepulse.operators.joins import union_all
from linepulse.operators.ranking import with_running_totals
from linepulse.plans.history.calendar import SnapshotCalendar
from linepulse.plans.lines import HAS_KEY_AND_DATE, valid_records
from linepulse.sources.registry import KEY, SUBSCRIBERS
from linepulse.sources.tables import read_table, create_small_df
from linepulse.storage.warehouse import MARTS, Warehouse

VERSIONED_ATTRIBUTES = ("line_type", "screen_type", "p_segment")


def subscriber_attribute_versions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of each line's type, device and segment, for point-in-time reporting."""
    line_window = Window.partitionBy(KEY).orderBy("dt")
    attributes = struct(*VERSIONED_ATTRIBUTES)
    versions_df = (
        valid_records(read_table(spark, data_dir, "subscriber_history"))
        .withColumn(
            "changed", ~attributes.eqNullSafe(lag(attributes).over(line_window))
        )
        .withColumn("version_no", count_if("changed").over(line_window).cast("int"))
        .groupBy(KEY, "version_no", *VERSIONED_ATTRIBUTES)
        .agg(F.min("dt").alias("valid_from"), count("*").alias("snapshots"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(Window.partitionBy(KEY).orderBy("version_no")),
        )
        .select(
            KEY,
            "version_no",
            *VERSIONED_ATTRIBUTES,
            "valid_from",
            "valid_to",
            "snapshots",
        )
    )
    return Warehouse(spark, warehouse_dir).replace(
        MARTS, "subscriber_attribute_versions", versions_df
    )


def subscriber_base_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that joined, left, stayed or changed segment between snapshots, with their revenue."""
    history_df = read_table(spark, data_dir, "subscriber_history")
    calendar = SnapshotCalendar.of(history_df)
    line_window = Window.partitionBy(KEY).orderBy("dt")
    state = struct("p_segment", "arpu")
    in_previous_snapshot = (
        lag("dt").over(line_window).eqNullSafe(calendar.previous("dt"))
    )
    in_next_snapshot = lead("dt").over(line_window) == calendar.next("dt")
    # Each record emits a transition to the next snapshot, plus one from the previous snapshot if the line was absent.
    transitions_df = (
        valid_records(history_df)
        .select(
            "dt",
            state.alias("state"),
            when(in_next_snapshot, lead(state).over(line_window)).alias("next_state"),
            when(~in_previous_snapshot, calendar.previous("dt")).alias("absent_dt"),
        )
        .selectExpr(
            "stack(2, dt, state, next_state, absent_dt, NULL, state) AS (from_dt, before, after)"
        )
        .withColumn("to_dt", calendar.next("from_dt"))
        .where("to_dt IS NOT NULL")
    )
    movement = """CASE WHEN before IS NULL THEN 'joined'
                       WHEN after IS NULL THEN 'left'
                       WHEN before.p_segment <=> after.p_segment THEN 'stayed'
                       ELSE 'moved' END"""
    return transitions_df.groupBy(
        "from_dt",
        "to_dt",
        expr(movement).alias("movement"),
        col("before.p_segment").alias("from_segment"),
        col("after.p_segment").alias("to_segment"),
    ).agg(
        count("*").alias("subs"),
        F.sum("before.arpu").alias("arpu_before"),
        F.sum("after.arpu").alias("arpu_after"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention at each snapshot for the lines in the first snapshot, by subscription month.

    Each line's presence is encoded as a bitmap with one bit per snapshot, so the history needs a single
    aggregation and no sort.
    """
    history_df = read_table(spark, data_dir, "subscriber_history")
    calendar = SnapshotCalendar.of(history_df)
    bitmap_word_exprs = (
        f"bit_or(if(place DIV 64 = {word_index}, shiftleft(1L, place % 64), 0))"
        for word_index in range(len(calendar.days) // 64 + 1)
    )
    presence_sql = f"transform(sequence(0, {len(calendar.days)}), place -> getbit(bits[int(place / 64)], place % 64) = 1)"
    return (
        history_df.where(HAS_KEY_AND_DATE)
        .withColumn("place", calendar.number("dt") - 1)
        .groupBy(KEY)
        .agg(
            expr(f"array({', '.join(bitmap_word_exprs)}) AS bits"),
            expr(
                "trunc(max_by(line_subscription_date, if(place = 0, record_id, NULL)), 'month') AS cohort_month"
            ),
        )
        .where("getbit(bits[0], 0) = 1")
        .groupBy("cohort_month", "bits")
        .count()
        .withColumn("present", expr(presence_sql))
        .select("*", calendar.each().alias("place", "dt"))
        .groupBy("cohort_month", "dt")
        .agg(
            F.sum("count").alias("cohort_size"),
            expr("sum(if(present[place], count, 0)) AS present_subs"),
            expr(
                "sum(if(place + 1 < array_position(present, false), count, 0)) AS unbroken_subs"
            ),
        )
        .withColumn("retention", expr("present_subs / cohort_size"))
    )


def kpi_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution drift of each subscriber measure between consecutive snapshots.

    The distance is the exact two-sample Kolmogorov-Smirnov statistic.
    """
    history_df = read_table(spark, data_dir, "subscriber_history")
    calendar = SnapshotCalendar.of(history_df)
    counts_df = (
        valid_records(history_df)
        .unpivot("dt", SUBSCRIBERS.measures, "measure", "value")
        .where("value IS NOT NULL")
        .groupBy("dt", "measure", "value")
        .count()
        .select(
            col("dt").alias("own_dt"),
            calendar.next("dt").alias("next_dt"),
            "measure",
            "value",
            "count",
        )
        .selectExpr(
            "stack(2, own_dt, 0L, count, next_dt, count, 0L) AS (dt, previous, current)",
            "measure",
            "value",
        )
        .where("dt IS NOT NULL")
        .groupBy("dt", "measure", "value")
        .agg(F.sum("previous").alias("previous"), F.sum("current").alias("current"))
    )
    cdf_diffs_df = with_running_totals(
        counts_df, ["dt", "measure"], ["value"], ["previous", "current"]
    ).selectExpr(
        "dt",
        "measure",
        "previous",
        "current",
        "abs(try_divide(previous_so_far, previous_total) - try_divide(current_so_far, current_total)) AS gap",
    )
    date_measure_spine_df = create_small_df(
        spark,
        [
            (day, measure, 0, 0)
            for day in calendar.days
            for measure in SUBSCRIBERS.measures
        ],
        "dt date, measure string, previous bigint, current bigint",
    )
    return (
        union_all([cdf_diffs_df, date_measure_spine_df])
        .groupBy("dt", "measure")
        .agg(
            calendar.previous("dt").alias("previous_dt"),
            F.sum("previous").alias("previous_values"),
            F.sum("current").alias("current_values"),
            F.max("gap").alias("distance"),
        )
        .where("previous_dt IS NOT NULL")
    )
