"""Site-level anomaly detection using only network measurements."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    unix_date,
)

from linepulse.operators.joins import union_all
from linepulse.plans.lines import LineViews, valid_records
from linepulse.plans.models.features import (
    RATE_FLOOR,
    log_drop_rate,
    log_failure_rate,
    log_speed,
)
from linepulse.sources.registry import KEY

# Long enough to include the previous measurement of a line that reports only monthly.
BASELINE_DAYS = 35
MIN_BASELINE_DAYS = 5
# Converts mean absolute deviation to standard deviation, assuming normally distributed noise.
SIGMA_PER_MEAN_DEVIATION = math.sqrt(math.pi / 2)
# Lower bound on a site's estimated noise: about 2% per line and day.
MIN_NOISE = 0.02

SPEED_COLUMN = "dl_throughput_4g"


def network_anomaly_detection(
    spark: SparkSession,
    data_dir: str,
    min_score: float = 5.0,
    min_factor: float = 1.5,
    min_lines: int = 2,
) -> DataFrame:
    """Flag site-days with abnormally high call drop or failure rates, or abnormally low download throughput.

    Each line is compared with its own rolling baseline, so a change in which lines report is not mistaken
    for a change in quality. A site's daily shift is a trimmed mean that excludes its best and worst lines,
    making it robust to a single faulty reading. `score` is the z-score of that shift against the site's
    historical noise. A day is flagged if it is at least `min_factor` times worse than the baseline and scores
    at least `min_score`. Baselines use only earlier days, so a day can be scored as soon as its data is
    loaded, before complaints arrive.
    """
    degradation_sign = F.expr(f"if(metric = '{SPEED_COLUMN}', -1, 1)")
    log_offset = F.expr(f"if(metric = '{SPEED_COLUMN}', 0D, {RATE_FLOOR}D)")
    keys = ("site_id", "metric")
    mean_abs_dev = try_divide(
        _rolling_sum(keys, col("scatter")), _rolling_sum(keys, col("measured_lines"))
    )
    std_error = greatest(
        SIGMA_PER_MEAN_DEVIATION * mean_abs_dev, lit(MIN_NOISE)
    ) / sqrt("measured_lines")
    return (
        _compute_line_deviations(LineViews(spark, data_dir))
        .withColumn("worse", degradation_sign * col("deviation"))
        .groupBy(*keys, "day_no")
        .agg(
            count("*").alias("measured_lines"),
            avg("normal").alias("normal"),
            F.expr(
                "if(count(*) < 3, min(worse), (sum(worse) - min(worse) - max(worse)) / (count(*) - 2)) AS shift"
            ),
            F.sum(least(F.abs("worse"), lit(1.0))).alias("scatter"),
        )
        .withColumns(
            {
                "score": col("shift") / std_error,
                "baseline_days": _rolling_sum(keys, lit(1)),
            }
        )
        .where(
            (col("baseline_days") >= MIN_BASELINE_DAYS)
            & (col("measured_lines") >= min_lines)
        )
        .where((col("score") >= min_score) & (col("shift") >= math.log(min_factor)))
        .select(
            "site_id",
            date_from_unix_date("day_no").alias("dt"),
            "metric",
            "measured_lines",
            (exp("normal") - log_offset).alias("expected"),
            (exp(col("normal") + degradation_sign * col("shift")) - log_offset).alias(
                "observed"
            ),
            exp("shift").alias("times_worse"),
            "score",
        )
    )


def _compute_line_deviations(views: LineViews) -> DataFrame:
    """Compute the log-scale `deviation` from the line's rolling mean (`normal`) per line, day and metric."""
    metrics_by_table = {
        "network_voice_history": {
            "call_drop_ratio_2g": log_drop_rate("call_drop_ratio_2g"),
            "call_failure_ratio_2g": log_failure_rate("call_success_ratio_2g"),
        },
        "network_data_history": {SPEED_COLUMN: log_speed()},
    }
    sites_df = views.sites().dropna()
    deviation_dfs = []
    for table, metrics in metrics_by_table.items():
        baseline_exprs = {
            f"normal_{name}": try_divide(
                _rolling_sum([KEY], col(name)),
                _rolling_sum([KEY], isnotnull(name).cast("int")),
            )
            for name in metrics
        }
        stack_args = ", ".join(
            f"'{name}', normal_{name}, {name} - normal_{name}" for name in metrics
        )
        deviation_dfs.append(
            valid_records(views.table(table))
            .select(
                KEY,
                unix_date("dt").alias("day_no"),
                *(expr.alias(name) for name, expr in metrics.items()),
            )
            .withColumns(baseline_exprs)
            .join(sites_df, KEY)
            .selectExpr(
                "site_id",
                "day_no",
                f"stack({len(metrics)}, {stack_args}) AS (metric, normal, deviation)",
            )
        )
    return union_all(deviation_dfs).where("deviation IS NOT NULL")


def _rolling_sum(keys: Sequence[str], value: Column) -> Column:
    """Sum `value` over the previous `BASELINE_DAYS` days, excluding the current day.

    Uses the difference of two running totals because Spark re-aggregates a sliding frame for every row.
    """
    window = Window.partitionBy(*keys).orderBy("day_no")
    preceding, expired = (
        window.rangeBetween(Window.unboundedPreceding, -days)
        for days in (1, BASELINE_DAYS + 1)
    )
    return F.sum(value).over(preceding) - coalesce(F.sum(value).over(expired), lit(0))
