"""A k-anonymous version of the KPI mart for external sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from linepulse.functions.telecom import TECHNICAL, tenure_bucket
from linepulse.plans.lines import LineViews, join_lines
from linepulse.plans.mart.drilldown import additive_kpis, derived_kpis
from linepulse.plans.mart.rollup import MART_KEYS

# Grouping keys to null out at each step, applied in order while a group is below the minimum size.
GENERALISATION_STEPS = (
    ("tenure_bucket", "sr_classification"),
    ("screen_type", "p_segment"),
    ("site_id",),
)


def mart_for_sharing(
    spark: SparkSession, data_dir: str, min_subs: int = 10
) -> DataFrame:
    """Return KPIs at the mart's grain for vendors and regulators, generalising groups smaller than `min_subs`.

    `pooling_level` is the number of `GENERALISATION_STEPS` applied to a row, and generalised keys are null.
    Small groups are merged rather than dropped, so every subscriber is in exactly one row, totals are
    preserved and no small group can be recovered by differencing. If the fully generalised group is still
    too small, its KPIs are suppressed and only its size is reported.
    """
    views = LineViews(spark, data_dir)
    groups_df = (
        join_lines(
            views.subscribers(),
            views.sites(),
            views.data(),
            views.technical(),
            views.churned(),
        )
        .withColumns(
            {
                "sr_classification": when(col("technical"), TECHNICAL),
                "tenure_bucket": tenure_bucket(),
            }
        )
        .groupBy(*MART_KEYS)
        .agg(*additive_kpis())
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in groups_df.columns if name not in MART_KEYS
    ]
    is_small_group = col("subs") < min_subs
    groups_df = groups_df.withColumn("pooling_level", lit(0))
    for level, keys in enumerate(GENERALISATION_STEPS, start=1):
        groups_df = (
            groups_df.withColumns(
                {key: when(~is_small_group, col(key)) for key in keys}
            )
            .withColumn(
                "pooling_level",
                when(is_small_group, level).otherwise(col("pooling_level")),
            )
            .groupBy("pooling_level", *MART_KEYS)
            .agg(*sum_exprs)
        )
    kpis = (
        when(~is_small_group, expr).alias(name)
        for name, expr in derived_kpis().items()
        if name != "subs"
    )
    return groups_df.select("pooling_level", *MART_KEYS, "subs", *kpis)
