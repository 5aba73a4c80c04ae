"""Reports on the relationship between network quality, complaints and churn."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, try_divide

from linepulse.functions.scalar import (
    first_match,
    non_negative_or_null,
    fraction_true,
    valid_ratio_or_null,
)
from linepulse.operators.joins import lookup_join
from linepulse.operators.ranking import value_distribution, with_row_number
from linepulse.plans.lines import LineViews, join_lines
from linepulse.sources.registry import KEY
from linepulse.sources.tables import create_small_df
from linepulse.storage.scratch import materialize


def churn_lift_by_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's churn lift for technical and other complainants relative to non-complainants."""
    lines = LineViews(spark, data_dir)
    complaint_group = first_match(
        [
            (col("technical_tickets") > 0, "technical"),
            (col("tickets") > 0, "non_technical"),
        ],
        "none",
    )
    baseline_rate = F.expr("max(if(complaint_group = 'none', churn_rate, NULL))")
    return (
        join_lines(lines.subscribers(), lines.tickets(), lines.churned())
        .groupBy("p_segment", complaint_group.alias("complaint_group"))
        .agg(
            count("*").alias("subs"),
            count_if("churned").alias("churned_subs"),
            fraction_true("churned").alias("churn_rate"),
        )
        .withColumn(
            "lift",
            try_divide(
                "churn_rate", baseline_rate.over(Window.partitionBy("p_segment"))
            ),
        )
    )


def churn_by_drop_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn and complaint rates by VoLTE drop ratio decile. Decile 0 holds lines with no valid ratio."""
    lines = LineViews(spark, data_dir)
    subscribers = (
        join_lines(lines.subscribers(), lines.technical(), lines.churned())
        .select(
            KEY,
            "technical",
            "churned",
            valid_ratio_or_null("volte_drop_ratio").alias("drop_ratio"),
        )
        .withColumn("measured", isnotnull("drop_ratio"))
    )
    return (
        with_row_number(subscribers, ["measured"], ["drop_ratio", KEY])
        .groupBy(
            F.expr(
                "int(if(measured, 10 * (position - 1) DIV group_size + 1, 0)) AS decile"
            )
        )
        .agg(
            count("*").alias("subs"),
            F.min("drop_ratio").alias("min_drop_ratio"),
            F.max("drop_ratio").alias("max_drop_ratio"),
            fraction_true("churned").alias("churn_rate"),
            fraction_true("technical").alias("complaint_rate"),
        )
    )


def kpi_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between eight KPIs, over the subscribers who have both values."""
    lines = LineViews(spark, data_dir)
    kpi_exprs = {
        "arpu": non_negative_or_null("arpu"),
        "volte_drop_ratio": valid_ratio_or_null("volte_drop_ratio"),
        "call_drop_ratio_2g": valid_ratio_or_null("call_drop_ratio_2g"),
        "data_traffic": non_negative_or_null("data_traffic"),
        "dl_throughput_4g": non_negative_or_null("dl_throughput_4g"),
        "dl_throughput_5g": non_negative_or_null("dl_throughput_5g"),
        "technical": col("technical").cast("double"),
        "churned": col("churned").cast("double"),
    }
    pairs = [
        (pair_id, a, b) for pair_id, (a, b) in enumerate(combinations(kpi_exprs, 2))
    ]
    stack_args = ", ".join(f"{pair_id}, {a}, {b}" for pair_id, a, b in pairs)
    pair_stats = (
        join_lines(
            lines.subscribers(),
            lines.voice(),
            lines.data(),
            lines.technical(),
            lines.churned(),
        )
        .select(*(expr.alias(name) for name, expr in kpi_exprs.items()))
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .where("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair")
        .agg(
            count("*").alias("pairs"),
            # Detect constant columns by their range, since rounding can leave their variance just above zero.
            F.expr("min(a) < max(a) AND min(b) < max(b) AS both_vary"),
            F.expr(
                "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) AS pearson"
            ),
        )
    )
    return (
        create_small_df(spark, pairs, "pair int, variable_a string, variable_b string")
        .join(pair_stats, "pair", "left")
        .fillna(0, ["pairs"])
        .selectExpr(
            "variable_a",
            "variable_b",
            "pairs",
            "if(both_vary, pearson, NULL) AS correlation",
        )
    )


def subscriber_experience_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each subscriber by the share of the base with worse drop ratios and throughput, to identify poor service."""
    lines = LineViews(spark, data_dir)
    # Negate drop ratios so that higher is better for every KPI.
    kpi_exprs = {
        "volte_score": -valid_ratio_or_null("volte_drop_ratio"),
        "voice_2g_score": -valid_ratio_or_null("call_drop_ratio_2g"),
        "throughput_score": non_negative_or_null("dl_throughput_4g"),
    }
    subscriber_kpis = materialize(
        join_lines(lines.subscribers(), lines.voice(), lines.data()).select(
            KEY, *(expr.alias(name) for name, expr in kpi_exprs.items())
        )
    )
    distribution = value_distribution(
        subscriber_kpis.unpivot([], list(kpi_exprs), "kpi", "value"), ["kpi"], "value"
    )
    score_lookup = materialize(
        distribution.selectExpr(
            "struct(kpi, value) AS reading", "(n_so_far - n) / n_total AS score"
        )
    )
    readings = subscriber_kpis.unpivot(KEY, list(kpi_exprs), "kpi", "value").selectExpr(
        KEY, "struct(kpi, value) AS reading"
    )
    subscriber_kpis = (
        lookup_join(readings, score_lookup, "reading", spread_by=KEY)
        .groupBy(KEY)
        .agg(
            *(
                F.expr(f"max(if(reading.kpi = '{name}', score, NULL)) AS {name}")
                for name in kpi_exprs
            )
        )
    )
    score_sum = " + ".join(f"coalesce({name}, 0)" for name in kpi_exprs)
    non_null_count = " + ".join(f"nvl2({name}, 1, 0)" for name in kpi_exprs)
    return subscriber_kpis.selectExpr(
        KEY,
        *kpi_exprs,
        f"100 * try_divide({score_sum}, {non_null_count}) AS experience_index",
    )
