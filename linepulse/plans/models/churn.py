"""Churn drivers, churn and complaint propensity, and the causal effect of technical problems on churn."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from linepulse.functions.telecom import tenure_days
from linepulse.operators.linear import fit_flag_odds_ratios
from linepulse.plans.lines import LineViews, join_lines, valid_records
from linepulse.plans.models import features
from linepulse.plans.models.classifier import (
    fit_logistic_regression,
    build_preprocessing_stages,
    train_and_score,
)
from linepulse.report_dates import DEFAULT_END_DATE, ReportDates
from linepulse.session import run_concurrently
from linepulse.sources.registry import KEY, SUBSCRIBERS
from linepulse.sources.tables import create_small_df
from linepulse.storage.warehouse import Warehouse

HIGH_DROP_RATIO = 0.03
SITE_QUALITY_FEATURES = ("log_volte_drop", "log_2g_drop", "log_speed")
# Clip propensity scores at this value to bound the weight of any single control line.
MAX_PROPENSITY = 0.98


def churn_driver_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the churn odds ratio of each of five binary features, controlling for the other four."""
    views = LineViews(spark, data_dir)
    terms = {
        "intercept": lit(True),
        "technical": col("technical"),
        "high_drop": col("volte_drop_ratio") > HIGH_DROP_RATIO,
        "prepaid": col("line_type") == "PP",
        "short_tenure": tenure_days() <= features.SHORT_TENURE_DAYS,
        "high_value": col("p_segment") == "High Value",
    }
    flags_df = (
        join_lines(views.subscribers(), views.technical(), views.churned())
        .withColumns(terms)
        .fillna(False)
    )
    odds_ratios = fit_flag_odds_ratios(flags_df, list(terms), "churned", penalty=1.0)
    return create_small_df(
        spark, odds_ratios, "term string, subs bigint, odds_ratio double"
    )


def churn_propensity_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict each subscriber's churn probability from contract, network quality, site and ticket features."""
    views = LineViews(spark, data_dir)
    table = features.build_feature_table(
        join_lines(
            views.subscribers(),
            views.sites(),
            views.voice(),
            views.data(),
            views.tickets(),
            views.churned(),
        ),
        keep=["churned"],
        features=_profile_features() | features.ticket_features(),
        by_site=[*SITE_QUALITY_FEATURES, "has_technical"],
    )
    return train_and_score(
        Warehouse(spark, warehouse_dir),
        "churn_propensity",
        table,
        "churned",
        "churn_score",
    )


def technical_complaint_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    end_date: date = DEFAULT_END_DATE,
) -> DataFrame:
    """Predict each subscriber's probability of a technical ticket in the complaint window, for proactive care.

    To avoid leakage, features use only tickets dated and network records loaded before the window starts.
    """
    views = LineViews(spark, data_dir)
    window = ReportDates(end_date).complaint_window

    def compute_historical_means(
        history_table: str, metrics: Mapping[str, Column]
    ) -> DataFrame:
        history_df = valid_records(
            views.table(history_table).where(f"loaded_at < TIMESTAMP_NTZ '{window[0]}'")
        )
        return history_df.groupBy(KEY).agg(
            *(avg(expr).alias(name) for name, expr in metrics.items())
        )

    voice_features = features.voice_features()
    data_features = features.data_features()
    table = features.build_feature_table(
        join_lines(
            views.subscribers(),
            views.sites(),
            compute_historical_means("network_voice_history", voice_features),
            compute_historical_means("network_data_history", data_features),
            views.tickets(before=window[0]),
            views.technical(window),
        ),
        keep=[col("technical").alias("complained")],
        features={
            **features.contract_features(),
            **features.volte_features(),
            **features.ticket_features(),
            **{name: col(name) for name in voice_features | data_features},
        },
        by_site=[*SITE_QUALITY_FEATURES, "has_technical"],
    )
    warehouse = Warehouse(spark, warehouse_dir)
    return train_and_score(
        warehouse, "technical_complaint_risk", table, "complained", "risk_score"
    )


def complaint_effect_on_churn(
    spark: SparkSession, data_dir: str, end_date: date = DEFAULT_END_DATE
) -> DataFrame:
    """Estimate the effect of technical complaints on churn, overall ('All') and per segment.

    Treatment must precede the outcome, so complainants are lines with a technical ticket before the churn
    label date. Lines labelled before that date are excluded as no longer at risk. The estimator is doubly
    robust: an outcome model predicts the complainants' counterfactual churn, and its bias is corrected using
    control lines, propensity-weighted to match the complainants on contract, usage, network quality and site.
    `effect` is the added churn rate among complainants, i.e. the average treatment effect on the treated
    (ATT). It is causal only to the extent that those features capture the confounders of complaints and churn.
    """
    views = LineViews(spark, data_dir)
    label_date = ReportDates(end_date).churn
    labels_df = (
        views.table("churn_label")
        .groupBy(KEY)
        .agg(
            lit(True).alias("churned"), (F.min("dt") < label_date).alias("left_earlier")
        )
    )
    at_risk_df = join_lines(
        views.subscribers(),
        views.sites(),
        views.voice(),
        views.data(),
        views.tickets(before=label_date),
        labels_df,
    ).where("NOT left_earlier")
    is_known_segment = col("p_segment").isin(*SUBSCRIBERS.accepted_values["p_segment"])
    table = features.build_feature_table(
        at_risk_df,
        keep=[
            "churned",
            F.expr("coalesce(technical_tickets > 0, false) AS complained"),
            when(is_known_segment, col("p_segment"))
            .otherwise("Other")
            .alias("segment"),
        ],
        features=_profile_features(),
        by_site=SITE_QUALITY_FEATURES,
    )
    vectors_df = PipelineModel(
        build_preprocessing_stages(table.rows, table.names)
    ).transform(table.rows)
    fit_args = [
        (vectors_df, "complained", "propensity"),
        (vectors_df.where("NOT complained"), "churned", "baseline"),
    ]
    pipeline = PipelineModel(
        run_concurrently(spark, lambda args: fit_logistic_regression(*args), fit_args)
    )
    return _estimate_effect_on_complainants(pipeline.transform(vectors_df))


def _profile_features() -> dict[str, Column]:
    return (
        features.contract_features()
        | features.volte_features()
        | features.voice_features()
        | features.data_features()
    )


def _estimate_effect_on_complainants(scored_df: DataFrame) -> DataFrame:
    odds_sql = f"least(propensity, {MAX_PROPENSITY}D) / (1 - least(propensity, {MAX_PROPENSITY}D))"
    stats_df = (
        scored_df.selectExpr(
            "*",
            "double(churned) - baseline AS excess",
            f"if(complained, NULL, {odds_sql}) AS weight",
        )
        .rollup("segment")
        .agg(
            F.expr("count_if(complained) AS complainants"),
            F.expr("count_if(NOT complained) AS comparison_lines"),
            F.expr("avg(if(complained, double(churned), NULL)) AS churn_rate"),
            F.expr("avg(if(complained, NULL, double(churned))) AS comparison_rate"),
            F.expr(
                "avg(if(complained, excess, NULL)) - try_divide(sum(weight * excess), sum(weight)) AS effect"
            ),
            F.expr("var_samp(if(complained, excess, NULL)) AS own_variance"),
            F.expr(
                "try_divide(sum(pow(weight * excess, 2)), pow(sum(weight), 2)) AS comparison_variance"
            ),
        )
        .withColumn(
            "std_error",
            F.expr(
                "sqrt(try_divide(own_variance, complainants) + comparison_variance)"
            ),
        )
    )
    return stats_df.selectExpr(
        "coalesce(segment, 'All') AS segment",
        "complainants",
        "comparison_lines",
        "churn_rate",
        "churn_rate - effect AS churn_rate_without_problem",
        "churn_rate - comparison_rate AS raw_difference",
        "effect",
        "std_error",
        "effect - 1.96 * std_error AS effect_low",
        "effect + 1.96 * std_error AS effect_high",
        "effect * complainants AS added_churners",
    )
