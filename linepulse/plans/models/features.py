"""Model features. Amounts and failure rates are log-transformed, and invalid values become null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, log, log1p, when

from linepulse.functions.scalar import (
    non_negative_or_null,
    positive_or_null,
    valid_ratio_or_null,
)
from linepulse.functions.telecom import tenure_days
from linepulse.operators.joins import lookup_join
from linepulse.operators.linear import build_standardization_exprs
from linepulse.sources.registry import SUBSCRIBERS
from linepulse.storage.scratch import materialize

SHORT_TENURE_DAYS = 180
HOLDOUT_MODULUS = 5
# Offset added to a failure rate before the log transform, so that a zero rate is not an outlier.
RATE_FLOOR = 0.001
# Outliers are soft-clipped to within this many standard deviations of a feature's mean.
FEATURE_LIMIT = 4


@dataclass(frozen=True)
class FeatureTable:
    """A materialised DataFrame with one row per line, and the names of its feature columns."""

    rows: DataFrame
    names: list[str]


def is_holdout() -> Column:
    """Return a predicate for the deterministic 20% holdout set, used for evaluation and never for training."""
    return col("msisdn") % HOLDOUT_MODULUS == 0


def log_drop_rate(drop_ratio_col: str) -> Column:
    return log(valid_ratio_or_null(drop_ratio_col) + RATE_FLOOR)


def log_failure_rate(success_ratio_col: str) -> Column:
    return log(1 - valid_ratio_or_null(success_ratio_col) + RATE_FLOOR)


def log_speed() -> Column:
    return log(positive_or_null("dl_throughput_4g"))


def one_hot(column: str) -> dict[str, Column]:
    """One-hot encode a categorical subscriber column, with one feature per accepted value."""
    return {
        f"{column}_{value.lower().replace(' ', '_')}": col(column)
        .eqNullSafe(value)
        .cast("double")
        for value in SUBSCRIBERS.accepted_values[column]
    }


def contract_features() -> dict[str, Column]:
    return {
        **one_hot("line_type"),
        **one_hot("screen_type"),
        **one_hot("p_segment"),
        "log_arpu": log1p(non_negative_or_null("arpu")),
        "log_voice_traffic": log1p(non_negative_or_null("voice_traffic")),
        "log_tenure": log1p(when(tenure_days() >= 0, tenure_days())),
        "short_tenure": tenure_days() <= SHORT_TENURE_DAYS,
    }


def volte_features() -> dict[str, Column]:
    return {
        "log_volte_drop": log_drop_rate("volte_drop_ratio"),
        "log_volte_failure": log_failure_rate("volte_success_ratio"),
    }


def voice_features() -> dict[str, Column]:
    return {
        "log_2g_drop": log_drop_rate("call_drop_ratio_2g"),
        "log_2g_failure": log_failure_rate("call_success_ratio_2g"),
    }


def data_features() -> dict[str, Column]:
    return {
        "log_speed": log_speed(),
        "log_data_traffic": log1p(non_negative_or_null("data_traffic")),
    }


def ticket_features() -> dict[str, Column]:
    technical_count = coalesce("technical_tickets", lit(0))
    other_count = coalesce("tickets", lit(0)) - technical_count
    return {
        "has_technical": technical_count > 0,
        "log_technical": log1p(technical_count),
        "has_other_tickets": other_count > 0,
        "log_other_tickets": log1p(other_count),
    }


def build_feature_table(
    lines_df: DataFrame,
    keep: Sequence[str | Column],
    features: Mapping[str, Column],
    by_site: Sequence[str] = (),
) -> FeatureTable:
    """Materialise the `keep` and `features` columns, adding the site-level mean of each feature in `by_site`.

    A site's mean is a much less noisy indicator of its quality than a single line's reading.
    """
    feature_exprs = (expr.cast("double").alias(name) for name, expr in features.items())
    features_df = materialize(
        lines_df.select("msisdn", "site_id", *keep, *feature_exprs)
    )
    if by_site:
        mean_exprs = (avg(name).alias(f"site_{name}") for name in by_site)
        site_means_df = materialize(features_df.groupBy("site_id").agg(*mean_exprs))
        features_df = materialize(
            lookup_join(features_df, site_means_df, "site_id", spread_by="msisdn")
        )
    return FeatureTable(features_df, [*features, *(f"site_{name}" for name in by_site)])


def build_model_input_exprs(
    train_df: DataFrame, feature_cols: Sequence[str]
) -> dict[str, str]:
    """Build the SQL expression for each `input_<name>` column.

    Each feature is standardised using `train_df` statistics, soft-clipped with tanh and mean-imputed if null.
    """
    return {
        f"input_{name}": f"coalesce({FEATURE_LIMIT}D * tanh({1 / FEATURE_LIMIT}D * {scaled_expr}), 0D)"
        for name, scaled_expr in build_standardization_exprs(
            train_df, feature_cols
        ).items()
    }
