"""Linear models from sufficient statistics. Spark aggregates the rows; the driver solves a feature-sized system."""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    posexplode,
    stddev_pop,
)

from linepulse.storage.scratch import materialize

MAX_NEWTON_STEPS = 200


class NotConverged(UserWarning):
    """A fit reached its iteration limit, so its result is only approximate."""


def gram_matrix(
    rows: DataFrame, columns: Sequence[str], weight: str = "1D"
) -> np.ndarray:
    """Return the Gram matrix: the weighted sum of products for each pair of `columns`."""
    upper_indices = np.triu_indices(len(columns))
    sum_exprs = (
        f"coalesce(sum({weight} * {columns[i]} * {columns[j]}), 0D)"
        for i, j in zip(*upper_indices)
    )
    matrix = np.zeros((len(columns), len(columns)))
    matrix[upper_indices] = rows.selectExpr(f"array({', '.join(sum_exprs)})").first()[0]
    return matrix + np.triu(matrix, 1).T


def weighted_sum(weights: Iterable[float], columns: Sequence[str]) -> Column:
    return expr(
        " + ".join(
            f"{float(weight)!r}D * {name}"
            for weight, name in zip(weights, columns, strict=True)
        )
    )


def build_standardization_exprs(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, str]:
    """Return SQL that standardizes each column to mean 0 and variance 1 over `rows`. Constant columns become 0."""
    moments = (
        rows.select(posexplode(array(*columns)).alias("place", "value"))
        .groupBy("place")
        .agg(avg("value"), stddev_pop("value"), F.min("value") < F.max("value"))
    )
    return dict.fromkeys(columns, "0D") | {
        columns[index]: f"({columns[index]} - {mean!r}D) * {1 / stddev!r}D"
        for index, mean, stddev, varies in moments.collect()
        if varies and stddev
    }


@dataclass(frozen=True)
class GroupEffects:
    """A fitted model: the features' `linear_part`, and each group's `members`, `mean_target` and `effect`."""

    linear_part: Column
    groups: DataFrame


def fit_group_effects(
    rows: DataFrame,
    group_col: str,
    features: Sequence[str],
    target_col: str,
    penalty: float,
) -> GroupEffects:
    """Fit an exact ridge regression of `target_col` on a few features plus effects for any number of groups.

    Given the feature coefficients, a group's effect is sum(residuals) / (group size + `penalty`).
    Substituting that back (the Schur complement) leaves one small system that is solved directly. `rows` is
    read twice.
    """
    columns = [*features, target_col]
    group_sums = materialize(
        rows.groupBy(group_col).agg(
            count("*").alias("members"), *(F.sum(name).alias(name) for name in columns)
        )
    )
    within_group_gram = gram_matrix(rows, columns) - gram_matrix(
        group_sums, columns, weight=f"1D / (members + {penalty}D)"
    )
    coefficients = np.linalg.solve(
        within_group_gram[:-1, :-1] + penalty * np.eye(len(features)),
        within_group_gram[:-1, -1],
    )
    linear_part = weighted_sum(coefficients, features)
    groups = group_sums.select(
        group_col,
        "members",
        (col(target_col) / col("members")).alias("mean_target"),
        ((col(target_col) - linear_part) / (col("members") + penalty)).alias("effect"),
    )
    return GroupEffects(linear_part, groups)


def fit_flag_odds_ratios(
    rows: DataFrame, flag_cols: Sequence[str], label_col: str, penalty: float
) -> list[tuple[str, int, float]]:
    """Fit an exact ridge logistic regression on a few boolean columns; return (flag, true count, odds ratio) tuples.

    The counts per combination of flags, at most 2^len(flag_cols) rows, are sufficient statistics for the fit.
    """
    counts = rows.groupBy(*flag_cols).agg(count("*"), count_if(label_col)).collect()
    contingency_table = np.array(sorted(counts), dtype=float).reshape(
        -1, len(flag_cols) + 2
    )
    design = contingency_table[:, :-2]
    trials = contingency_table[:, -2]
    successes = contingency_table[:, -1]
    coefficients = np.zeros(len(flag_cols))
    for _ in range(MAX_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (trials * probability - successes) + penalty * coefficients
        )
        hessian = (
            design.T * trials * probability * (1 - probability)
        ) @ design + penalty * np.eye(len(flag_cols))
        step = np.linalg.solve(hessian, gradient)
        # A Newton step that changes each log-odds by at most 1 always reduces the loss.
        coefficients -= step / np.abs(design @ step).max(initial=1.0)
        if np.abs(step).max() < 1e-13:
            break
    else:
        warnings.warn(
            f"the odds had not settled after {MAX_NEWTON_STEPS} steps",
            NotConverged,
            stacklevel=2,
        )
    return [
        (flag, int(n), float(odds_ratio))
        for flag, n, odds_ratio in zip(flag_cols, trials @ design, np.exp(coefficients))
    ]
