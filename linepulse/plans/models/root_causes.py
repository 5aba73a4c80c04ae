"""Root cause analysis of KPI changes between two report dates."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import date
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    grouping,
    max_by,
    split,
    struct,
    when,
)

from linepulse.functions.scalar import non_negative_or_null, valid_ratio_or_null
from linepulse.functions.telecom import kbit_to_gb, tenure_bucket
from linepulse.plans.lines import LineViews, join_lines, get_snapshot_for_day
from linepulse.report_dates import DEFAULT_END_DATE, ReportDates
from linepulse.sources.registry import KEY, NETWORK_DATA, NETWORK_VOICE
from linepulse.sources.tables import create_small_df
from linepulse.storage.scratch import materialize

DIMENSIONS = ("site_id", "screen_type", "p_segment", "tenure_bucket")
SIDES = ("before", "after")
RESIDUAL = "rest"
# Minimum share of the change a slice must explain to be reported, beyond the contribution expected for its size.
MIN_SHARE = 0.02
SUM_COLUMNS = (
    "lines",
    "contribution",
    "squares",
    "lines_before",
    "lines_after",
    "sum_before",
    "sum_after",
)

CAUSE_COLUMNS = {
    "dimensions": "string",
    **dict.fromkeys(DIMENSIONS, "string"),
    "lines_before": "bigint",
    "lines_after": "bigint",
    "mean_before": "double",
    "mean_after": "double",
    "kpi_before": "double",
    "kpi_after": "double",
    "contribution": "double",
    "share_of_change": "double",
    "significance": "double",
}


def kpi_change_root_causes(
    spark: SparkSession,
    data_dir: str,
    from_date: date = date(2025, 5, 31),
    to_date: date = DEFAULT_END_DATE,
    max_causes: int = 5,
) -> DataFrame:
    """Decompose each mean KPI's change between two reports into significant slices and a residual.

    A line contributes to the change by changing value, joining or leaving. A slice filters on any subset of
    the lines' latest site, device, segment and tenure, listed in `dimensions`. A greedy search over all slices
    picks the one that moves in the direction of the change and explains the most variance between lines. Its
    `significance` must also exceed a multiple-comparison threshold, which a few outlier lines alone cannot
    reach. Its lines are removed before the next iteration. The last row, 'rest', is the residual change across
    all remaining lines, so `share_of_change` sums to 1 for each KPI.
    """
    readings_df = materialize(
        _pair_readings(LineViews(spark, data_dir), from_date, to_date)
    )
    kpi_stats = {
        row.kpi: row.asDict() for row in _compute_overall_changes(readings_df).collect()
    }
    causes = (
        _search_root_causes(readings_df, kpi_stats, max_causes) if kpi_stats else []
    )
    cause_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in CAUSE_COLUMNS.items()
    )
    return create_small_df(spark, causes, f"kpi string, cause_rank int, {cause_schema}")


def _search_root_causes(
    readings_df: DataFrame, kpi_stats: dict[str, dict], max_causes: int
) -> list[tuple]:
    """Find the root causes of each KPI in `kpi_stats`. Slices are materialised once, then queried per iteration."""
    cells_df = materialize(_cells(_with_kpi_stats(readings_df, kpi_stats)))
    # Prune small slices: significance is at most the square root of the line count, so they can never qualify.
    is_candidate = f"dimensions = '{RESIDUAL}' OR lines > pow(chance, 2)"
    slices_df = remaining_df = materialize(
        _with_kpi_stats(_aggregate_slices(cells_df), kpi_stats).where(is_candidate)
    )
    causes, cause_filters = [], []
    for rank in range(1, max_causes + 2):
        candidates_df = _with_kpi_stats(remaining_df, kpi_stats).where(
            is_candidate if rank <= max_causes else f"dimensions = '{RESIDUAL}'"
        )
        for kpi, cause in _select_best_slices(candidates_df).collect():
            causes.append((kpi, rank, *(cause[name] for name in CAUSE_COLUMNS)))
            if cause.dimensions == RESIDUAL:
                del kpi_stats[kpi]
            else:
                cause_filters.append(_matches_cause(kpi, cause))
                kpi_stats[kpi]["all_lines"] -= cause.lines
                kpi_stats[kpi]["all_contribution"] -= cause.contribution
        if not kpi_stats:
            break
        remaining_df = _subtract_explained(
            slices_df,
            _aggregate_slices(
                cells_df.where(
                    col("kpi").isin(*kpi_stats) & reduce(operator.or_, cause_filters)
                )
            ),
        )
    return causes


def _with_kpi_stats(
    df: DataFrame, kpi_stats: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Filter to the KPIs in `kpi_stats` and add each KPI's statistics as columns."""

    def build_stat_expr(name: str) -> Column:
        cases = (
            f"WHEN '{kpi}' THEN {float(stats[name])!r}D"
            for kpi, stats in kpi_stats.items()
        )
        return F.expr(f"CASE kpi {' '.join(cases)} END")

    stat_names = [name for name in next(iter(kpi_stats.values())) if name != "kpi"]
    return df.where(col("kpi").isin(*kpi_stats)).withColumns(
        {name: build_stat_expr(name) for name in stat_names}
    )


def _pair_readings(views: LineViews, from_date: date, to_date: date) -> DataFrame:
    """Return one row per line and KPI, with its dimensions and its `before` and `after` values."""
    kpis = {
        "avg_arpu": non_negative_or_null("arpu"),
        "avg_volte_drop": valid_ratio_or_null("volte_drop_ratio"),
        "avg_call_drop_2g": valid_ratio_or_null("call_drop_ratio_2g"),
        "avg_dl_throughput_4g": non_negative_or_null("dl_throughput_4g"),
        "avg_data_gb": kbit_to_gb(non_negative_or_null("data_traffic")),
    }

    def read_kpis(side: str, dates: ReportDates) -> DataFrame:
        return join_lines(
            get_snapshot_for_day(views.table("subscriber_history"), dates.base),
            get_snapshot_for_day(
                views.table("network_voice_history"), dates.network
            ).select(KEY, *NETWORK_VOICE.measures),
            get_snapshot_for_day(
                views.table("network_data_history"), dates.network
            ).select(KEY, *NETWORK_DATA.measures),
        ).select(
            KEY,
            struct(
                "screen_type", "p_segment", tenure_bucket().alias("tenure_bucket")
            ).alias(f"traits_{side}"),
            *(expr.alias(f"{name}_{side}") for name, expr in kpis.items()),
        )

    joined_df = read_kpis("before", ReportDates(from_date)).join(
        read_kpis("after", ReportDates(to_date)), KEY, "full"
    )
    stack_args = ", ".join(f"'{name}', {name}_before, {name}_after" for name in kpis)
    return (
        join_lines(joined_df, views.sites())
        .withColumn("traits", coalesce("traits_after", "traits_before"))
        .selectExpr(
            "site_id",
            "traits.*",
            f"stack({len(kpis)}, {stack_args}) AS (kpi, before, after)",
        )
        .where("before IS NOT NULL OR after IS NOT NULL")
    )


def _compute_overall_changes(readings_df: DataFrame) -> DataFrame:
    """Return statistics and a significance threshold (`chance`) for KPIs that changed beyond rounding error."""
    return (
        readings_df.groupBy("kpi")
        .agg(
            *(count(side).alias(f"all_{side}") for side in SIDES),
            *(avg(side).alias(f"kpi_{side}") for side in SIDES),
            F.expr("sqrt(2 * ln(count(*))) AS chance"),
            count("*").alias("all_lines"),
        )
        .withColumn("all_contribution", F.expr("kpi_after - kpi_before"))
        .where("abs(kpi_after - kpi_before) > 1e-9 * abs(kpi_before)")
    )


def _cells(readings_df: DataFrame) -> DataFrame:
    """Aggregate `SUM_COLUMNS` by KPI and all dimensions.

    Each line's contribution is relative to the earlier mean, so the contributions sum to the KPI's change.
    """
    before_term, after_term = (
        F.expr(f"coalesce(({side} - kpi_before) / all_{side}, 0)") for side in SIDES
    )
    contribution = after_term - before_term
    return readings_df.groupBy("kpi", *DIMENSIONS).agg(
        count("*").alias("lines"),
        F.sum(contribution).alias("contribution"),
        F.sum(contribution**2).alias("squares"),
        *(count(side).alias(f"lines_{side}") for side in SIDES),
        *(F.sum(side).alias(f"sum_{side}") for side in SIDES),
    )


def _aggregate_slices(cells_df: DataFrame) -> DataFrame:
    """Aggregate `SUM_COLUMNS` over every subset of dimensions. The empty subset is the residual."""
    subsets = [
        subset
        for size in range(len(DIMENSIONS) + 1)
        for subset in combinations(DIMENSIONS, size)
    ]
    slice_dims = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in DIMENSIONS)
    )
    return cells_df.groupingSets(
        [["kpi", *subset] for subset in subsets], "kpi", *DIMENSIONS
    ).agg(
        when(slice_dims == "", RESIDUAL).otherwise(slice_dims).alias("dimensions"),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
    )


def _subtract_explained(slices_df: DataFrame, explained_df: DataFrame) -> DataFrame:
    """Subtract the explained lines' sums from each slice to avoid re-aggregating the remaining lines."""
    negated_df = explained_df.withColumns({name: -col(name) for name in SUM_COLUMNS})
    combined_df = slices_df.select(*negated_df.columns).unionByName(negated_df)
    return combined_df.groupBy("kpi", *DIMENSIONS, "dimensions").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )


def _select_best_slices(slices_df: DataFrame) -> DataFrame:
    """Return one `cause` per KPI: the highest-gain slice, or the residual if none qualifies.

    Ties go to the slice with the fewest dimensions.
    """
    qualified_df = (
        slices_df.withColumn("usual", F.expr("all_contribution / all_lines"))
        .selectExpr(
            "*",
            *(f"try_divide(sum_{side}, lines_{side}) AS mean_{side}" for side in SIDES),
            "contribution / (kpi_after - kpi_before) AS share_of_change",
            "if(lines < all_lines, (contribution - lines * usual) / (kpi_after - kpi_before), NULL) AS excess",
            "sqrt(greatest(squares - usual * (2 * contribution - lines * usual), 0)) AS scatter",
        )
        .withColumn(
            "significance",
            F.expr("try_divide(excess * abs(kpi_after - kpi_before), scatter)"),
        )
        .where(
            f"dimensions = '{RESIDUAL}' OR (excess >= {MIN_SHARE}D AND significance > chance)"
        )
    )
    # Cast to single precision so that slices with the same lines tie regardless of summation order.
    gain = F.expr(
        "float(try_divide(pow(excess * all_lines, 2), double(lines) * (all_lines - lines)))"
    )
    sort_key = struct(
        gain, -F.size(split("dimensions", ",")), "dimensions", *DIMENSIONS
    )
    return qualified_df.groupBy("kpi").agg(
        max_by(struct(*CAUSE_COLUMNS, "lines"), sort_key).alias("cause")
    )


def _matches_cause(kpi: str, cause: Row) -> Column:
    slice_values = {"kpi": kpi} | {
        name: cause[name] for name in cause.dimensions.split(",")
    }
    return reduce(
        operator.and_,
        (col(name).eqNullSafe(value) for name, value in slice_values.items()),
    )
