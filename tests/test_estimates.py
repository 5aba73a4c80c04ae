"""Tests that sketches and samples stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from linepulse.plans.customers.usage import stratified_survey_sample
from linepulse.plans.sketches.activity import (
    FEEDS,
    approx_frequent_reporters,
    approx_rolling_active_lines,
    approx_throughput_quantiles,
)
from tests.comparison import run_sql, run_sql_to_pandas
from tests.datasets import make_dirty_tables, write_tables


@pytest.fixture(params=["awkward_dir", "large_dir"])
def folder(request):
    """Return the directory of the edge-case dataset, then of one large enough to make sketches approximate."""
    return request.getfixturevalue(request.param)


def test_rolling_active_lines_are_within_five_percent(spark, folder):
    _, exact = run_sql(
        """WITH active AS (
               SELECT msisdn, dt FROM network_data_history WHERE data_traffic > 0 AND msisdn IS NOT NULL
           )
           SELECT end_dt, days, count(DISTINCT msisdn)
           FROM (SELECT DISTINCT dt AS end_dt, unnest([1, 7, 31]) AS days FROM active)
           JOIN active ON dt BETWEEN end_dt - days + 1 AND end_dt GROUP BY ALL""",
        folder,
    )
    estimates = sorted(approx_rolling_active_lines(spark, folder).collect())
    for (*window, estimate), (*expected_window, exact_count) in zip(
        estimates, sorted(exact), strict=True
    ):
        assert window == expected_window and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, folder):
    speed_groups = run_sql_to_pandas(
        """SELECT * FROM (SELECT dt, dl_throughput_4g AS "4G", dl_throughput_5g AS "5G" FROM ${valid_data_records})
           UNPIVOT (speed FOR technology IN ("4G", "5G")) WHERE speed >= 0""",
        folder,
    ).groupby(["dt", "technology"])
    estimates = approx_throughput_quantiles(spark, folder).collect()
    assert len(estimates) == speed_groups.ngroups
    for row in estimates:
        values = speed_groups.get_group((row.dt, row.technology)).speed
        assert row.measured_lines == len(values)
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1


def test_frequent_reporters_include_all_heavy_hitters_and_no_infrequent_lines(
    spark, folder
):
    heavy_hitters = approx_frequent_reporters(spark, folder).collect()
    for feed in FEEDS:
        exact = dict(
            run_sql(
                f"SELECT msisdn, count(*) FROM {feed} WHERE msisdn IS NOT NULL GROUP BY 1",
                folder,
            )[1]
        )
        total = sum(exact.values())
        reported = [row for row in heavy_hitters if row.source_name == feed]
        assert {msisdn for msisdn, count in exact.items() if count >= 0.01 * total} <= {
            row.msisdn for row in reported
        }
        for row in reported:
            assert row.source_rows == total and exact[row.msisdn] >= 0.005 * total
            assert abs(row.approx_rows - exact[row.msisdn]) <= 0.005 * total


def test_frequent_reporters_include_line_exactly_at_threshold(spark, tmp_path):
    tickets = [{"msisdn": i if i % 100 else 0} for i in range(100_000)]
    heavy_hitters_df = approx_frequent_reporters(
        spark, write_tables(tmp_path, complaints=tickets)
    )
    assert [row.msisdn for row in heavy_hitters_df.collect()] == [0]


def test_sample_draws_ten_percent_uniformly_from_each_stratum(spark, folder):
    _, strata = run_sql(
        """SELECT p_segment, technical_tickets > 0, list(msisdn ORDER BY msisdn)
           FROM ${subscriber_cx_profile} GROUP BY ALL""",
        folder,
    )
    sample = stratified_survey_sample(spark, folder).collect()
    assert sum(row.weight for row in sample) == pytest.approx(
        sum(len(members) for *_, members in strata)
    )
    for segment, technical, members in strata:
        sampled = {
            row.msisdn
            for row in sample
            if (row.p_segment, row.technical) == (segment, technical)
        }
        assert len(sampled) == math.ceil(len(members) / 10) and sampled <= set(members)
        if len(sampled) >= 400:
            assert (
                0.4
                <= len(sampled & set(members[: len(members) // 2])) / len(sampled)
                <= 0.6
            )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path,
        **{name: rows[::-1] for name, rows in make_dirty_tables(seed=1).items()},
    )
    sample = set(stratified_survey_sample(spark, awkward_dir).collect())
    assert set(stratified_survey_sample(spark, reversed_dir).collect()) == sample
    assert set(stratified_survey_sample(spark, awkward_dir, seed=2).collect()) != sample
