"""Tests for the reports that prioritise customer outreach and network investment, using hand-computed cases."""

from __future__ import annotations

from datetime import datetime, time

from linepulse.plans.customers.usage import fading_usage_lines
from linepulse.plans.quality.freshness import feed_arrival_completeness
from linepulse.plans.sites.priorities import (
    site_5g_rollout_priority,
    site_outage_exposure,
)
from tests.comparison import assert_same_rows
from tests.datasets import as_history, days_before_end, write_tables

KBIT_PER_GB = 8388608.0


def test_fading_usage_flags_decline_or_inactivity_only_with_enough_readings(
    spark, tmp_path
):
    baseline_days = (40, 39, 38)
    recent_days = (3, 2, 1)
    baseline = dict.fromkeys(baseline_days, KBIT_PER_GB)
    readings = {
        "collapsed": baseline | dict.fromkeys(recent_days, KBIT_PER_GB / 8),
        "stopped": baseline,
        "unchanged": baseline | dict.fromkeys(recent_days, KBIT_PER_GB),
        "reports without a reading": baseline | {2: None, 1: -1.0},
        "missed its one report": {30: KBIT_PER_GB},
        "had one quiet day": baseline | {1: 0.0},
        "never used data": dict.fromkeys(baseline_days, 0.0),
        "churned": baseline,
    }
    records = [
        {"msisdn": msisdn, "dt": days_before_end(days), "data_traffic": traffic}
        for msisdn, daily_traffic in enumerate(readings.values())
        for days, traffic in daily_traffic.items()
    ]
    data_dir = write_tables(
        tmp_path,
        network_data_history=as_history(records),
        subscribers=[{"msisdn": msisdn} for msisdn in range(len(readings))],
        churn_label=[{"msisdn": 7}],
    )
    assert_same_rows(
        fading_usage_lines(spark, data_dir)
        .drop("p_segment", "arpu", "technical")
        .collect(),
        [
            (0, "fading", 1.0, 0.125, 3, 3, days_before_end(1)),
            (1, "silent", 1.0, None, 3, 0, days_before_end(38)),
        ],
    )


def test_arrival_lag_uses_first_record_per_line(spark, tmp_path):
    # Of twenty lines, one arrives after three days and one after nine; another is corrected after ten.
    lags = [*((msisdn, 1) for msisdn in range(18)), (18, 3), (19, 9), (0, 10)]
    records = [
        {
            "msisdn": msisdn,
            "dt": days_before_end(10),
            "loaded_at": datetime.combine(days_before_end(10 - lag), time.max),
        }
        for msisdn, lag in lags
    ]
    report_df = feed_arrival_completeness(
        spark, write_tables(tmp_path, network_voice_history=as_history(records))
    )
    assert_same_rows(
        report_df.collect(),
        [("network_voice_history", days_before_end(10), 20, 1, 0.9, 3, 9, 9)],
    )


def test_5g_rollout_ranks_slow_site_above_higher_traffic_fast_site(spark, tmp_path):
    lines = [
        ("fast", 2 * KBIT_PER_GB, 40.0, None),
        ("slow", KBIT_PER_GB, 10.0, 0.0),
        ("slow", KBIT_PER_GB / 2, 10.0, None),
        ("fast", KBIT_PER_GB, 1.0, KBIT_PER_GB),
    ]
    data_dir = write_tables(
        tmp_path,
        device_location=[
            {"msisdn": msisdn, "h09toh16_site": row[0]}
            for msisdn, row in enumerate(lines)
        ],
        network_data=[
            {
                "msisdn": msisdn,
                "dl_traffic_4g": traffic_4g,
                "dl_throughput_4g": speed,
                "dl_traffic_5g": traffic_5g,
            }
            for msisdn, (_, traffic_4g, speed, traffic_5g) in enumerate(lines)
        ],
    )
    assert_same_rows(
        site_5g_rollout_priority(spark, data_dir).collect(),
        [(1, "slow", 2, 1.5, 10.0, 0.75, 0.75), (2, "fast", 1, 2.0, 40.0, 0.25, 1.0)],
    )


def test_outage_exposure_merges_consecutive_spike_days_and_includes_night_users(
    spark, tmp_path
):
    complainants_by_day = {60: 1, 11: 20, 10: 30, 0: 1}
    locations = [{"h09toh16_site": "A"}] * 30 + [
        {"h09toh16_site": "B", "h01toh08_site": "A"},
        {"h09toh16_site": "B"},
    ]
    data_dir = write_tables(
        tmp_path,
        device_location=[
            {"msisdn": msisdn} | location for msisdn, location in enumerate(locations)
        ],
        subscribers=[
            {"msisdn": n, "arpu": 2.0, "p_segment": "High Value" if n >= 29 else "Mass"}
            for n in range(32)
        ],
        complaints=[
            {
                "msisdn": msisdn,
                "dt": days_before_end(days),
                "sr_classification": "Technical",
            }
            for days, count in complainants_by_day.items()
            for msisdn in range(count)
        ],
    )
    assert_same_rows(
        site_outage_exposure(spark, data_dir).collect(),
        [("A", days_before_end(11), days_before_end(10), 30, 31, 2, 62.0)],
    )
