"""Tests for invariants of the reports built on snapshot histories."""

from __future__ import annotations

import math

import pytest
from linepulse.plans.history.subscribers import cohort_retention
from linepulse.plans.history.trends import (
    arpu_mix_rate_bridge,
    device_change_effect,
    tenure_survival_curve,
)
from tests.comparison import assert_same_rows
from tests.datasets import as_history, days_before_end, write_tables


def test_device_change_effect_controls_for_common_trend(spark, tmp_path):
    # Throughput doubles for both lines; the line that changes device gains a further factor of three.
    readings = [
        (1, 30, "Tablet", 10.0),
        (1, 0, "Tablet", 20.0),
        (2, 30, "Tablet", 5.0),
        (2, 0, "Smartphone", 30.0),
    ]
    records = as_history(
        [
            {"msisdn": msisdn, "dt": days_before_end(days), "screen_type": device}
            | {"dl_throughput_4g": speed, "data_traffic": 1.0}
            for msisdn, days, device, speed in readings
        ]
    )
    effects_df = device_change_effect(
        spark,
        write_tables(
            tmp_path, subscriber_history=records, network_data_history=records
        ),
    )
    assert_same_rows(
        effects_df.select("device_after", "speed_effect").collect(),
        [("Tablet", 1.0), ("Smartphone", 3.0)],
    )


def test_survival_curve_does_not_count_snapshot_gap_as_churn(spark, tmp_path):
    snapshots_by_msisdn = {1: (60, 30, 0), 2: (60, 0), 3: (60,), 4: (60, 30)}
    records = [
        {
            "msisdn": msisdn,
            "dt": days_before_end(days),
            "line_subscription_date": days_before_end(60),
        }
        for msisdn, snapshots in snapshots_by_msisdn.items()
        for days in snapshots
    ]
    curve_df = tenure_survival_curve(
        spark, write_tables(tmp_path, subscriber_history=as_history(records))
    )
    assert_same_rows(
        curve_df.select("tenure_month", "leave_rate", "survival").collect(),
        [(0, 1 / 4, math.exp(-1 / 4)), (1, 1 / 2, math.exp(-3 / 4))],
    )
