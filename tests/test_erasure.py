"""Tests that erasure removes eligible lines from all stored data and leaves other records unchanged."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from linepulse.plans.history.erasure import TABLES, former_subscriber_erasure
from tests.datasets import as_history, make_landing_lines, write_tables

# Synthetic MSISDNs.
GONE = 999000000123
RETURNED = 999000000124
JUST_LEFT = 999000000125


def test_erasure_removes_only_eligible_lines_and_is_idempotent(
    spark, as_on_a_cluster, tmp_path
):
    april = date(2025, 4, 1)
    churn_dates = {
        GONE: date(2025, 5, 30),
        RETURNED: april,
        JUST_LEFT: date(2025, 5, 31),
        None: april,
    }
    csv_lines = [
        "msisdn,dt",
        f"{GONE},",
        f'1,"call {GONE}',
        f"{RETURNED},",
        f"0{RETURNED},",
        None,
    ]
    data_dir = write_tables(
        tmp_path / "input",
        churn_label=[
            {"msisdn": msisdn, "dt": day} for msisdn, day in churn_dates.items()
        ],
        subscribers=[{"msisdn": msisdn} for msisdn in (*churn_dates, GONE)],
        subscriber_history=as_history(
            [
                {"msisdn": GONE, "dt": april},
                {"msisdn": RETURNED, "dt": date(2025, 6, 30)},
            ]
        ),
        landing_lines=make_landing_lines(date(2025, 7, 1), "churn_label", csv_lines),
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    audit = {
        row[0]: row[1:]
        for row in former_subscriber_erasure(
            spark, data_dir, str(tmp_path / "clean")
        ).collect()
    }
    assert {name: counts for name, counts in audit.items() if any(counts)} == {
        "churn_label": (4, 3, 1),
        "subscribers": (5, 3, 1),
        "subscriber_history": (2, 1, 1),
        "landing_lines": (6, 4, 1),
        "mart_cx_kpi_rollup": (1, 1, 1),
    }
    new_files = {
        *(tmp_path / "clean").rglob("*.parquet"),
        *checkpoint_dir.rglob("*.parquet"),
    } - existing_files
    assert new_files and not any(
        str(GONE) in str(pq.ParquetFile(file).read().to_pylist()) for file in new_files
    )

    for name in TABLES:
        spark.table(f"raw.{name}").write.parquet(f"{tmp_path}/cleaned/{name}.parquet")
    rerun = former_subscriber_erasure(spark, f"{tmp_path}/cleaned").collect()
    assert {row[0]: row[1:] for row in rerun} == {
        name: (after, after, 0) for name, (_, after, _) in audit.items()
    }
