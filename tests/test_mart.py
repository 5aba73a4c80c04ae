"""Tests for the mart's definitions, using hand-computed cases, and for its incremental merges and backfills."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from linepulse.functions.telecom import site_id, tenure_bucket
from linepulse.plain_sql import load_plain_sql
from linepulse.plans.lines import LineViews
from linepulse.plans.mart.incremental import TicketMerger, mart_incremental_complaints
from linepulse.plans.mart.rollup import build_kpi_rollup
from linepulse.plans.mart.sharing import mart_for_sharing
from linepulse.plans.mart.snapshots import backfill
from linepulse.plans.quality.audits import mart_reconciliation
from linepulse.sources.registry import DEVICE_LOCATION
from linepulse.sources.tables import read_sources, create_small_df
from tests.comparison import assert_matches_sql
from tests.datasets import HOT_KEY, make_dirty_tables, write_tables

SINGLE_LINE_TABLES = {
    "subscribers": [{"msisdn": 1, "arpu": 10.0, "voice_traffic": 5.0}],
    "device_location": [{"msisdn": 1, "h01toh08_site": "A"}],
    "network_voice": [{"msisdn": 1, "call_drop_ratio_2g": 0.5}],
    "network_data": [{"msisdn": 1, "data_traffic": 8388608.0}],
    "complaints": [{"msisdn": 1, "sr_classification": "Technical"}],
    "churn_label": [{"msisdn": 1}],
}


def test_tenure_buckets_include_their_upper_bounds(spark):
    buckets = {
        "Less than 1 Month": (-5, 0, 30),
        "Less than 2 Months": (31, 60),
        "Less than 3 Months": (61, 90),
        "Less than 6 Months": (91, 180),
        "Greater than 6 Months": (181, None),
    }
    today = date(2025, 5, 1)
    rows = [
        (label, today, None if days is None else today - timedelta(days=days))
        for label, tenures in buckets.items()
        for days in tenures
    ]
    lines_df = create_small_df(
        spark, rows, "expected string, dt date, line_subscription_date date"
    )
    assert all(
        expected == actual
        for expected, actual in lines_df.select("expected", tenure_bucket()).collect()
    )


def test_site_id_falls_back_to_next_time_slot_only_on_null(spark):
    rows = [
        (1, "d", "e", "n"),
        (2, None, "e", "n"),
        (3, None, None, "n"),
        (4, None, None, None),
        (5, "", "e", "n"),
    ]
    resolved_df = create_small_df(spark, rows, DEVICE_LOCATION.schema).select(
        "msisdn", site_id()
    )
    assert dict(resolved_df.collect()) == {1: "d", 2: "e", 3: "n", 4: None, 5: ""}


def test_tickets_do_not_inflate_sums_and_unmatched_lines_get_nulls(spark, tmp_path):
    tables = SINGLE_LINE_TABLES | {
        "subscribers": [
            *SINGLE_LINE_TABLES["subscribers"],
            {"msisdn": 2, "voice_traffic": 7.0},
        ],
        "complaints": [
            *SINGLE_LINE_TABLES["complaints"] * 3,
            {"msisdn": 2, "sr_classification": "Billing"},
        ],
    }
    mart_df = build_kpi_rollup(read_sources(spark, write_tables(tmp_path, **tables)))
    columns = (
        "sr_classification",
        "total_technical_complaints",
        "total_voice_traffic",
        "total_data_gb",
    )
    assert set(mart_df.select(*columns).collect()) == {
        ("Technical", 1, 5.0, 1.0),
        (None, 0, 7.0, None),
    }


def test_duplicates_in_every_source_are_weighted_without_join_explosion(
    spark, tmp_path
):
    copies = 10_000
    tables = {name: rows * copies for name, rows in SINGLE_LINE_TABLES.items()}
    (row,) = build_kpi_rollup(
        read_sources(spark, write_tables(tmp_path, **tables))
    ).collect()
    assert (row.total_subs, row.total_churned_users) == (1, 1)
    assert (row.avg_arpu, row.total_voice_traffic) == pytest.approx(
        (10.0, 5.0 * copies**5)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_rollup_matches_sql_when_hot_key_sites_are_split(spark, tmp_path):
    tables = make_dirty_tables(seed=1)
    tables["device_location"] += [{"msisdn": 1000 + i} for i in range(5000)]
    tables["device_location"] += [
        {"msisdn": HOT_KEY, "h09toh16_site": f"S{i}"} for i in range(100)
    ]
    data_dir = write_tables(tmp_path, **tables)
    assert_matches_sql(
        build_kpi_rollup(read_sources(spark, data_dir)),
        load_plain_sql("cx_kpi_rollup"),
        data_dir,
    )


@pytest.mark.parametrize(
    ("copies", "unbalanced"),
    [(1, set()), (2, {"total_voice_traffic", "total_data_gb"})],
)
def test_reconciliation_detects_join_fan_out(spark, tmp_path, copies, unbalanced):
    data_dir = write_tables(
        tmp_path,
        **SINGLE_LINE_TABLES
        | {"churn_label": SINGLE_LINE_TABLES["churn_label"] * copies},
    )
    assert {
        row.measure
        for row in mart_reconciliation(spark, data_dir).collect()
        if not row.balanced
    } == unbalanced


@pytest.mark.usefixtures("as_on_a_cluster")
def test_ticket_merge_matches_full_rebuild_and_retry_is_noop(
    spark, awkward_dir, warehouse
):
    sources = read_sources(spark, awkward_dir)
    merger = TicketMerger(warehouse, sources)
    merger.apply(sources["complaints"].where("dt < '2025-06-10'"))
    merger.apply(sources["complaints"])
    files = set(merger.mart.read().inputFiles())
    merger.apply(sources["complaints"])
    assert set(merger.mart.read().inputFiles()) == files
    assert_matches_sql(merger.mart.read(), load_plain_sql("cx_kpi_rollup"), awkward_dir)


def test_merge_report_ignores_previous_run_in_same_warehouse(
    spark, awkward_dir, tmp_path
):
    mart_incremental_complaints(
        spark,
        write_tables(tmp_path / "other", **SINGLE_LINE_TABLES),
        str(tmp_path / "warehouse"),
    )
    changes_df = mart_incremental_complaints(
        spark, awkward_dir, str(tmp_path / "warehouse")
    )
    assert_matches_sql(
        changes_df, load_plain_sql("mart_incremental_complaints"), awkward_dir
    )


def test_backfill_rewrites_only_requested_partition(spark, awkward_dir, warehouse):
    views = LineViews(spark, awkward_dir)
    may = date(2025, 5, 31)
    june = date(2025, 6, 30)
    before = backfill(warehouse, views, [june, may, date(1999, 1, 1)]).current
    after = backfill(warehouse, views, [may]).current
    assert sorted(after.folders) == [str(may), str(june)]
    assert after.folders[str(june)] == before.folders[str(june)]
    assert after.folders[str(may)] != before.folders[str(may)]
    assert after.read(spark).count() == before.read(spark).count()


def test_shared_mart_covers_all_subscribers_and_enforces_min_group_size(
    spark, sample_dir
):
    mart_df = mart_for_sharing(spark, sample_dir, min_subs=25)
    total, min_size = mart_df.agg(
        F.sum("subs"), F.min(when(isnotnull("churned_subs"), col("subs")))
    ).first()
    assert total == LineViews(spark, sample_dir).subscribers().count()
    assert min_size >= 25


def test_shared_mart_suppresses_metrics_for_undersized_final_pool(spark, tmp_path):
    (row,) = mart_for_sharing(
        spark, write_tables(tmp_path, **SINGLE_LINE_TABLES)
    ).collect()
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {"pooling_level": 3, "subs": 1}
