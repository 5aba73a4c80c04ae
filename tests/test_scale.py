"""Query plan properties that tests on small data can't reveal but that determine whether a job scales."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from linepulse.jobs import JOBS
from linepulse.operators.joins import is_broadcastable, union_all
from linepulse.operators.keys import latest_per_key, one_row_per_key
from linepulse.plans.history.upserts import upsert_subscribers
from linepulse.plans.ingest.load import read_all_deliveries, write_draft_raw_tables
from linepulse.plans.lines import LineViews
from linepulse.plans.mart.drilldown import build_line_profiles
from linepulse.plans.mart.incremental import TicketMerger
from linepulse.plans.mart.rollup import build_kpi_rollup
from linepulse.plans.mart.snapshots import build_as_of_rollups
from linepulse.report_dates import DEFAULT_END_DATE
from linepulse.sources.landing import resolve_file_layouts, route_lines
from linepulse.sources.registry import SCHEMAS
from linepulse.sources.tables import read_sources, read_table, create_small_df
from linepulse.streaming.care import PoorVoiceAlerts
from tests.datasets import make_delivery_lines, make_valid_files, write_tables
from tests.measuring import rows_moved

# The JVM does not JIT-compile methods above this bytecode size, so they always run interpreted.
MAX_JIT_METHOD_BYTES = 8000
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "SinglePartition",
)


@pytest.fixture
def plan_of(as_on_a_cluster, settings, capsys):
    """Return a function that captures a DataFrame's physical plan as text."""
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_mart_scans_each_source_once_without_expand(spark, sample_dir, plan_of):
    plan = plan_of(build_kpi_rollup(read_sources(spark, sample_dir)))
    assert plan.count("FileScan") == 6 and "Expand" not in plan
    assert "EqualTo(sr_classification,Technical)" in plan and "line_type" not in plan


def test_per_line_tables_join_without_extra_shuffle(spark, sample_dir, plan_of):
    assert (
        plan_of(build_line_profiles(LineViews(spark, sample_dir))).count("Exchange")
        == 6
    )
    assert (
        plan_of(
            build_kpi_rollup(read_sources(spark, sample_dir), unique_keys=True)
        ).count("Exchange")
        == 7
    )


def test_duplicate_keys_add_one_shuffle_each_for_subscribers_and_locations(
    spark, large_dir, plan_of
):
    assert (
        plan_of(build_kpi_rollup(read_sources(spark, large_dir))).count("Exchange") == 9
    )


def test_per_line_table_prunes_unused_columns_and_avoids_sort(
    spark, sample_dir, plan_of
):
    plan = plan_of(LineViews(spark, sample_dir).subscribers().select("arpu"))
    assert "Sort" not in plan and "any_value(screen_type" not in plan


def test_multi_date_backfill_adds_no_scans_or_shuffles(spark, sample_dir, plan_of):
    end_dates = [DEFAULT_END_DATE - timedelta(days=days) for days in range(8)]
    plan = plan_of(build_as_of_rollups(LineViews(spark, sample_dir), end_dates))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("In(dt, ")) == (
        6,
        7,
        4,
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_csv_parser_codegen_stays_under_jit_limit(
    spark, sample_dir, settings, plan_of, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    lines_df = read_table(spark, sample_dir, "landing_lines")
    parsed_df = route_lines(lines_df, resolve_file_layouts(lines_df))
    for df in (parsed_df, parsed_df.where("reason IS NOT NULL")):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    "name",
    [
        "complaint_episodes",
        "complaints_by_segment_at_time",
        "cx_kpi_subtotals",
        "network_anomaly_detection",
        "rolling_complainants_by_site",
        "site_commute_flows",
        "site_throughput_percentiles",
        "subscriber_base_movement",
        "subscriber_experience_index",
        "throughput_around_complaint",
        "voice_quality_at_complaint",
        "worst_sites_per_segment",
    ],
)
def test_report_plan_has_no_unscalable_nodes(spark, awkward_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, awkward_dir))
    assert [node for node in UNSCALABLE_PLAN_NODES if node in plan] == []


@pytest.mark.parametrize(
    "reduce",
    [
        lambda df: one_row_per_key(df, "key"),
        lambda df: latest_per_key(df, ["key"], ["id"]),
    ],
    ids=["one_row_per_key", "latest_per_key"],
)
def test_hot_key_is_partially_aggregated_before_shuffle(spark, plan_of, reduce):
    plan = plan_of(
        reduce(spark.range(9).selectExpr("id % 2 AS key", "id", "string(id) AS text"))
    )
    assert plan.count("Exchange") == 1 and "partial_" in plan.partition("Exchange")[2]


def test_is_broadcastable_requires_known_size_within_threshold(spark):
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("id long")
    assert (
        is_broadcastable(spark.range(9))
        and not is_broadcastable(spark.range(10**12))
        and not is_broadcastable(unknown_size_df)
    )


def generate_rows(
    spark, table_name: str, num_rows: int, *column_exprs: str
) -> DataFrame:
    """Generate `num_rows` rows of a table, one per MSISDN, from SQL expressions over `id`; other columns are null."""
    return union_all(
        [
            create_small_df(spark, [], SCHEMAS[table_name]),
            spark.range(num_rows).selectExpr("id AS msisdn", *column_exprs),
        ]
    )


def test_small_upsert_does_not_scan_or_rewrite_large_table(spark, warehouse, tmp_path):
    def upsert_batch(num_rows: int, day: int) -> None:
        record_exprs = "id AS record_id", f"DATE '2025-06-0{day}' AS dt"
        upsert_subscribers(
            warehouse,
            generate_rows(spark, "subscriber_history", num_rows, *record_exprs),
        )
        voice_df = generate_rows(
            spark,
            "network_voice_history",
            num_rows,
            *record_exprs,
            "0.5D AS call_drop_ratio_2g",
        )
        alerts.store(alerts.transform(voice_df), day)

    alerts = PoorVoiceAlerts(warehouse)
    upsert_batch(50_000, 1)
    upsert_batch(50_000, 3)
    with rows_moved(spark, tmp_path / "log") as row_counts:
        upsert_batch(10, 2)
    assert row_counts["read"] <= 40 and row_counts["written"] == 20
    assert spark.table("marts.subscriber_current").count() == 50_000
    assert spark.table("marts.poor_voice_alerts").count() == 10


def test_small_ticket_merge_reads_and_writes_fraction_of_large_mart(
    spark, warehouse, empty_dir, tmp_path
):
    num_lines = 300_000
    sources = read_sources(spark, empty_dir) | {
        "subscribers": generate_rows(spark, "subscribers", num_lines),
        "device_location": generate_rows(
            spark, "device_location", num_lines, "string(id % 60000) AS h09toh16_site"
        ),
    }
    merger = TicketMerger(warehouse, sources)
    merger.apply(sources["complaints"])
    with rows_moved(spark, tmp_path / "log") as row_counts:
        merger.apply(
            generate_rows(spark, "complaints", 10, "'Technical' AS sr_classification")
        )
    assert row_counts["read"] < num_lines / 10 and row_counts["written"] < 100
    totals_df = merger.mart.read().selectExpr(
        "count(*)", "sum(total_subs)", "sum(total_technical_complaints)"
    )
    assert totals_df.first() == (60_010, num_lines, 10)


@pytest.mark.parametrize(("broadcast_limit", "passes"), [("10m", 3), ("-1", 4)])
def test_load_scan_count_is_independent_of_delivery_and_source_count(
    spark, settings, warehouse, tmp_path, broadcast_limit, passes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    files = {
        name: [header, *body * 100]
        for name, (header, *body) in make_valid_files().items()
    }
    lines = [
        line
        for days in range(4)
        for line in make_delivery_lines(DEFAULT_END_DATE + timedelta(days=days), files)
    ]
    data_dir = write_tables(tmp_path, landing_lines=lines)
    with rows_moved(spark, tmp_path / "log") as row_counts:
        for delivery in read_all_deliveries(spark, data_dir).values():
            write_draft_raw_tables(warehouse, delivery)
    assert round(row_counts["read"] / len(lines)) == passes
