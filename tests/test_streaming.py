"""Streaming jobs produce the same final tables regardless of arrival order or interruptions."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from linepulse.plans.history.upserts import merge_corrections
from linepulse.plans.lines import valid_records
from linepulse.sources.tables import read_table
from linepulse.storage.warehouse import MARTS, QUALITY, Warehouse
from linepulse.streaming import care, network
from linepulse.streaming.feeds import ArchiveChanged, is_batch_committed
from linepulse.streaming.landing import LandingIngest
from tests.comparison import assert_matches_sql
from tests.datasets import (
    as_history,
    days_before_end,
    make_valid_files,
    write_delivery,
    write_tables,
)

FINAL_TABLES = {
    network.SiteNetworkKpis: "stream_site_network_kpis",
    network.LatestVoiceSnapshot: "stream_latest_network_snapshot",
    network.VoiceDataAlignment: "stream_voice_data_alignment",
    network.FeedChecks: "stream_feed_checks",
    network.MartRefresh: "stream_mart_refresh",
    care.RollingComplaints: "stream_rolling_complaints",
    care.TechnicalComplainants: "stream_technical_complainants",
    care.ComplaintsAfterDrops: "stream_complaints_after_drops",
    care.PoorVoiceAlerts: "stream_poor_voice_alerts",
}


def crash_before_checkpoint_commit(job, source_dir: str) -> None:
    """Run the job and fail it after it writes its next batch, before Spark commits that batch to the checkpoint."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.follow(source_dir).awaitTermination()


def test_replay_rejects_changed_archive(spark, awkward_dir, empty_dir, tmp_path):
    care.stream_technical_complainants(spark, empty_dir, str(tmp_path))
    with pytest.raises(ArchiveChanged):
        care.stream_technical_complainants(spark, awkward_dir, str(tmp_path))


def test_replay_is_idempotent_and_quarantines_null_key_records(
    spark, awkward_dir, tmp_path
):
    initial_df = network.stream_latest_network_snapshot(
        spark, awkward_dir, str(tmp_path)
    )
    replayed_df = network.stream_latest_network_snapshot(
        spark, awkward_dir, str(tmp_path)
    )
    assert set(replayed_df.inputFiles()) == set(initial_df.inputFiles())
    quarantined_df = (
        Warehouse(spark, str(tmp_path))
        .table(QUALITY, "latest_voice_snapshot_set_aside")
        .read()
    )
    null_key_sql = "SELECT DISTINCT record_id FROM network_voice_history WHERE msisdn IS NULL OR dt IS NULL"
    assert_matches_sql(quarantined_df.select("record_id"), null_key_sql, awkward_dir)


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, warehouse):
    table = warehouse.table(MARTS, "tallies")
    table.append(spark.range(1), batch_id=5)
    assert is_batch_committed(table, 5) and not is_batch_committed(table, 6)
    with pytest.raises(RuntimeError, match="checkpoint"):
        is_batch_committed(table, 0)


def test_landing_lines_are_ingested_exactly_once_after_crash(spark, tmp_path):
    def create_ingest_job() -> LandingIngest:
        return LandingIngest(Warehouse(spark, str(tmp_path / "warehouse")))

    landing_dir = tmp_path / "landing"
    # The last line is intentionally malformed.
    churn_lines = ["dt,msisdn", "2025-05-31,1", "2025-05-31,1", "", "2025-05-31,one"]
    ticket_lines = [
        "msisdn,dt,sr_classification",
        '9,2025-06-01,"pasted:\n8,2025-06-02,Technical\nend"',
    ]
    write_delivery(
        landing_dir / "2025-07-01", make_valid_files() | {"churn_label": churn_lines}
    )
    crash_before_checkpoint_commit(create_ingest_job(), str(landing_dir))
    write_delivery(
        landing_dir / "2025-07-02", make_valid_files(1) | {"complaints": ticket_lines}
    )
    create_ingest_job().follow(str(landing_dir)).awaitTermination()

    first_date = date(2025, 7, 1)
    second_date = date(2025, 7, 2)
    assert sorted(create_ingest_job().read("churn_label").drop("dt").collect()) == [
        (first_date, 1),
        (first_date, 1),
        (second_date, 1),
    ]
    assert create_ingest_job().read("subscribers").count() == 4
    (multiline_row,) = (
        spark.table("raw.complaints_deliveries").where("msisdn > 3").collect()
    )
    assert multiline_row.sr_classification == "pasted:\n8,2025-06-02,Technical\nend"
    rejected_df = (
        create_ingest_job()
        .rejected_lines()
        .select("run_date", "line_no", "bad_column", "line_text")
    )
    assert rejected_df.collect() == [(first_date, 5, "msisdn", churn_lines[-1])]


def test_merge_corrections_rewrites_only_partitions_with_newer_records(
    spark, warehouse, tmp_path
):
    unchanged_day = days_before_end(2)
    corrected_day = days_before_end(1)
    history = as_history(
        [
            {"msisdn": 1, "dt": day}
            for day in (unchanged_day, unchanged_day, corrected_day, corrected_day)
        ]
    )
    history_df = read_table(
        spark,
        write_tables(tmp_path, network_data_history=history),
        "network_data_history",
    )
    daily_table = warehouse.table(MARTS, "daily", "dt")
    daily_table.overwrite(valid_records(history_df.where("record_id IN (1, 2)")))
    initial_version = daily_table.current

    merge_corrections(daily_table, history_df.where("record_id IN (0, 3)"))
    merged_version = daily_table.current
    assert (
        merged_version.folders[str(unchanged_day)]
        == initial_version.folders[str(unchanged_day)]
    )
    assert sorted(row.record_id for row in daily_table.read().collect()) == [1, 3]
    merge_corrections(daily_table, history_df)
    assert daily_table.current == merged_version
