"""Tests that compare each job with its reference SQL on edge-case, sample and empty tables."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Lock

import pytest

from linepulse.jobs import JOBS
from linepulse.plain_sql import has_plain_sql, load_plain_sql
from linepulse.session import bind_to_session
from tests.comparison import assert_matches_sql

DATA_DIR_FIXTURES = ("awkward_dir", "sample_dir", "empty_dir")

# These jobs publish under the same catalog names, so they must run serially.
SAME_NAMES = {
    "csv_to_mart_run",
    "cx_kpi_rollup",
    "cx_kpi_rollup_validated",
    "daily_run_restart",
    "declared_data_checks",
    "former_subscriber_erasure",
    "gated_mart_publish",
    "mart_preview",
    "model_key_tests",
    "raw_load_full_refresh",
    "raw_load_inferred",
    "snapshot_aligned_rollup",
    "source_row_quarantine",
    "staging_layer_build",
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently as one job on small tables underuses the cores."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_locks = defaultdict(Lock)

    def run_comparison(name: str, data_dir: str, lock: Lock) -> None:
        with lock:
            result_df = JOBS[name](spark, data_dir)
            if has_plain_sql(name):
                assert_matches_sql(result_df, load_plain_sql(name), data_dir)
            else:
                result_df.collect()

    serial_pool = ThreadPoolExecutor(1)
    parallel_pool = ThreadPoolExecutor(4)
    futures: dict[tuple[str, str], Future] = {}
    for case in cases:
        name, fixture_name = case["name"], case.get("folder", "empty_dir")
        pool = serial_pool if name in SAME_NAMES else parallel_pool
        args = name, request.getfixturevalue(fixture_name), job_locks[name]
        futures[name, fixture_name] = pool.submit(
            bind_to_session(spark, run_comparison), *args
        )
    yield futures
    for pool in (serial_pool, parallel_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if not has_plain_sql(name)])
def test_job_without_sql_handles_empty_tables(comparisons, name):
    comparisons[name, "empty_dir"].result()
