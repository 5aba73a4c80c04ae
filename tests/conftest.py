"""Shared fixtures: one Spark session, a fresh warehouse per test, and the input directories."""

from __future__ import annotations

import os

import pytest

from linepulse.session import build_session
from linepulse.storage.warehouse import Warehouse
from tests.datasets import make_dirty_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")

# The suite runs thousands of tiny jobs that are too short to benefit from the JVM's optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def free_catalog_names(request):
    """Drop all catalog tables after a test that uses `spark` and `tmp_path`, so later tests can reuse the names."""
    spark = (
        request.getfixturevalue("spark")
        if {"spark", "tmp_path"} <= set(request.fixturenames)
        else None
    )
    yield
    if spark:
        catalog = spark._jsparkSession.sharedState().externalCatalog()
        for namespace in catalog.listDatabases().mkString(" ").split():
            for table in catalog.listTables(namespace).mkString(" ").split():
                catalog.dropTable(namespace, table, True, False)
        spark._jsparkSession.sessionState().catalog().invalidateAllCachedTables()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_dirty_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    """Parametrize a test over the synthetic dirty tables and the sample tables."""
    return request.getfixturevalue(request.param)
