"""Stored tables commit atomically, rewrite only affected data, and never delete files they didn't write."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from linepulse.storage import merged
from linepulse.storage import table as stored
from linepulse.storage.scratch import (
    materialize,
    create_scratch_folder,
    shared_folder,
    short_lived_scratch,
)
from linepulse.storage.table import StoredTable
from linepulse.storage.warehouse import MARTS, RAW, STAGING, Warehouse


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_draft_is_not_visible_until_published(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.overwrite(spark.range(2))
    draft = table.draft(spark.range(5, 7))
    assert ids(StoredTable(spark, str(tmp_path)).read()) == [0, 1]
    table.publish(draft, run="second")
    reopened = StoredTable(spark, str(tmp_path))
    assert (ids(reopened.read()), reopened.note) == ([5, 6], {"run": "second"})


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(MARTS, "survivor", spark.range(2))
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(
            MARTS,
            "survivor",
            spark.range(9).where("id < 8 OR isnull(raise_error('lost'))"),
        )
    assert ids(spark.table("marts.survivor")) == [0, 1]


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    first_writer.overwrite(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.overwrite(spark.range(9))
    assert ids(StoredTable(spark, str(tmp_path)).read()) == [0]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    StoredTable(spark, str(tmp_path), "id % 3").overwrite(spark.range(6))
    table = StoredTable(spark, str(tmp_path))
    folders_before = table.current.folders
    assert table.upsert(spark.range(4, 8, 3), lambda df: df.distinct()) == ["1"]
    assert ids(table.read()) == [0, 1, 2, 3, 4, 5, 7]
    assert [
        partition
        for partition, paths in table.current.folders.items()
        if paths != folders_before[partition]
    ] == ["1"]


def test_overwrite_clears_target_partition_with_no_new_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id % 3")
    table.overwrite(spark.range(6))
    table.overwrite(spark.range(9, 10), ["0", "1"])
    assert ids(table.read()) == [2, 5, 9]


def test_many_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_APPENDS", 3)
    table = StoredTable(spark, str(tmp_path))
    for row_id in range(4):
        table.append(spark.range(row_id, row_id + 1))
    assert (ids(table.read()), len(table.current.paths())) == ([0, 1, 2, 3], 2)


def test_retention_deletes_only_superseded_folders_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "RETENTION_SECONDS", 0)
    StoredTable(spark, str(tmp_path)).overwrite(spark.range(1))
    (previous_run_folder,) = tmp_path.glob("data-*")
    table = StoredTable(spark, str(tmp_path))
    for size in (2, 3, 4):
        table.overwrite(spark.range(size))
    assert previous_run_folder.exists() and len(list(tmp_path.glob("data-*"))) == 3


def test_replaced_versions_and_abandoned_drafts_are_listed_as_unused(spark, warehouse):
    section = warehouse.section("trial")
    (abandoned_path,) = section.table(MARTS, "kpis").draft(spark.range(1)).paths()
    warehouse.replace(MARTS, "kpis", spark.range(2))
    (replaced_path,) = warehouse.table(MARTS, "kpis").current.paths()
    warehouse.publish(MARTS, "kpis", section.table(MARTS, "kpis").draft(spark.range(3)))
    assert [f"{folder}/rows" for folder in warehouse.unused_folders()] == [
        replaced_path,
        abandoned_path,
    ]


@pytest.mark.parametrize("size", [0, 5])
def test_partitioned_table_is_registered_in_catalog(spark, warehouse, size):
    warehouse.table(MARTS, "divided", "id % 2").overwrite(spark.range(size))
    assert spark.table("marts.divided").dtypes == [("id", "bigint")]
    assert ids(spark.table("marts.divided")) == list(range(size))


def test_catalog_reflects_upserts_while_earlier_query_keeps_its_snapshot(
    spark, warehouse
):
    table = warehouse.table(MARTS, "followed", "id % 2")
    table.overwrite(spark.range(2))
    snapshot_df = spark.table("marts.followed")
    for size in (3, 4, 5):
        table.upsert(spark.range(size), lambda df: df.distinct())
    assert (ids(spark.table("marts.followed")), ids(snapshot_df)) == (
        [0, 1, 2, 3, 4],
        [0, 1],
    )


def test_small_batches_are_compacted_without_rewriting_a_large_part(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(merged, "MAX_PARTS", 3)
    table = merged.MergeOnReadTable(
        warehouse.table(MARTS, "merged"),
        "SELECT id, max(n) AS n FROM {rows} GROUP BY id",
    )
    table.add(spark.range(9000).withColumn("n", lit(0)))
    (large_part_path,) = table.table.current.paths()
    for n in (2, 3, 1):
        table.add(spark.range(n).withColumn("n", lit(n)))
    assert table.table.current.paths()[:-1] == [large_part_path]
    assert spark.table("marts.merged").selectExpr("count(*)", "sum(n)").first() == (
        9000,
        9,
    )


def test_catalog_entry_owned_by_another_warehouse_or_tool_is_not_overwritten(
    spark, warehouse, tmp_path
):
    warehouse.replace(MARTS, "ours", spark.range(1))
    spark.range(2).write.saveAsTable("marts.theirs", path=str(tmp_path / "theirs"))
    for name, size in (("ours", 1), ("theirs", 2)):
        with pytest.raises(FileExistsError):
            Warehouse(spark, str(tmp_path / "other")).replace(
                MARTS, name, spark.range(9)
            )
        assert Warehouse(spark).replace(MARTS, name, spark.range(9)).count() == 9
        assert spark.table(f"marts.{name}").count() == size


def test_temporary_warehouse_does_not_reserve_catalog_names_even_when_reopened(
    spark, warehouse
):
    Warehouse(spark).reopened().replace(MARTS, "borrowed", spark.range(1))
    warehouse.replace(MARTS, "borrowed", spark.range(2))
    assert spark.table("marts.borrowed").count() == 2


def test_short_lived_scratch_is_deleted_on_context_exit(spark):
    with short_lived_scratch():
        scratch_path = Path(create_scratch_folder(spark, "batch").removeprefix("file:"))
        assert scratch_path.exists()
    assert not scratch_path.exists() and scratch_path.parent.exists()


def test_catalog_reflects_schema_change(spark, warehouse):
    warehouse.replace(MARTS, "widening", spark.range(1))
    warehouse.replace(MARTS, "widening", spark.range(1).withColumn("note", lit("new")))
    assert spark.table("marts.widening").first() == (0, "new")


def test_managed_table_with_same_name_is_not_overwritten(spark, tmp_path):
    spark.range(3).write.saveAsTable("default.someone_elses")
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path), {MARTS: None}).replace(
            MARTS, "someone_elses", spark.range(1)
        )
    assert spark.table("default.someone_elses").count() == 3


def test_namespaces_are_trimmed_and_fall_back_to_current_namespace(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), {STAGING: " prep ", MARTS: None})
    assert [warehouse.name(layer, "t") for layer in (RAW, STAGING, MARTS)] == [
        "raw.t",
        "prep.t",
        "default.t",
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    file_uri, *_ = materialize(spark.range(3)).inputFiles()
    assert file_uri.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
