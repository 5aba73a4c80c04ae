"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from linepulse.storage.files import Folder, OwnedFolder

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "short_lived", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linepulse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the enclosing `short_lived_scratch` or the application exits."""
    folder = OwnedFolder(spark, shared_folder(spark), label)
    if (created_folders := _scoped_folders.get()) is None:
        folder.remove_at_exit()
    else:
        created_folders.append(folder)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. Required for streaming micro-batches."""
    created_folders: list[OwnedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write `rows` to scratch storage and read them back, so they are computed once and survive executor loss.

    Unlike a plain checkpoint, the copy is columnar and has a known size, so later steps can prune columns
    and Spark broadcasts it only if it really is small. Pass `session` to read it back in another session.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    rows.write.parquet(path)
    return (session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def split_by_partition(rows: DataFrame, part: str) -> dict[str, DataFrame]:
    """Split `rows` by the SQL expression `part` in a single pass instead of one scan per partition.

    `part` must evaluate to a date or a plain name. Results are keyed by that value as a string, in ascending order.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'parts')}/rows"
    rows.selectExpr("*", f"{part} AS part").write.partitionBy("part").parquet(path)
    reader = spark.read.schema(rows.schema)
    return {
        name.removeprefix("part="): reader.parquet(f"{path}/{name}")
        for name in Folder(spark, path).names()
    }
