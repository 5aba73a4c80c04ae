"""Shared Spark helpers for corpus operators: code distribution, checkpointing, deduplication and bucketing."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64

from linepulse.storage.files import OwnedFolder
from linepulse.storage.scratch import (
    create_scratch_folder,
    shared_folder,
    short_lived_scratch,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = OwnedFolder(spark, shared_folder(spark), "code")
    zip_name = f"{package_dir.name}-{uuid4().hex}.zip"
    folder.remove_at_exit()
    folder.add_bytes(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Checkpoint `rows` as Parquet in shared storage, clean up upstream shuffle files and return the stored copy."""
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'step')}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn` and delete its intermediate checkpoints."""
    folder = create_scratch_folder(spark, "result")
    with short_lived_scratch():
        return store(build_fn(), folder)


def deduplicate_by_id(
    rows: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing one with the greatest `order_col`.

    Uniqueness is checked first on the id column alone, so full rows are only shuffled if there are duplicates.
    """
    rows = rows.where(col(id_col).isNotNull())
    if rows.groupBy(id_col).count().where("count > 1").isEmpty():
        return rows
    return (
        rows.groupBy(id_col)
        .agg(max_by(struct("*"), struct(order_col)).alias("row"))
        .select("row.*")
    )


def lottery(*columns: str) -> Column:
    """Hash `columns` to a uniform value in [0, 1), so that sampling is deterministic across retries."""
    return pmod(xxhash64(*columns, lit("lottery")), lit(1 << 52)) / float(1 << 52)


def hash_bucket(key: str | Column, groups: int | Column) -> Column:
    """Hash `key` to a deterministic bucket id in [0, `groups`)."""
    return pmod(xxhash64(key), lit(groups)).cast("int")


def one_task_each(rows: DataFrame, number: str, groups: int) -> GroupedData:
    """Group by the `number` column, which holds ids in [0, `groups`), with one partition per group.

    Hash partitioning these ids would cause skew, giving some tasks several groups and others none.
    """
    return rows.repartitionById(groups, number).groupBy(number)


def compute_num_buckets(total_size: int | None, bucket_size: int) -> int:
    """Return the number of buckets of `bucket_size` needed to hold `total_size`, with a minimum of one."""
    return max(-(-(total_size or 0) // bucket_size), 1)
