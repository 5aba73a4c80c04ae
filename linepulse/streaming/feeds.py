"""Shared utilities for streaming jobs: reading feeds, checkpointing and replay.

Feeds contain corrections and records that arrive weeks late, and none may be dropped, so there is no watermark.
State therefore never expires and is kept in stored tables: a batch rewrites only the affected date partitions,
and only appends to tables keyed by line. After a failure Spark retries the last batch, so every job either
merges idempotently or commits the batch ID atomically with its data.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, to_date, unix_date
from pyspark.sql.streaming import StreamingQuery

from linepulse.session import run_concurrently
from linepulse.sources.registry import SCHEMAS
from linepulse.sources.tables import read_table, create_small_df
from linepulse.storage.files import Folder
from linepulse.storage.scratch import short_lived_scratch
from linepulse.storage.table import StoredTable
from linepulse.storage.warehouse import MARTS, STATE, Warehouse

# Maximum input size per micro-batch, which limits reprocessing after a failure.
MAX_BATCH_BYTES = 512 * 1024**3


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Stream Parquet files from `folder` and its subfolders, using the feed's declared schema."""
    Folder(spark, folder).create()
    reader = spark.readStream.schema(SCHEMAS[feed])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    ).parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume from `checkpoint_dir`, with trigger interval `every` or, if unset, an `availableNow` trigger."""

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            write_batch(batch_df, batch_id)

    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch_with_cleanup)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


class StreamJob(ABC):
    """Base class for a streaming job that maintains the stored table `marts.<name>`.

    Jobs that set `reads_tables` also read static tables and take their directory as an argument after `warehouse`.
    """

    name: ClassVar[str]
    feeds: ClassVar[tuple[str, ...]]
    reads_tables: ClassVar[bool] = False
    output_mode: ClassVar[str] = "append"

    def __init__(self, warehouse: Warehouse, partition: str | None = None):
        self.warehouse = warehouse
        self.table = warehouse.table(MARTS, self.name, partition)

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from one input stream per entry in `feeds`."""
        return streams[0]

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the query's output to the stored tables. Must be idempotent."""

    def state_table(self, suffix: str, partition: str | None = None) -> StoredTable:
        return self.warehouse.table(STATE, f"{self.name}_{suffix}", partition)

    def static_table(self, suffix: str, df: DataFrame) -> DataFrame:
        """Return a snapshot of `df` taken on the job's first start, so all batches and restarts see the same data."""
        table = self.state_table(suffix)
        if table.current is None:
            table.overwrite(df)
        return table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on streams from any source, one per entry in `feeds`; see `start_foreach_batch`."""
        checkpoint_dir = self.warehouse.path("checkpoints", self.name)
        return start_foreach_batch(
            self.transform(*streams),
            self.store,
            checkpoint_dir,
            every,
            self.output_mode,
        )

    def follow(self, inbox_dir: str, every: str | None = None) -> StreamingQuery:
        """Start the query on files arriving in `inbox_dir/<feed>`."""
        streams = (
            read_feed(self.warehouse.spark, f"{inbox_dir}/{feed}", feed)
            for feed in self.feeds
        )
        return self.start(*streams, every=every)


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch made the table's latest commit. Spark only ever retries the last batch."""
    last_batch_id = table.note.get("batch_id", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.root} holds batch {last_batch_id}, but the stream is at {batch_id}: its checkpoint was lost"
        )
    return last_batch_id == batch_id


class ArchiveChanged(Exception):
    """Raised when ingested files were deleted or modified, so a job's tables no longer match the archive."""


def replay(job: StreamJob, data_dir: str, num_chunks: int = 2) -> DataFrame:
    """Backfill a job from the archived feeds in `data_dir` and return its table.

    Records from new archive files are copied unchanged to the job's inbox, in chunks ordered by arrival time.
    The job stops after each chunk and resumes from its checkpoint, and can then stream live from the same inbox.
    Each replay first records its files in a manifest, so an interrupted replay is completed on the next call.
    """
    spark = job.warehouse.spark
    manifest_folder = Folder(spark, job.warehouse.path("shipments", job.name))
    manifests = [
        json.loads(manifest_folder.read_text(name)) for name in manifest_folder.names()
    ]
    new_files = {}
    for feed in job.feeds:
        files = map(unquote, read_table(spark, data_dir, feed).inputFiles())
        archived = {file: Folder(spark, file).stamp() for file in files}
        ingested = {
            file: fingerprint
            for manifest in manifests
            for file, fingerprint in manifest[feed].items()
        }
        if changed := [
            file
            for file, fingerprint in ingested.items()
            if archived.get(file) != fingerprint
        ]:
            raise ArchiveChanged(
                f"{job.name} has taken in {changed[0]}, which {data_dir} no longer holds as it was"
            )
        new_files[feed] = {
            file: fingerprint
            for file, fingerprint in archived.items()
            if file not in ingested
        }
    if manifests:
        _replay_file_batches(
            job, len(manifests) - 1, manifests[-1], manifests[-1]["instalments"]
        )
    if any(new_files.values()) or not manifests:
        manifest_folder.add_text(
            f"{len(manifests):06d}.json",
            json.dumps(new_files | {"instalments": num_chunks}),
        )
        _replay_file_batches(job, len(manifests), new_files, num_chunks)
    return job.table.read()


def _replay_file_batches(
    job: StreamJob,
    manifest_id: int,
    files: Mapping[str, Collection[str]],
    num_chunks: int,
) -> None:
    """Write a manifest's data to the inbox in chunks, skipping existing ones, and run the job after each chunk."""
    spark = job.warehouse.spark
    inbox_dir = job.warehouse.path("inbox", job.name)

    def split_feed(feed: str) -> list[DataFrame]:
        schema = SCHEMAS[feed]
        archive_df = (
            spark.read.schema(schema).parquet(*files[feed])
            if files[feed]
            else create_small_df(spark, [], schema)
        )
        return _split_by_arrival_day(archive_df, num_chunks)

    def write_chunk(chunk: tuple[str, str, DataFrame]) -> None:
        feed, name, chunk_df = chunk
        feed_folder = Folder(spark, f"{inbox_dir}/{feed}")
        if not feed_folder.has(name):
            feed_folder.add(name, chunk_df.write.parquet)

    for chunk_index, chunk_dfs in enumerate(
        zip(*run_concurrently(spark, split_feed, job.feeds))
    ):
        name = f"replay-{manifest_id}-{chunk_index}"
        run_concurrently(
            spark,
            write_chunk,
            [(feed, name, chunk_df) for feed, chunk_df in zip(job.feeds, chunk_dfs)],
        )
        job.follow(inbox_dir).awaitTermination()


def _split_by_arrival_day(archive_df: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split an archive into equal ranges of arrival date. Tickets fall back to `dt`, which may be null."""
    arrival_day = unix_date(
        to_date("loaded_at" if "loaded_at" in archive_df.columns else "dt")
    )
    min_day, max_day = (
        archive_df.agg(F.min(arrival_day), F.max(arrival_day)).fillna(0).first()
    )
    chunk_index = coalesce(
        floor((arrival_day - min_day) * num_chunks / (max_day - min_day + 1)), lit(0)
    )
    return [archive_df.where(chunk_index == index) for index in range(num_chunks)]
