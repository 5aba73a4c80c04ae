"""Bounded-size side tables that every task reads in full, such as model weights."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit
from urllib.request import url2pathname

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor

_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class SideTable:
    """Parquet data on a shared filesystem (`paths`) or in `broadcasts`, read in batches of `piece_rows` rows."""

    paths: list[str]
    broadcasts: list[Broadcast]
    piece_rows: int

    @classmethod
    def of(cls, stored_df: DataFrame, number: Column, rows_per_chunk: int) -> SideTable:
        """Create a side table from a DataFrame returned by `store`. `number` must be a unique row index.

        If the shared directory is mounted, tasks read the files directly and no rows pass through the driver.
        Other storage may be accessible only to Spark, so its rows are collected and broadcast one chunk at a time.
        """
        uris = [urlsplit(uri) for uri in stored_df.inputFiles()]
        if all(uri.scheme == "file" for uri in uris):
            return cls([url2pathname(uri.path) for uri in uris], [], rows_per_chunk)
        chunk_id = floor(number / rows_per_chunk)
        chunk_ids = stored_df.select(chunk_id).distinct().collect()
        return cls(
            [],
            [_broadcast(stored_df.where(chunk_id == value)) for (value,) in chunk_ids],
            rows_per_chunk,
        )

    def read(self, *columns: str) -> Iterator[pa.RecordBatch]:
        """Yield the given columns of all rows as record batches, in no particular order."""
        for source in (
            *self.paths,
            *(pa.BufferReader(broadcast.value) for broadcast in self.broadcasts),
        ):
            with pq.ParquetFile(
                source, buffer_size=_BUFFER_BYTES, pre_buffer=False
            ) as reader:
                yield from reader.iter_batches(
                    self.piece_rows, columns=columns, use_threads=False
                )

    def release(self) -> None:
        """Destroy the broadcast variables. Call only when no task will read the table again."""
        for broadcast in self.broadcasts:
            broadcast.destroy()


def _broadcast(df: DataFrame) -> Broadcast:
    sink = pa.BufferOutputStream()
    pq.write_table(df.toArrow(), sink, compression="zstd")
    return df.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())
