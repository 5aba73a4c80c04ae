"""Detect and remove documents that contain an exact or near-duplicate copy of a benchmark item.

Items are indexed by `cgk.CgkIndex` and broadcast in blocks of bounded size. The corpus is scanned once per block, with
no shuffle, and every candidate is verified by its exact edit distance, so there are no false positives.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct, xxhash64

from linepulse.llm.arrays import TextBuffer, iter_text_slices
from linepulse.llm.cgk import (
    MIN_ITEM_BYTES,
    CgkIndex,
    count_seeds,
    substring_edit_distance,
)
from linepulse.llm.frames import ship_library, store
from linepulse.operators.joins import union_all
from linepulse.sources.tables import create_small_df

LEAK_SCHEMA = "doc_id long, item_id long, edit_distance long, item_bytes long"
MAX_WALKS = 64
# Each window uses 96 bytes of index per walk, so this limits a block's index to about 50 MB.
WINDOW_WALKS_PER_BLOCK = 1 << 19
BLOCK_BYTES = 8 << 20
RECALL_TRIALS = 400
_SCAN_BYTES = 2 << 20
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def normalize(text: bytes) -> bytes:
    """Case-fold `text` and collapse each run of non-alphanumeric ASCII characters into a single space."""
    return b" ".join(
        text.decode(errors="replace")
        .casefold()
        .encode()
        .translate(_NORMALIZATION_TABLE)
        .split()
    )


def randomly_edited(item: bytes, edits: int, random: np.random.Generator) -> bytes:
    """Return `item` with `edits` insertions, deletions or substitutions applied at random positions."""
    edited = bytearray(item)
    for pos, op, source_pos in zip(
        *random.integers(0, [[len(item)], [3], [len(item)]], (3, edits)), strict=True
    ):
        edited[pos : pos + (op != 0)] = item[source_pos : source_pos + (op != 1)]
    return bytes(edited)


def evenly_edited(item: bytes, edits: int, random: np.random.Generator) -> bytes:
    """Return `item` with `edits` evenly spaced edits, which minimizes the longest unedited substring."""
    edited = bytearray(item)
    positions = np.int64(
        (np.arange(edits)[::-1] + random.random()) * len(item) / max(edits, 1)
    )
    for pos, op, source_pos in zip(
        positions, *random.integers(0, [[3], [len(item)]], (2, edits)), strict=True
    ):
        edited[pos : pos + (op != 0)] = item[source_pos : source_pos + (op != 1)]
    return bytes(edited)


def walks_for_recall(
    items: Sequence[bytes], max_edit_rate: float, recall: float
) -> int:
    """Double the number of CGK walks until the index reaches `recall` on copies edited at `max_edit_rate`.

    The target must be met for both random and evenly spaced edits. Warns and returns `MAX_WALKS` if it is not reached.
    """
    random = np.random.default_rng(0)
    expected = np.arange(RECALL_TRIALS) % len(items)
    trials = [
        TextBuffer.of(
            [
                edit_fn(items[i], int(max_edit_rate * len(items[i])), random)
                for i in expected
            ]
        )
        for edit_fn in (randomly_edited, evenly_edited)
    ]
    num_walks = 1
    while True:
        index = CgkIndex(items, num_walks, max_edit_rate)
        matches = (index.candidates(copies).T for copies in trials)
        measured = (
            min(
                len(np.unique(trial[item == expected[trial]]))
                for trial, item, _ in matches
            )
            / RECALL_TRIALS
        )
        if measured >= recall:
            return num_walks
        if num_walks >= MAX_WALKS:
            warnings.warn(
                f"only {measured:.0%} of copies with an edit rate of {max_edit_rate} are found",
                stacklevel=2,
            )
            return num_walks
        num_walks *= 2


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of normalized benchmark items and their search index."""

    item_ids: list[int | None]
    items: list[bytes]
    index: CgkIndex
    max_edit_rate: float

    def leaks(self, texts: Sequence[bytes]) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance of each verified match, keyed by (text index, item index)."""
        min_distances: dict[tuple[int, int], int] = {}
        for text_idx, item_idx, start in self.index.candidates(
            TextBuffer.of(texts)
        ).tolist():
            item = self.items[item_idx]
            max_edits = int(self.max_edit_rate * len(item))
            if best_distance := min_distances.get((text_idx, item_idx), max_edits + 1):
                passage = texts[text_idx][
                    max(start - max_edits, 0) : start + len(item) + max_edits
                ]
                if (distance := substring_edit_distance(item, passage)) < best_distance:
                    min_distances[text_idx, item_idx] = distance
        return min_distances


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.1,
    recall: float = 0.95,
) -> DataFrame:
    """Find the items of `benchmark` (item_id, text) that occur in `docs`.

    Returns one row per matching document and item: doc_id, item_id, edit_distance, item_bytes.

    Full texts are compared as UTF-8 after `normalize`. A document matches if it has a substring whose edit distance
    from the item is at most `max_edit_rate` times the item's length. Exact copies are always found. The number of walks
    is calibrated on edited items to reach `recall` at the maximum edit rate; recall is higher for closer copies.

    Null and empty documents never match. Items that are null or shorter than 16 bytes are skipped, as short items could
    match by chance. Null ids are reported as null, duplicate rows are reported once, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    leak_dfs = [
        _scan_for_leaks(docs, block)
        for block in _iter_benchmark_blocks(benchmark, max_edit_rate, recall)
    ]
    leaks = union_all(leak_dfs) if leak_dfs else create_small_df(spark, [], LEAK_SCHEMA)
    closest_match = F.min(struct("edit_distance", "item_bytes")).alias("closest")
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(closest_match)
        .select("doc_id", "item_id", "closest.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop rows whose `doc_id` is reported by `find_leaks`, keeping all columns. The anti join is null-safe."""
    contaminated_ids = store(
        find_leaks(docs, benchmark, **settings).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, max_edit_rate: float, recall: float
) -> Iterator[_BenchmarkBlock]:
    """Collect and index the benchmark on the driver, yielding one block of bounded size at a time."""
    items_df = benchmark.select("item_id", col("text").cast("binary")).where(
        length("text") >= MIN_ITEM_BYTES
    )
    sample = (
        normalize(row.text)
        for row in items_df.orderBy(xxhash64("text")).limit(RECALL_TRIALS).collect()
    )
    sample = [item for item in sample if len(item) >= MIN_ITEM_BYTES]
    num_walks = walks_for_recall(sample, max_edit_rate, recall) if sample else MAX_WALKS
    item_ids = []
    items = []
    num_bytes = 0
    num_windows = 0
    for row in items_df.toLocalIterator():
        if len(item := normalize(row.text)) >= MIN_ITEM_BYTES:
            item_ids.append(row.item_id)
            items.append(item)
            num_bytes += len(item)
            num_windows += count_seeds(len(item), max_edit_rate)
        if (
            num_windows * num_walks >= WINDOW_WALKS_PER_BLOCK
            or num_bytes >= BLOCK_BYTES
        ):
            yield _BenchmarkBlock(
                item_ids,
                items,
                CgkIndex(items, num_walks, max_edit_rate),
                max_edit_rate,
            )
            item_ids = []
            items = []
            num_bytes = 0
            num_windows = 0
    if items:
        yield _BenchmarkBlock(
            item_ids, items, CgkIndex(items, num_walks, max_edit_rate), max_edit_rate
        )


def _scan_for_leaks(docs: DataFrame, block: _BenchmarkBlock) -> DataFrame:
    broadcast_block = docs.sparkSession.sparkContext.broadcast(block)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_block = broadcast_block.value
        for batch in batches:
            for row_slice, texts in iter_text_slices(
                batch["text"], _SCAN_BYTES, len(batch)
            ):
                min_distances = local_block.leaks([normalize(text) for text in texts])
                columns = {
                    "doc_id": [
                        batch["doc_id"][row_slice.start + text_idx].as_py()
                        for text_idx, _ in min_distances
                    ],
                    "item_id": [
                        local_block.item_ids[item_idx] for _, item_idx in min_distances
                    ],
                    "edit_distance": list(min_distances.values()),
                    "item_bytes": [
                        len(local_block.items[item_idx])
                        for _, item_idx in min_distances
                    ],
                }
                yield pa.record_batch(
                    {
                        name: pa.array(values, pa.int64())
                        for name, values in columns.items()
                    }
                )

    leaks = store(docs.select("doc_id", "text").mapInArrow(scan_partition, LEAK_SCHEMA))
    broadcast_block.unpersist()
    return leaks
