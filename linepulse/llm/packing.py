"""Pack documents into training sequences with bulk-synchronous best-fit decreasing bin packing.

Only documents that are longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling",
2024). Pieces are then placed in rounds, using only their lengths:

1. Pending pieces and gaps (the free space in open sequences) are range-sorted by size and ranked.
2. Both are assigned round-robin by rank to lanes, which are packed independently. Pieces that would contend for the
   same gap thus go to different lanes, each with its own gaps, and every lane gets the same size distribution.
3. Each lane processes its pieces in descending size order, and places each in the smallest gap it fits.
4. The updated gaps and the unplaced pieces are materialized for the next round.

A round opens only as many new sequences as the pending pieces provably need, so that a piece is tried against other
lanes' gaps before an extra sequence is allocated for it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, sort_array, struct

from linepulse.llm.arrays import (
    TextBuffer,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_text_slices,
)
from linepulse.llm.frames import (
    compute_num_buckets,
    deduplicate_by_id,
    ship_library,
    store,
    materialize_result,
)
from linepulse.llm.tokenization import (
    ENCODE_BYTES,
    ENCODE_ROWS,
    broadcast_tokenizer,
    encoder_for,
)
from linepulse.operators.joins import union_all
from linepulse.operators.ranking import with_row_number

CAPACITY = 2048
SHARD_ROWS = 1 << 15
WAITING, GAP, PLACED = range(3)
_STATE_COLUMNS = ("kind", "size", "doc_id", "piece", "sequence_id", "offset")


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each full `text`, append `eos_token_id`, and split it so that all pieces but the first fill a sequence.

    Returns doc_id, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (little-endian
    uint32 token ids). Null text is treated as empty, so it yields one token. Rows with a null id are dropped, duplicate
    ids keep the greatest text, and other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = encoder_for(tokenizer_broadcast.value)
            for row_slice, texts in iter_text_slices(
                batch["text"], ENCODE_BYTES, ENCODE_ROWS
            ):
                ids, offsets = encoder.encode(texts)
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // capacity)
                doc_idx = parent_indices(piece_counts)
                piece_idx = concat_ranges(0, piece_counts)
                end = (
                    doc_lengths[doc_idx]
                    - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
                )
                start = np.maximum(end - capacity, 0)
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id).astype(
                    "<u4", copy=False
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": start,
                        "length": end - start,
                        "ids": TextBuffer(
                            ids_with_eos.tobytes(), 4 * lengths_to_offsets(end - start)
                        )
                        .to_arrow()
                        .cast(pa.binary()),
                    }
                )

    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, lane_rows: int = SHARD_ROWS
) -> DataFrame:
    """Add `sequence_id` and `offset`, contiguous from 0, to `pieces` (doc_id, piece, length).

    The key (doc_id, piece) must be unique. It breaks ties in length, so the result doesn't depend on the cluster.
    Existing `sequence_id` and `offset` columns are replaced. Raises ValueError for a length outside 1 to `capacity`.
    """
    pieces = store(pieces.drop("sequence_id", "offset"))
    placements = materialize_result(
        pieces.sparkSession, lambda: _assign_placements(pieces, capacity, lane_rows)
    )
    return pieces.join(placements, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence of `packed` pieces: sequence_id, n_tokens, doc_ids, piece_lengths and token_ids."""
    ship_library(packed.sparkSession)

    @arrow_udf("array<int>")
    def concat_token_ids(pieces: pa.Array) -> pa.Array:
        ids = TextBuffer.from_arrow(pieces.flatten())
        sequence_offsets = (
            ids.offsets[lengths_to_offsets(pieces.value_lengths().to_numpy())] // 4
        )
        return pa.ListArray.from_arrays(
            sequence_offsets.astype(np.int32), np.frombuffer(ids.data, "<i4")
        )

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("piece_lengths"),
            concat_token_ids("pieces.ids").alias("token_ids"),
        )
    )


def sequence_count_lower_bound(length_counts: Mapping[int, int], capacity: int) -> int:
    """Return a lower bound on the sequences needed, from the total length and how many long pieces fit in one."""
    bound = compute_num_buckets(
        sum(length * count for length, count in length_counts.items()), capacity
    )
    cumulative_count = 0
    for length in sorted(length_counts, reverse=True):
        cumulative_count += length_counts[length]
        bound = max(bound, compute_num_buckets(cumulative_count, capacity // length))
    return bound


def _assign_placements(pieces: DataFrame, capacity: int, lane_rows: int) -> DataFrame:
    """Run packing rounds until all pieces are placed. The driver collects only piece and gap counts by size."""
    ship_library(pieces.sparkSession)
    state = pieces.select(
        lit(WAITING), "length", "doc_id", "piece", lit(0), lit(0)
    ).toDF(*_STATE_COLUMNS)
    state = state.select(*(col(name).cast("long") for name in _STATE_COLUMNS))
    kind, size = col("kind"), col("size")
    round_states, next_id = [state.limit(0)], 0
    while True:
        size_counts = (
            state.where(kind != PLACED).groupBy("kind", "size").count().collect()
        )
        pending_counts = {
            length: count
            for row_kind, length, count in size_counts
            if row_kind == WAITING
        }
        if not pending_counts:
            placed = union_all(round_states).where(kind == PLACED)
            return placed.select(
                "doc_id", col("piece").cast("int"), "sequence_id", "offset"
            )
        if not all(length and 0 < length <= capacity for length in pending_counts):
            raise ValueError(f"pieces must be 1 to {capacity} tokens long")
        min_length = min(pending_counts)
        num_lanes = compute_num_buckets(
            sum(count for _, length, count in size_counts if length >= min_length),
            lane_rows,
        )
        # A single lane checks every gap before it opens a sequence, so it needs no limit on new sequences.
        new_ids = range(
            next_id,
            next_id
            + (
                sequence_count_lower_bound(pending_counts, capacity)
                if num_lanes > 1
                else sum(pending_counts.values())
            ),
        )
        state = store(
            _run_packing_round(
                state.where((kind != PLACED) & (size >= min_length)),
                num_lanes,
                new_ids,
                capacity,
            )
        )
        round_states.append(state)
        next_id = new_ids.stop


def _run_packing_round(
    state: DataFrame, num_lanes: int, new_ids: range, capacity: int
) -> DataFrame:
    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("kind", "descending"), ("position", "ascending")])
        rows = zip(
            *(lane[name].to_numpy().tolist() for name in _STATE_COLUMNS), strict=True
        )
        updated_rows = list(
            _pack_best_fit(
                rows, iter(new_ids[lane["lane"][0].as_py() :: num_lanes]), capacity
            )
        )
        return pa.table(list(np.array(updated_rows, np.int64).T.copy()), _STATE_COLUMNS)

    sort_columns = ["largest_first", "doc_id", "piece", "sequence_id"]
    ranked = with_row_number(
        state.withColumn("largest_first", -col("size")), ["kind"], sort_columns
    )
    with_lane = ranked.select(
        *_STATE_COLUMNS, "position", ((col("position") - 1) % num_lanes).alias("lane")
    )
    return with_lane.groupBy("lane").applyInArrow(
        pack_lane, ", ".join(f"{name} long" for name in _STATE_COLUMNS)
    )


def _pack_best_fit(
    rows: Iterable[tuple[int, ...]], new_ids: Iterator[int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Pack one lane by best fit. `rows` follow `_STATE_COLUMNS`, with gaps first, then pieces by descending size."""
    gap_sizes: list[int] = []
    sequences_by_gap: dict[int, deque[int]] = {}

    def add_gap(gap: int, sequence_id: int) -> None:
        if gap not in sequences_by_gap:
            insort(gap_sizes, gap)
            sequences_by_gap[gap] = deque()
        sequences_by_gap[gap].append(sequence_id)

    for kind, size, doc_id, piece, sequence_id, _ in rows:
        if kind == GAP:
            add_gap(size, sequence_id)
            continue
        if (best_fit_idx := bisect_left(gap_sizes, size)) < len(gap_sizes):
            gap = gap_sizes[best_fit_idx]
            sequence_id = sequences_by_gap[gap].popleft()
            if not sequences_by_gap[gap]:
                del sequences_by_gap[gap], gap_sizes[best_fit_idx]
        elif (sequence_id := next(new_ids, None)) is not None:
            gap = capacity
        else:
            yield WAITING, size, doc_id, piece, 0, 0
            continue
        yield PLACED, size, doc_id, piece, sequence_id, capacity - gap
        if gap > size:
            add_gap(gap - size, sequence_id)
    for gap, open_sequences in sequences_by_gap.items():
        for sequence_id in open_sequences:
            yield GAP, gap, 0, 0, sequence_id, 0
