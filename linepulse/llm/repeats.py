"""Exact substring deduplication with sharded suffix arrays. A repeated passage is kept only in its first document.

Documents are grouped into blocks of bounded size, and split into overlapping segments (see the `segments` module).

1. Blocks send four bytes per anchor to shards, which return the anchors that occur more than once. Only those anchors'
   segments can contain a repeat, so most text is never shuffled again.
2. Blocks deduplicate these segments and send each, with its copy count, to the shard of its anchor. Segments of a hot
   anchor are instead split into single windows, each sharded by its own hash, so frequent passages don't cause skew.
3. Each shard builds the enhanced suffix array of its segments and returns their maximal repeats to the blocks.
4. Each block joins the repeats to its segment locations to produce every occurrence of every repeat.

Each message between a block and a shard is one row of arrays. Larger blocks produce fewer, larger rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linepulse.llm import suffix_array
from linepulse.llm.arrays import (
    TextBuffer,
    find_matching_indices,
    flatten_list_column,
    build_list_array,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)
from linepulse.llm.frames import (
    compute_num_buckets,
    hash_bucket,
    deduplicate_by_id,
    one_task_each,
    ship_library,
    store,
    materialize_result,
)
from linepulse.llm.segments import Segments

MIN_LENGTH = 50
BLOCK_BYTES = 8 << 20
HOT_ANCHOR_THRESHOLD = 1 << 13
# There are as many shards as blocks. Each shard builds this many suffix arrays sequentially, one per anchor subset.
PARTS_PER_SHARD = 8
_DOCUMENT_BYTES = 32
_WINDOW_BATCH_SIZE = 1 << 18
_OCCURRENCE_BATCH_SIZE = 1 << 14
_ANCHOR_SCHEMA = "shard int, block int, anchor array<int>, n array<int>"
_REPEATED_ANCHOR_SCHEMA = "block int, shard int, key array<long>, floods array<boolean>"
_SEGMENT_SCHEMA = (
    "shard int, block int, segment array<int>, length array<int>, copies array<int>, first_doc array<long>, "
    "part array<tinyint>, content binary, place_doc array<long>, place_start array<int>"
)
_REPEAT_SCHEMA = (
    "block int, shard int, segment array<int>, offset array<int>, length array<int>, first_doc array<long>, "
    "repeat_id array<long>, occurrences array<long>"
)


def find_maximal_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    flooding: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return one row per repeat occurrence: repeat_id, length, occurrences, first_doc (min doc_id), doc_id and start.

    Lengths and positions are in UTF-8 bytes, and no repeat crosses documents. Repeats are maximal within segments, so a
    long passage appears as a chain of overlapping repeats, and the output stays linear in the corpus size. Null text is
    treated as empty. Rows with a null id are dropped, duplicate ids keep the greatest text, and other columns are
    ignored.
    """
    fields = ["repeat_id", "length", "occurrences", "first_doc"]

    def locate_occurrences(locations: pa.Table, repeats: pa.Table) -> pa.Table:
        repeat_columns = [flatten_list_column(repeats, name) for name in fields]
        batches = [np.zeros((len(fields) + 2, 0), np.int64)]
        for doc_id, start, entry_idx in _iter_occurrences(locations, repeats):
            batches.append(
                np.array(
                    [*(column[entry_idx] for column in repeat_columns), doc_id, start]
                )
            )
        return pa.table(list(np.hstack(batches)), [*fields, "doc_id", "start"])

    schema = ", ".join(f"{name} long" for name in [*fields, "doc_id", "start"])
    search = partial(
        _search_repeats,
        docs,
        min_length,
        block_bytes,
        flooding,
        fields,
        locate_occurrences,
        schema,
    )
    return materialize_result(docs.sparkSession, search)


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    flooding: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return doc_id and the `starts` and `ends` of the merged byte spans to remove, for each document that has any.

    A byte is removed if it is in a substring of `min_length` bytes that also occurs in a document with a smaller id.
    Matching uses the original text, before any removal. Input rows are handled as in `find_maximal_repeats`.
    """
    fields = ["length", "first_doc"]
    schema = "doc_id long, starts array<int>, ends array<int>"
    search = partial(
        _search_repeats,
        docs,
        min_length,
        block_bytes,
        flooding,
        fields,
        _find_duplicate_spans,
        schema,
    )
    return materialize_result(docs.sparkSession, search)


def strip_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, **settings: int
) -> DataFrame:
    """Return each document's doc_id, `n_bytes`, `starts` and `ends` from `find_repeated_spans`, and `kept` bytes."""
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    binary_texts = texts.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("data")
    )
    slice_expr = "(a, b) -> string(substr(data, a + 1, b - a))"
    kept_slices_expr = f"zip_with(array_prepend(ends, 0), array_append(starts, length(data)), {slice_expr})"
    return binary_texts.join(
        find_repeated_spans(docs, min_length, **settings), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "bigint(length(data)) AS n_bytes",
        "coalesce(starts, array()) AS starts",
        "coalesce(ends, array()) AS ends",
        f"if(starts IS NULL, data, binary(concat_ws('', {kept_slices_expr}))) AS kept",
    )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, **settings: int
) -> DataFrame:
    """Deduplicate `docs` by id and remove the spans found by `find_repeated_spans` from `text`, keeping all columns.

    A partially removed multi-byte character is dropped entirely, so the text stays valid UTF-8. Null text stays null.
    """
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    joined = rows.join(
        find_repeated_spans(docs, min_length, **settings), "doc_id", "left"
    )
    has_spans = col("starts").isNotNull()
    cleaned = _text_between(
        when(has_spans, col("row.text")), col("starts"), col("ends")
    )
    return joined.select(
        col("row").withField("text", coalesce(cleaned, "row.text")).alias("row")
    ).select("row.*")


def _text_between(text: Column, starts: Column, ends: Column) -> Column:
    def remove_spans(data: bytes, starts: list[int], ends: list[int]) -> str:
        return "".join(
            data[a:b].decode(errors="ignore")
            for a, b in zip([0, *ends], [*starts, None], strict=True)
        )

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(
            TextBuffer.from_arrow(texts),
            starts.to_pylist(),
            ends.to_pylist(),
            strict=True,
        )
        return pa.array(
            [remove_spans(*row) if row[1] else None for row in rows], pa.string()
        )

    return remove_spans_udf(text, starts, ends)


def _search_repeats(
    docs: DataFrame,
    window: int,
    block_bytes: int,
    flooding: int,
    wanted: list[str],
    finish: Callable[[pa.Table, pa.Table], pa.Table],
    result_schema: str,
) -> DataFrame:
    """Find repeats, then apply `finish` to each block's segment locations and the `wanted` columns of its repeats."""
    if window < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    ship_library(docs.sparkSession)
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text")).where(
        octet_length("text") >= window
    )
    num_blocks = compute_num_buckets(
        texts.agg(F.sum(octet_length("text") + _DOCUMENT_BYTES)).first()[0], block_bytes
    )
    by_block, by_shard = (
        partial(one_task_each, number=key, groups=num_blocks)
        for key in ("block", "shard")
    )
    blocks = by_block(texts.withColumn("block", hash_bucket("doc_id", num_blocks)))
    anchors = blocks.applyInArrow(
        lambda block: _count_anchors(block, window, num_blocks), _ANCHOR_SCHEMA
    )
    repeated = by_shard(anchors).applyInArrow(
        lambda shard: _find_repeated_anchors(shard, flooding), _REPEATED_ANCHOR_SCHEMA
    )
    schema = StructType.fromDDL(_SEGMENT_SCHEMA)
    extract = partial(
        _extract_segments,
        window=window,
        shards=num_blocks,
        schema=to_arrow_schema(schema),
    )
    segments = store(
        blocks.cogroup(by_block(repeated)).applyInArrow(
            lambda block, repeated_anchors: extract(block, repeated_anchors), schema
        )
    )
    shards = by_shard(segments.drop("place_doc", "place_start"))
    repeats = shards.applyInArrow(
        lambda shard: _scan_shard(shard, window), _REPEAT_SCHEMA
    )
    locations_by_block = by_block(
        segments.select("block", "segment", "copies", "place_doc", "place_start")
    )
    repeats_by_block = by_block(repeats.select("block", "segment", "offset", *wanted))
    return locations_by_block.cogroup(repeats_by_block).applyInArrow(
        finish, result_schema
    )


def _pack_messages(
    dest_column: str,
    dest_ids: np.ndarray,
    sender: pa.Table,
    **columns: np.ndarray | pa.Array,
) -> pa.Table:
    """Group `columns` into lists, one row per destination id, and tag each row with the first value in `sender`."""
    order = np.argsort(dest_ids, kind="stable")
    starts, counts = find_runs(dest_ids[order])
    (sender_column,) = sender.column_names
    header = {
        dest_column: dest_ids[order[starts]].astype(np.int32),
        sender_column: pa.repeat(sender[sender_column][0], len(starts)),
    }
    return pa.table(
        header
        | {
            name: build_list_array(values.take(order), counts)
            for name, values in columns.items()
        }
    )


def _expand_sender_ids(
    messages: pa.Table, sender_column: str, list_column: str
) -> np.ndarray:
    """Return the sender id for each element of the flattened `list_column`."""
    return np.repeat(
        messages[sender_column].to_numpy(),
        pc.list_value_length(messages[list_column]).to_numpy(),
    )


def _compute_anchor_keys(segments: Segments, shards: int) -> np.ndarray:
    """Combine each anchor's shard id and low 32 bits into a key. Collisions only shuffle extra segments."""
    return ((segments.anchor >> 32) % shards << 32 | segments.anchor & 0xFFFFFFFF).view(
        np.int64
    )


def _count_anchors(block: pa.Table, window: int, shards: int) -> pa.Table:
    keys = _compute_anchor_keys(
        Segments.of(TextBuffer.from_arrow(block["text"]), window), shards
    )
    keys, counts = np.unique(keys, return_counts=True)
    sender = block.select(["block"])
    return _pack_messages(
        "shard",
        keys >> 32,
        sender,
        anchor=keys.astype(np.int32),
        n=counts.astype(np.int32),
    )


def _find_repeated_anchors(shard: pa.Table, flooding: int) -> pa.Table:
    anchors = flatten_list_column(shard, "anchor").view(np.uint32)
    distinct_idx = np.unique(anchors, return_inverse=True)[1]
    totals = np.bincount(distinct_idx, flatten_list_column(shard, "n"))[distinct_idx]
    is_repeated = totals > 1
    keys = shard["shard"][0].as_py() << 32 | anchors[is_repeated].astype(np.int64)
    block_ids = _expand_sender_ids(shard, "block", "anchor")[is_repeated]
    return _pack_messages(
        "block",
        block_ids,
        shard.select(["shard"]),
        key=keys,
        floods=totals[is_repeated] >= flooding,
    )


def _extract_segments(
    block: pa.Table, repeated: pa.Table, window: int, shards: int, schema: pa.Schema
) -> pa.Table:
    messages = [schema.empty_table()]
    if len(repeated):
        texts = TextBuffer.from_arrow(block["text"])
        segments = Segments.of(texts, window)
        keys = flatten_list_column(repeated, "key")
        segment_idx, key_idx = find_matching_indices(
            _compute_anchor_keys(segments, shards), np.sort(keys)
        )
        is_hot = flatten_list_column(repeated, "floods")[np.argsort(keys)][key_idx]
        for batch in segments.where(segment_idx[~is_hot]).batches(_WINDOW_BATCH_SIZE):
            messages.append(
                _build_segment_messages(block, texts, batch, window, shards)
            )
        hot_idx = segment_idx[is_hot][np.argsort(key_idx[is_hot], kind="stable")]
        for batch in segments.where(hot_idx).batches(
            compute_num_buckets(2 * _WINDOW_BATCH_SIZE, window)
        ):
            windows = batch.single_windows(texts, window)
            messages.append(
                _build_segment_messages(block, texts, windows, window, shards)
            )
    return pa.concat_tables(table.cast(schema) for table in messages)


def _build_segment_messages(
    block: pa.Table, texts: TextBuffer, segments: Segments, window: int, shards: int
) -> pa.Table:
    """Group the distinct `segments` by shard, each identified by a block offset, with the locations of all copies."""
    distinct = segments.content(texts, window).to_arrow().dictionary_encode()
    shard_ids = (segments.anchor % shards).view(np.int64)
    distinct_idx = distinct.indices.to_numpy()
    order = np.argsort(shard_ids << 32 | distinct_idx)
    run_starts, copy_counts = find_runs(distinct_idx[order])
    start = segments.start[order]
    row_idx = texts.row_of(start)
    doc_id = block["doc_id"].to_numpy()[row_idx]
    location_counts = find_runs(shard_ids[order])[1]
    content = TextBuffer.from_arrow(
        distinct.dictionary.take(distinct_idx[order[run_starts]])
    )
    shard_content = TextBuffer(
        content.data,
        content.offsets[lengths_to_offsets(find_runs(shard_ids[order[run_starts]])[1])],
    )
    messages = _pack_messages(
        "shard",
        shard_ids[order[run_starts]],
        block.select(["block"]),
        segment=start[run_starts].astype(np.int32),
        length=content.lengths.astype(np.int32),
        copies=copy_counts.astype(np.int32),
        first_doc=np.minimum.reduceat(doc_id, run_starts),
        part=(segments.anchor[order[run_starts]] // shards % PARTS_PER_SHARD).astype(
            np.int8
        ),
    )
    # The default shuffle codec only exploits repetition, which deduplication has removed; zstd adds entropy coding.
    messages = messages.append_column(
        "content", [[pa.compress(data, "zstd", asbytes=True) for data in shard_content]]
    )
    messages = messages.append_column(
        "place_doc", build_list_array(doc_id, location_counts)
    )
    return messages.append_column(
        "place_start",
        build_list_array(
            (start - texts.offsets[row_idx]).astype(np.int32), location_counts
        ),
    )


def _scan_shard(shard: pa.Table, window: int) -> pa.Table:
    """Find the maximal repeats in a shard's segments, and route each to the blocks whose segments contain it."""
    offsets = lengths_to_offsets(flatten_list_column(shard, "length"))
    sizes = np.diff(
        offsets[lengths_to_offsets(pc.list_value_length(shard["length"]).to_numpy())]
    )
    content = b"".join(
        pa.decompress(data, size, "zstd")
        for data, size in zip(shard["content"].to_pylist(), sizes)
    )
    segments = TextBuffer(content, offsets).to_arrow()
    parts = flatten_list_column(shard, "part")
    results = []
    next_id = shard["shard"][0].as_py() << 32
    for segment_idx in (np.flatnonzero(parts == part) for part in np.unique(parts)):
        repeats = _find_segment_repeats(
            segments.take(segment_idx),
            flatten_list_column(shard, "copies")[segment_idx],
            flatten_list_column(shard, "first_doc")[segment_idx],
            window,
        )
        results.append(
            repeats
            | {
                "entry": segment_idx[repeats["entry"]],
                "repeat_id": next_id + repeats["repeat_id"],
            }
        )
        next_id += len(repeats["entry"])
    columns = {
        name: np.concatenate([repeats[name] for repeats in results])
        for name in results[0]
    }
    entry_idx = columns.pop("entry")
    block_ids = _expand_sender_ids(shard, "block", "segment")[entry_idx]
    segment_ids = flatten_list_column(shard, "segment")[entry_idx]
    return _pack_messages(
        "block", block_ids, shard.select(["shard"]), segment=segment_ids, **columns
    )


def _find_segment_repeats(
    segments: pa.Array, copy_counts: np.ndarray, first_doc: np.ndarray, window: int
) -> dict[str, np.ndarray]:
    """Return each occurrence of a maximal repeat, with its index in `segments` (`entry`) and its offset.

    Segments are deduplicated first, so identical ones are suffix-sorted only once.
    """
    distinct = segments.dictionary_encode()
    order = np.argsort(distinct.indices.to_numpy())
    distinct_idx = distinct.indices.to_numpy()[order]
    run_starts = find_runs(distinct_idx)[0]
    copy_counts = np.add.reduceat(copy_counts[order], run_starts, dtype=np.int64)
    first_doc = np.minimum.reduceat(first_doc[order], run_starts)
    repeats = suffix_array.maximal_repeats(
        TextBuffer.from_arrow(distinct.dictionary), copy_counts, window
    )
    occurrence_idx, entry_idx = find_matching_indices(repeats.string, distinct_idx)
    repeat_idx = parent_indices(repeats.size)[occurrence_idx]
    starts = lengths_to_offsets(repeats.size)[:-1]
    return {
        "entry": order[entry_idx],
        "offset": repeats.offset[occurrence_idx].astype(np.int32),
        "length": repeats.length[repeat_idx].astype(np.int32),
        "first_doc": np.minimum.reduceat(first_doc[repeats.string], starts)[repeat_idx],
        "repeat_id": repeat_idx,
        "occurrences": np.add.reduceat(copy_counts[repeats.string], starts)[repeat_idx],
    }


def _iter_occurrences(
    places: pa.Table, repeats: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a block's occurrences in bounded batches of (doc_id, start, index into the flattened `repeats`)."""
    if not len(repeats):
        return
    repeat_segment_ids = flatten_list_column(repeats, "segment")
    offset = flatten_list_column(repeats, "offset")
    order = np.argsort(repeat_segment_ids)
    repeat_segment_ids = repeat_segment_ids[order]
    segment_ids = np.repeat(
        flatten_list_column(places, "segment"), flatten_list_column(places, "copies")
    )
    doc_id = flatten_list_column(places, "place_doc")
    start = flatten_list_column(places, "place_start")
    location_order = np.lexsort((start, doc_id))
    for batch_start in range(0, len(segment_ids), _OCCURRENCE_BATCH_SIZE):
        batch = location_order[batch_start : batch_start + _OCCURRENCE_BATCH_SIZE]
        location_idx, entry_idx = find_matching_indices(
            segment_ids[batch], repeat_segment_ids
        )
        yield doc_id[batch[location_idx]], start[batch[location_idx]] + offset[
            order[entry_idx]
        ], order[entry_idx]


def _find_duplicate_spans(places: pa.Table, repeats: pa.Table) -> pa.Table:
    """Return, per document in a block, the merged spans of repeats that also occur in an earlier document."""
    length = flatten_list_column(repeats, "length")
    first_doc = flatten_list_column(repeats, "first_doc")
    spans = [np.zeros((3, 0), np.int64)]
    for doc_id, start, entry_idx in _iter_occurrences(places, repeats):
        spans.append(
            _merge_spans(
                *np.array([doc_id, start, start + length[entry_idx]])[
                    :, doc_id > first_doc[entry_idx]
                ]
            )
        )
    doc_id, start, end = _merge_spans(*np.hstack(spans))
    run_starts, counts = find_runs(doc_id)
    starts, ends = (
        build_list_array(bounds.astype(np.int32), counts) for bounds in (start, end)
    )
    return pa.table({"doc_id": doc_id[run_starts], "starts": starts, "ends": ends})


def _merge_spans(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document, and return them sorted."""
    doc_offset = np.unique(doc_id, return_inverse=True)[1] << 32
    order = np.argsort(doc_offset + start)
    running_max_end = np.maximum.accumulate((doc_offset + end)[order])
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (doc_offset + start)[order[1:]] > running_max_end[:-1]
    first_span_idx = order[is_boundary[:-1]]
    return np.array(
        [
            doc_id[first_span_idx],
            start[first_span_idx],
            running_max_end[is_boundary[1:]] & 0xFFFFFFFF,
        ]
    )
