"""Cached tokenization that produces exactly the same ids as the `tokenizers` library at a fraction of the cost.

Byte-level BPE never merges across the start of a word, and words repeat often in a corpus. Texts are therefore split
at these boundaries, each distinct chunk is encoded once, and the ids are reassembled with vectorized operations.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linepulse.llm.arrays import TextBuffer, build_list_array
from linepulse.llm.frames import ship_library

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODE_BYTES = 2 << 20
ENCODE_ROWS = 1 << 16
REMEMBERED_CHUNKS = 1 << 19
_CHUNKS_PER_CALL = 512
_MAX_CACHED_CHUNK_BYTES = 64

_LETTER = 1
_VISIBLE = 2
_OPENS_VISIBLE = 4
_STOP = 8
_BREAK = 16
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BYTE_FLAGS = bytes(
    _LETTER * (chr(byte) in string.ascii_letters)
    + _VISIBLE * (0x21 <= byte <= 0x7E)
    + _OPENS_VISIBLE
    * (0x21 <= byte <= 0x7E or byte >= 0xC2 and byte not in _WHITESPACE_LEAD_BYTES)
    + _STOP * (chr(byte) in ".,;:!?")
    + _BREAK * (chr(byte) in " \n")
    for byte in range(256)
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a tokenizer file to the executors. Defaults to the 50k byte-level BPE in `$TOKENIZER_DIR`."""
    ship_library(spark)
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this Python worker's shared encoder, so that its chunk cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Encodes texts without adding special tokens. Texts are split into chunks only for byte-level BPE tokenizers."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _supports_chunked_encoding(json.loads(definition))
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their offsets, where text i spans `offsets[i]:offsets[i + 1]`."""
        boundaries = (
            _find_chunk_boundaries(texts) if self._may_cut else np.unique(texts.offsets)
        )
        chunks = TextBuffer(texts.data, boundaries).to_arrow().dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)]
        return ids.values.to_numpy(), offsets.astype(np.int64)

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        input_idx = pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        hit_idx = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(distinct_chunks), -1)
        cache_idx[input_idx[hit_idx]] = hit_idx
        misses = distinct_chunks.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._chunks) + np.arange(len(misses))
        batches = (
            misses[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(misses), _CHUNKS_PER_CALL)
        )
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._ids = pa.concat_arrays([self._ids, *map(self._run_tokenizer, batches)])
        self._uses = np.concatenate([self._uses, np.zeros(len(misses), np.int64)])
        self._uses[cache_idx] += 1
        ids = self._ids.take(cache_idx)
        self._forget_rare()
        pa.default_memory_pool().release_unused()
        return ids

    def _run_tokenizer(self, chunks: pa.Array) -> pa.ListArray:
        strings = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunks)
        )
        return build_list_array(np.array(encoding.ids, np.uint32), lengths)

    def _forget_rare(self) -> None:
        if (
            len(self._chunks) <= REMEMBERED_CHUNKS
            and self._chunks.nbytes <= REMEMBERED_CHUNKS * _MAX_CACHED_CHUNK_BYTES
        ):
            return
        cacheable_idx = np.flatnonzero(
            pc.binary_length(self._chunks).to_numpy() <= _MAX_CACHED_CHUNK_BYTES
        )
        keep_idx = cacheable_idx[
            np.argsort(-self._uses[cacheable_idx], kind="stable")[
                : REMEMBERED_CHUNKS * 3 // 4
            ]
        ]
        self._chunks, self._ids, self._uses = (
            self._chunks.take(keep_idx),
            self._ids.take(keep_idx),
            self._uses[keep_idx],
        )


def _find_chunk_boundaries(texts: TextBuffer) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer regex always splits, regardless of the wider context."""
    flags = np.frombuffer(texts.data.translate(_BYTE_FLAGS), np.uint8)
    prev, curr = flags[:-1], flags[1:]
    is_boundary = np.zeros(len(flags) + 1, bool)
    is_boundary[1:-1] = (prev & _VISIBLE > 0) & (curr & _BREAK > 0) | (
        prev & _LETTER > 0
    ) & (curr & _STOP > 0)
    is_boundary[:-2] |= (np.frombuffer(texts.data, np.uint8)[:-1] == ord(" ")) & (
        curr & _OPENS_VISIBLE > 0
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_chunked_encoding(definition: dict) -> bool:
    """Return whether concatenating the token ids of a text's chunks is equivalent to encoding the whole text."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    contents = TextBuffer.of([token["content"].encode() for token in added_tokens])
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(_find_chunk_boundaries(contents)) == len(contents.offsets)
    )
