"""Tests for encoding, token counts and packing, compared with the reference tokenizer and best-fit decreasing."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linepulse.llm import tokenization
from linepulse.llm.arrays import TextBuffer
from linepulse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from linepulse.llm.queries import (
    packed_pieces,
    read_corpus_table,
    token_length_histogram,
)
from linepulse.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_stats,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    deduplicate_texts_by_id,
    generate_text,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"
FRAGMENTS = [
    *"ab Z1.,!?'\n\t\r é中😀  \u0085　\x00\x1c",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    " the",
]


def definition(name: str = tokenization.DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokenization.Encoder(definition())


def encode_all(encoder, texts):
    ids, offsets = encoder.encode(TextBuffer.of([text.encode() for text in texts]))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def assert_gapless(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6)
)
def test_chunked_encoding_matches_reference_tokenizer(encoder, encode, texts):
    assert encode_all(encoder, texts) == [encode(text) for text in texts]


@pytest.mark.parametrize("name", [tokenization.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoding_matches_each_tokenizer_with_cache_eviction(monkeypatch, name):
    monkeypatch.setattr(tokenization, "REMEMBERED_CHUNKS", 16)
    rng = random.Random(7)
    caching_encoder = tokenization.Encoder(definition(name))
    reference = Tokenizer.from_str(definition(name))
    for _ in range(5):
        texts = [generate_text(rng, 30, "bb"), "", generate_text(rng, 30)]
        assert encode_all(caching_encoder, texts) == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_histogram_yields_correct_totals_quantiles_and_truncation_stats(spark, encode):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        *(generate_text(rng, rng.randint(1, 12)) for _ in range(92)),
    ]
    lengths = sorted(len(encode(text)) for text in texts)
    histogram_df = compute_length_histogram(
        documents(spark, [(None, text) for text in texts])
    )
    assert {row.n_tokens: row.n_docs for row in histogram_df.collect()} == Counter(
        lengths
    )
    for row in histogram_df.collect():
        tail_lengths = [length for length in lengths if length >= row.n_tokens]
        capped_total = sum(min(n, row.n_tokens) for n in lengths)
        cumulative_share = sum(n <= row.n_tokens for n in lengths) / 100
        assert row[2:] == (
            len(tail_lengths),
            sum(tail_lengths),
            capped_total,
            cumulative_share,
            100,
            sum(lengths),
        )
    limits = [*range(45), 2048, 10**9]
    probabilities = [0.0, 0.07, 0.5, 0.99, 1.0]
    assert [
        tuple(row) for row in compute_truncation_stats(histogram_df, limits).collect()
    ] == [
        (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens := sum(min(n, limit) for n in lengths),
            sum(lengths) - retained_tokens,
        )
        for limit in limits
    ]
    assert [
        row.n_tokens
        for row in compute_length_quantiles(histogram_df, probabilities).collect()
    ] == [lengths[index] for index in (0, 6, 49, 98, 99)]


def test_empty_input_returns_no_lengths_or_sequences(spark):
    empty_df = documents(spark, [])
    histogram_df = compute_length_histogram(empty_df)
    assert histogram_df.collect() == [] and tuple(
        compute_truncation_stats(histogram_df, [8]).first()
    ) == (8, 0, 0, 0)
    assert compute_length_quantiles(histogram_df, [0.5]).first().n_tokens is None
    assert assemble_sequences(pack_pieces(tokenize_and_split(empty_df))).collect() == []


def test_packing_round_trips_every_document(spark, encode):
    rng = random.Random(9)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((10 + i, generate_text(rng, rng.randint(1, 60))) for i in range(80)),
    ]
    rows += [
        (100, " the" * 63),
        (101, " the" * 64),
        (102, " the" * 127),
        rows[20],
        (3, "z"),
        (None, "nobody"),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), capacity=64), capacity=64
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert assert_gapless(pieces, 64) == len(sequences)
    restored = defaultdict(list)
    for piece in sorted(pieces):
        assert piece.start == len(restored[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        assert piece.doc_id in sequences[piece.sequence_id].doc_ids
        restored[piece.doc_id] += sequences[piece.sequence_id].token_ids[
            piece.offset : piece.offset + piece.length
        ]
    assert restored == {
        doc_id: [*encode(text), 0]
        for doc_id, text in deduplicate_texts_by_id(rows).items()
    }


@pytest.mark.parametrize("shortest, longest", [(1, 100), (26, 49), (51, 51), (1, 2)])
def test_parallel_packing_is_within_one_percent_of_best_fit_decreasing(
    spark, shortest, longest
):
    rng, free_capacities = random.Random(10), []
    lengths = [rng.randint(shortest, longest) for _ in range(1500)]
    for length in sorted(lengths, reverse=True):
        if candidates := [
            capacity for capacity in free_capacities if capacity >= length
        ]:
            free_capacities.remove(min(candidates))
        free_capacities.append(min(candidates, default=100) - length)
    pieces_df = spark.createDataFrame(
        [(i, 0, length) for i, length in enumerate(lengths)], PIECES_SCHEMA
    )
    packed = pack_pieces(
        pieces_df.selectExpr("*", "'extra' AS offset", "1 AS size"), 100, lane_rows=200
    ).collect()
    assert [piece.length for piece in sorted(packed)] == lengths
    assert assert_gapless(packed, 100) <= 1.01 * len(free_capacities)


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(ValueError, match="1 to 100"):
        pack_pieces(spark.createDataFrame([(1, 0, 101)], PIECES_SCHEMA), capacity=100)


def test_sample_data_is_counted_correctly_and_packed_near_lower_bound(
    spark, sample_dir, encode
):
    ids_by_doc = {
        row.doc_id: [*encode(row.text), 0]
        for row in read_corpus_table(spark, sample_dir).collect()
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    total_tokens = sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert assert_gapless(pieces, 2048) <= 1.005 * math.ceil(total_tokens / 2048)
    assert token_length_histogram(
        spark, sample_dir
    ).first().total_tokens == total_tokens - len(ids_by_doc)
