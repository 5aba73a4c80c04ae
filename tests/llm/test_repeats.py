"""Tests for suffix arrays, maximal repeats and repeat removal, compared with brute-force substring search."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linepulse.llm import suffix_array
from linepulse.llm.arrays import TextBuffer, parent_indices
from linepulse.llm.queries import read_corpus_table, repeated_passage_removal
from linepulse.llm.repeats import (
    strip_repeated_spans,
    find_maximal_repeats,
    remove_repeats,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    deduplicate_texts_by_id,
    generate_text,
)

BYTE_STRINGS_STRATEGY = st.lists(
    st.text("a\0", min_size=1, max_size=24).map(str.encode),
    min_size=1,
    max_size=5,
    unique=True,
)


def reference_remove_repeats(
    texts: dict[int, str], min_length: int
) -> dict[int, tuple[int, int, bytes]]:
    """Remove repeats by brute force and return each document's original size, removed span count and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        windows, removal_mask = [
            data[i : i + min_length] for i in range(len(data) - min_length + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
        seen.update(windows)
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = (
            len(data),
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
            remaining,
        )
    return result


@settings(deadline=None, database=None)
@given(BYTE_STRINGS_STRATEGY)
def test_suffix_order_and_lcp_match_brute_force(strings):
    array = suffix_array.SuffixArray.of(TextBuffer.of(strings), 1)
    suffixes = [
        strings[string_idx][offset:]
        for string_idx, offset in zip(array.string, array.offset)
    ]
    assert suffixes == sorted(
        string[i:] for string in strings for i in range(len(string))
    )
    assert array.lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]


@settings(deadline=None, database=None)
@given(BYTE_STRINGS_STRATEGY)
def test_maximal_repeats_and_occurrences_match_brute_force(strings):
    copy_counts = np.arange(len(strings)) % 2 + 1
    occurrences = defaultdict(set)
    for string_idx, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 3, len(string) + 1):
                occurrences[string[start:end]].add((string_idx, start))

    def is_maximal(repeat):
        preceding = {
            strings[string_idx][max(start - 1, 0) : start]
            for string_idx, start in occurrences[repeat]
        }
        following = {
            strings[string_idx][start + len(repeat) :][:1]
            for string_idx, start in occurrences[repeat]
        }
        is_repeated = (
            sum(copy_counts[string_idx] for string_idx, _ in occurrences[repeat]) > 1
        )
        return is_repeated and all(
            len(context) > 1 or context == {b""} for context in (preceding, following)
        )

    repeats = suffix_array.maximal_repeats(TextBuffer.of(strings), copy_counts, 3)
    actual = defaultdict(set)
    for repeat_idx, string_idx, start in zip(
        parent_indices(repeats.size), repeats.string, repeats.offset
    ):
        actual[strings[string_idx][start : start + repeats.length[repeat_idx]]].add(
            (string_idx, start)
        )
    assert actual == {
        repeat: positions
        for repeat, positions in occurrences.items()
        if is_maximal(repeat)
    }
    assert len(actual) == len(repeats.length)


@pytest.mark.parametrize(
    "length, sizes",
    [
        (50, {}),
        (50, {"block_bytes": 40_000, "flooding": 20}),
        (9, {"block_bytes": 100_000}),
    ],
)
def test_repeat_removal_matches_brute_force(spark, length, sizes):
    rng = random.Random(19)
    passage = generate_text(rng, 60, "bb")
    long_text = generate_text(rng, 30_000, "cc")
    texts = [
        *EDGE_CASE_TEXTS,
        "y" * 49,
        "y" * 50,
        "ab" * 90,
        "ba" * 30,
        long_text,
        f"so {long_text[5000:]}",
        passage * 2,
    ]
    for _ in range(150):
        start = rng.randrange(len(passage))
        texts.append(
            generate_text(rng, 3)
            + passage[start : start + rng.randint(35, 120)]
            + generate_text(rng, 3)
        )
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, start=-20),
        (500, long_text[:30]),
        (501, long_text[30:60]),
        (0, texts[20]),
        (None, passage),
    ]
    actual = collect_by_id(
        strip_repeated_spans(documents(spark, rows), length, **sizes)
    )
    expected = reference_remove_repeats(deduplicate_texts_by_id(rows), length)
    assert {
        doc_id: (row.n_bytes, len(row.starts), row.kept)
        for doc_id, row in actual.items()
    } == expected


def test_finds_all_repeat_occurrences_across_blocks(spark):
    rng = random.Random(20)
    passage = generate_text(rng, 30, "bb")
    texts = [
        f"{generate_text(rng, 40)} {passage} {generate_text(rng, 5)}" for _ in range(40)
    ] + [generate_text(rng, 200)]
    rows_by_repeat = defaultdict(list)
    for row in find_maximal_repeats(
        documents(spark, list(enumerate(texts))), block_bytes=4000
    ).collect():
        rows_by_repeat[row.repeat_id].append(row)
    for rows in rows_by_repeat.values():
        assert (
            len(
                {
                    texts[row.doc_id].encode()[row.start : row.start + row.length]
                    for row in rows
                }
            )
            == 1
        )
        assert {(row.occurrences, row.first_doc) for row in rows} == {
            (len(rows), min(row.doc_id for row in rows))
        }
    assert (
        max(map(len, rows_by_repeat.values())) == 40
        and min(map(len, rows_by_repeat.values())) > 1
    )


def test_repeat_removal_preserves_valid_utf8_and_other_columns(spark):
    shared = "x123456789" * 6
    docs_df = documents(
        spark,
        [
            (1, f"ä{shared}ö"),
            (2, f"so Ť{shared}ü and on"),
            (3, None),
            (4, shared),
            (5, ""),
        ],
    )
    result_df = remove_repeats(docs_df)
    assert result_df.columns == docs_df.columns
    assert [(row.text, row.starts) for row in sorted(result_df.collect())] == [
        (text, "extra") for text in (f"ä{shared}ö", "so  and on", None, "", "")
    ]


def test_empty_input_returns_no_repeats(spark):
    assert (
        strip_repeated_spans(documents(spark, [])).collect()
        == find_maximal_repeats(documents(spark, [])).collect()
        == []
    )


def test_repeat_removal_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = reference_remove_repeats(
        {
            row.doc_id: row.text
            for row in read_corpus_table(spark, sample_dir).collect()
        },
        50,
    )
    assert sorted(
        map(tuple, repeated_passage_removal(spark, sample_dir).collect())
    ) == [
        (
            doc_id,
            size,
            size - len(remaining),
            span_count,
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, span_count, remaining) in expected.items()
    ]
