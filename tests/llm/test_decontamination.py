"""Test benchmark decontamination against a reference edit distance and injected copies of benchmark items."""

from __future__ import annotations

import random
from collections.abc import Container
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linepulse.llm import decontamination
from linepulse.llm.__main__ import main
from linepulse.llm.cgk import WindowHasher, embed, substring_edit_distance
from linepulse.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    normalize,
    randomly_edited,
)
from linepulse.llm.queries import read_corpus_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(item: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(text):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return min(row)


def corrupt_item(item: str, positions: Container[int]) -> str:
    """Return a synthetic corrupted copy of `item`, with the characters at `positions` replaced by "7"."""
    return "".join(
        "7" if position in positions else char for position, char in enumerate(item)
    )


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_substring_edit_distance_matches_reference(item, text):
    assert substring_edit_distance(
        item.encode(), text.encode()
    ) == reference_edit_distance(item.encode(), text.encode())


def test_cgk_embedding_follows_random_walk():
    window = b"kalo mirute sano"
    moves = WindowHasher(16, walks=3).moves
    embedding = embed(np.frombuffer(window, np.uint8)[None], moves)
    for walk in range(3):
        position = 0
        for step, byte in enumerate(embedding[:, walk, 0]):
            assert byte == (window + b"\0")[position]
            position += int(moves[step, walk, byte])


def test_meets_target_recall_on_edited_copies_without_false_positives(spark):
    rng = random.Random(5)
    edit_rng = np.random.default_rng(5)
    items = [generate_text(rng, rng.randint(12, 60)) for _ in range(40)]
    copies = [
        randomly_edited(item.encode(), len(item) // 11, edit_rng).decode()
        for item in items * 5
    ]
    texts = [
        f"{generate_text(rng, 10)} {copy} {generate_text(rng, 10)}" for copy in copies
    ]
    texts += [f"{generate_text(rng, 200)} {item[: len(item) // 2]}" for item in items]
    leaks = find_leaks(
        documents(spark, list(enumerate(texts))),
        documents(spark, list(enumerate(items)), ITEMS_SCHEMA),
    )
    leaks = leaks.collect()
    assert len(leaks) >= 0.95 * len(copies)
    assert all(
        leak.doc_id < len(copies) and leak.item_id == leak.doc_id % 40 for leak in leaks
    )
    for leak in leaks[:20]:
        text = normalize(texts[leak.doc_id].encode())
        assert leak.edit_distance == reference_edit_distance(
            items[leak.item_id].encode(), text
        )


def test_detects_copies_with_evenly_spaced_edits(spark):
    rng = random.Random(22)
    items = [generate_text(rng, 40) for _ in range(50)]
    copies = [
        "".join(
            "x" if position % 12 == 5 else char for position, char in enumerate(item)
        )
        for item in items
    ]
    leaks_df = find_leaks(
        documents(spark, list(enumerate(copies))),
        documents(spark, list(enumerate(items)), ITEMS_SCHEMA),
    )
    assert leaks_df.where("doc_id = item_id").count() >= 45


def test_meets_target_recall_with_every_tenth_byte_edited(spark):
    rng = random.Random(32)
    items = [generate_text(rng, 40) for _ in range(100)]
    copies = [
        corrupt_item(item, range(rng.randrange(10), len(item) // 10 * 10, 10))
        for item in items
    ]
    leaks_df = find_leaks(
        documents(spark, list(enumerate(copies))),
        documents(spark, list(enumerate(items)), ITEMS_SCHEMA),
    )
    assert leaks_df.where("doc_id = item_id").count() >= 95


@pytest.mark.parametrize("third", range(3))
def test_detects_copies_with_edits_clustered_in_one_third(spark, third):
    rng = random.Random(31)
    items = [
        generate_text(rng, 200)[: length - 1] + "a"
        for length in (66, 129, 135, 180, 261, 345) * 4
    ]
    copies = [
        corrupt_item(
            item, range(third * len(item) // 3, (third + 1) * len(item) // 3, 5)
        )
        for item in items
    ]
    docs_df = documents(
        spark,
        [
            (i, f"{generate_text(rng, 10)} {copy} {generate_text(rng, 10)}")
            for i, copy in enumerate(copies)
        ],
    )
    benchmark_df = documents(spark, list(enumerate(items)), ITEMS_SCHEMA)
    assert sorted(leak[:2] for leak in find_leaks(docs_df, benchmark_df).collect()) == [
        (i, i) for i in range(len(items))
    ]
    assert drop_contaminated(docs_df, benchmark_df).collect() == []


@pytest.mark.parametrize(
    "item", ["kalomi rute sanovite", "kalomi rute sanovite dupa lemo"]
)
def test_detects_short_item_for_every_combination_of_allowed_edit_positions(
    spark, item, monkeypatch
):
    monkeypatch.setattr(
        decontamination, "walks_for_recall", lambda *_: decontamination.MAX_WALKS
    )
    copies = [
        corrupt_item(item, positions)
        for positions in combinations(range(len(item)), len(item) // 10)
    ]
    leaks_df = find_leaks(
        documents(spark, list(enumerate(copies))),
        documents(spark, [(1, item)], ITEMS_SCHEMA),
    )
    assert leaks_df.count() == len(copies)


def test_detects_copies_regardless_of_position_case_or_block(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    rng = random.Random(6)
    short_item = "kalomi rute sanovi"
    medium_item = generate_text(rng, 25, "bb")
    long_item = generate_text(rng, 2000)
    items = [
        (1, short_item),
        (2, medium_item),
        (2, medium_item),
        (None, long_item),
        (4, None),
        (5, ""),
        (6, "x"),
        (7, "?!" * 20),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, short_item),
        (10, short_item),
        (11, f"{generate_text(rng, 100_000, 'cc')}{medium_item}"),
    ]
    rows += [
        (12, medium_item.upper().replace(" ", ",\n  ")),
        (None, f"so {long_item}"),
        (14, medium_item[:60]),
        (15, medium_item[60:]),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = documents(spark, items, ITEMS_SCHEMA)
    leaks = [leak[:3] for leak in find_leaks(docs_df, benchmark_df).collect()]
    assert sorted(leaks, key=str) == [
        (10, 1, 0),
        (11, 2, 0),
        (12, 2, 0),
        (None, None, 0),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        *range(len(EDGE_CASE_TEXTS)),
        14,
        15,
    ]


def test_empty_input_returns_no_leaks(spark):
    docs_df = documents(spark, [(1, "kalo " * 9)])
    benchmark_df = documents(spark, [(1, "kalo " * 9)], ITEMS_SCHEMA)
    assert (
        find_leaks(docs_df.limit(0), benchmark_df).collect()
        == find_leaks(docs_df, benchmark_df.limit(0)).collect()
        == []
    )


def test_cli_finds_all_verbatim_leaks_in_sample_data(spark, sample_dir, tmp_path):
    docs, items = (
        read_corpus_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    verbatim_leaks = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    main(
        ["benchmark_leaks", "--tables", sample_dir, "--output", str(tmp_path / "leaks")]
    )
    detected_leaks = {
        leak[:2] for leak in spark.read.parquet(str(tmp_path / "leaks")).collect()
    }
    assert (
        verbatim_leaks
        and verbatim_leaks <= detected_leaks
        and len(detected_leaks) < 1.2 * len(verbatim_leaks)
    )
