"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from linepulse.llm.arrays import GOLDEN_RATIO_64, mix64
from linepulse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from linepulse.llm.queries import near_duplicate_components, read_corpus_table
from linepulse.llm.superminhash import ShingleSets
from linepulse.llm.union_find import find_connected_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    deduplicate_texts_by_id,
    generate_text,
)


def brute_force_groups(texts: dict[int, str], threshold_pct: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        shingle_sets[doc_id] = {
            hash(tuple(words[i : i + 5]))
            for i in range(max(len(words) - 4, 1))
            if words
        }
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if (
            group_ids[a] != group_ids[b]
            and 100 * min(len(left), len(right))
            >= threshold_pct * max(len(left), len(right))
            > 0
        ):
            if 100 * (overlap := len(left & right)) >= threshold_pct * (
                len(left) + len(right) - overlap
            ):
                min_id, max_id = sorted((group_ids[a], group_ids[b]))
                group_ids = {
                    doc_id: min_id if group_id == max_id else group_id
                    for doc_id, group_id in group_ids.items()
                }
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in sorted(group_ids.items())
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "one", generate_text(rng, 1, "bb")]
        )
    return " ".join(words)


def test_early_stopping_signatures_match_full_permutations():
    set_sizes = np.array([1, 0, 3, 400])
    signature_size = 16
    shingle_sets = ShingleSets(
        np.random.default_rng(15).integers(
            1 << 63, size=set_sizes.sum(), dtype=np.uint64
        ),
        set_sizes,
    )
    expected = np.full((len(set_sizes), signature_size), np.inf)
    for row, element in zip(shingle_sets.rows, shingle_sets.hashes):
        permutation = list(range(signature_size))
        for rank, random_bits in enumerate(
            mix64(
                element
                + np.arange(1, signature_size + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).tolist()
        ):
            swap_index = rank + (
                (random_bits & 0xFFFFFF) * (signature_size - rank) >> 24
            )
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[row, permutation[rank]] = min(
                expected[row, permutation[rank]], rank + (random_bits >> 24) / (1 << 40)
            )
    assert np.array_equal(shingle_sets.signatures(signature_size), expected)


def test_signatures_estimate_similarity_with_less_variance_than_minhash():
    elements = np.random.default_rng(16).integers(
        1 << 63, size=(500, 40), dtype=np.uint64
    )
    overlapping_sets = elements[:, :30], elements[:, 10:]
    a, b = (
        ShingleSets(hashes.ravel(), np.full(500, 30)).signatures(128)
        for hashes in overlapping_sets
    )
    estimates = (a == b).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.01)
        and estimates.var() < 0.7 * 0.25 / 128
    )


def test_merges_connected_components_across_shards(spark):
    chain = random.Random(17).sample(range(100, 200), 100)
    edges = [*zip(chain, chain[1:]), *((7, i) for i in range(1, 40)), (50, 50)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_shard=50
    )
    assert sorted(map(tuple, components_df.collect())) == [
        (i, 1) for i in range(1, 40)
    ] + [(i, 100) for i in range(100, 200)]


@pytest.mark.parametrize("percent, tile_weight", [(85, 10_000), (80, 1 << 19)])
def test_groups_match_brute_force(spark, percent, tile_weight):
    rng = random.Random(18)
    base_text = generate_text(rng, 110)
    passage = generate_text(rng, 70)
    chain = [generate_text(rng, 100)]
    while len(chain) < 25:
        chain.append(apply_random_edits(rng, chain[-1], 1))
    prefix_texts = [" ".join(f"w{i}" for i in range(count)) for count in (24, 21, 17)]
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        "X",
        "a b",
        "b a",
        "A\x0cb",
        "é",
        "É",
        *prefix_texts,
        *chain,
        *[base_text] * 30,
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(250)]
    texts += [f"{passage} {generate_text(rng, rng.randint(2, 30))}" for _ in range(120)]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (5, texts[5]), (6, "zzz"), (None, base_text)]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), percent / 100, tile_weight=tile_weight
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_groups(
        deduplicate_texts_by_id(rows), percent
    )


def test_groups_match_brute_force_on_skewed_data_without_broadcast_joins(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        }
    )
    rng = random.Random(24)
    duplicate_text = generate_text(rng, 60)
    base_text = generate_text(rng, 110)
    passage = generate_text(rng, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        *[duplicate_text] * 100,
        *(apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(100)),
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(2, 30))}" for _ in range(100)]
    rows = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    assert sorted(map(tuple, groups_df.collect())) == brute_force_groups(
        deduplicate_texts_by_id(rows), 80
    )


def test_deduplication_keeps_one_document_per_group_with_all_columns(spark):
    docs_df = documents(
        spark,
        [
            (3, "kalo mi"),
            (2, "Kalo  mi"),
            (2, "Kalo  mi"),
            (4, None),
            (5, None),
            (None, "ru"),
        ],
    )
    assert sorted(drop_near_duplicates(docs_df).collect()) == sorted(
        docs_df.where("doc_id <> 3").distinct().collect()
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        row.doc_id: row.text for row in read_corpus_table(spark, sample_dir).collect()
    }
    assert sorted(
        map(tuple, near_duplicate_components(spark, sample_dir).collect())
    ) == brute_force_groups(texts, 85)
