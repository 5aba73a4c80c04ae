"""Test the language model for exact counts, normalised probabilities and gains over unigrams on held-out text."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from linepulse.llm import language_model, maxent
from linepulse.llm.arrays import TextBuffer
from linepulse.llm.language_model import fit_language_model
from linepulse.llm.maxent import MaxEnt, WordClasses, hash_contexts
from linepulse.llm.queries import language_model_scores
from linepulse.llm.words import WordIndex, Words
from linepulse.storage import scratch
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.measuring import task_metrics

SMALL_MODEL_PARAMS = {"predicted_words": 30, "common_words": 60, "table_bits": 12}


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def test_probabilities_start_as_unigrams_and_sum_to_one_after_training():
    rng = np.random.default_rng(12)
    counts = rng.integers(1, 1000, 100)
    vocabulary = np.arange(100)
    model = MaxEnt.untrained(WordClasses.by_frequency(counts), bits=8)
    words = rng.integers(100, size=5000)
    contexts = hash_contexts(words, np.array([5000]))
    fixed_context = np.repeat(contexts[:, 7:8], 100, axis=1)
    np.testing.assert_allclose(
        np.exp(model.log_probabilities(vocabulary, fixed_context)),
        counts / counts.sum(),
        1e-5,
    )
    model.learn(words, contexts, np.zeros(len(model.weights), np.float32))
    assert model.weights.any()
    assert np.exp(
        model.log_probabilities(vocabulary, fixed_context)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_counts_and_base_scores_are_exact_for_common_rare_and_unknown_words(spark):
    rng = random.Random(13)
    train_texts = [
        *EDGE_CASE_TEXTS,
        "KALO Ä\x0bä b",
        *(generate_text(rng, 40) for _ in range(50)),
    ]
    texts = [*train_texts, generate_text(rng, 40), generate_text(rng, 40, "bb")]
    counts = Counter(token for text in train_texts for token in tokens(text))
    model = fit_language_model(
        documents(spark, [(None, text) for text in train_texts]),
        rounds=0,
        **SMALL_MODEL_PARAMS,
    )
    scores = model.score(
        documents(spark, [*enumerate(texts), (9, texts[9]), (None, None)])
    ).collect()
    assert len(scores) == len(texts) + 2
    for row in scores:
        token_counts = [counts[token] for token in tokens(texts[row.doc_id or 0])]
        expected = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            expected, rel=1e-12
        ) and row.score == pytest.approx(expected, rel=1e-5)


def test_counts_are_exact_when_scored_texts_are_skewed_to_one_rare_word(
    spark, as_on_a_cluster
):
    oversized_word = "z" * 100
    model = fit_language_model(
        documents(spark, [(1, f"kalo {oversized_word}")]),
        rounds=0,
        **SMALL_MODEL_PARAMS,
    )
    scores_df = model.score(
        documents(spark, [(i, f"{oversized_word} new{i} " * i) for i in range(60)])
    )
    assert sorted(row[:3] for row in scores_df.collect()) == [
        (i, 2 * i + 1, i + 1) for i in range(60)
    ]


def test_averaging_over_uneven_task_groups_gives_same_weights(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_TASK", 100)
    rng = random.Random(25)
    docs_df = documents(
        spark, [(i, generate_text(rng, 40)) for i in range(90)]
    ).repartition(3, "doc_id")
    expected = fit_language_model(docs_df, **SMALL_MODEL_PARAMS).maxent.weights
    monkeypatch.setattr(language_model, "TASKS_PER_TEAM", 2)
    assert np.abs(expected).max() > 0.1
    np.testing.assert_allclose(
        fit_language_model(docs_df, **SMALL_MODEL_PARAMS).maxent.weights,
        expected,
        atol=2e-3,
    )


def test_weights_and_deltas_are_never_copied_or_collected_in_full(spark, tmp_path):
    rng = random.Random(41)
    docs_df = documents(spark, [(i, generate_text(rng, 100)) for i in range(100)])
    with task_metrics(spark, tmp_path / "log") as tasks:
        tracemalloc.start()
        try:
            model = fit_language_model(docs_df)
            assert model.score(docs_df).count() == 100
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
    weights_bytes = 2 * model.maxent.weights.size
    assert peak_bytes < 1.75 * weights_bytes
    assert max(task["Result Size"] for task in tasks) < weights_bytes / 6


def test_scores_are_independent_of_model_chunk_size(spark, monkeypatch):
    rng = random.Random(42)
    docs_df = documents(spark, [(i, generate_text(rng, 40)) for i in range(90)])
    expected = sorted(
        fit_language_model(docs_df, **SMALL_MODEL_PARAMS).score(docs_df).collect()
    )
    monkeypatch.setattr(language_model, "_PIECE_ROWS", 5 << 10)
    np.testing.assert_allclose(
        sorted(
            fit_language_model(docs_df, **SMALL_MODEL_PARAMS).score(docs_df).collect()
        ),
        expected,
        1e-12,
    )


def test_driver_does_not_load_or_broadcast_weights_when_fitting_and_scoring(
    spark, monkeypatch
):
    rng = random.Random(43)
    docs_df = documents(spark, [(i, generate_text(rng, 100)) for i in range(100)])
    broadcast_sizes = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_sizes.append(len(value)) or broadcast(value),
    )
    tracemalloc.start()
    try:
        assert (
            fit_language_model(docs_df)
            .score(docs_df)
            .where("score > base_score")
            .count()
            == 100
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 << 20
    assert len(broadcast_sizes) == 1 and broadcast_sizes[0] < 100_000


def test_scores_match_on_mounted_and_hadoop_only_filesystems(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(44)
    docs_df = documents(spark, [(i, generate_text(rng, 40)) for i in range(90)])
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(language_model, "_PIECE_ROWS", 5 << 10)
    monkeypatch.setattr(
        scratch, "shared_folder", lambda _: str(tmp_path / "our models")
    )
    mounted_model = fit_language_model(docs_df, **SMALL_MODEL_PARAMS)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: "viewfs://models/shared")
    remote_model = fit_language_model(docs_df, **SMALL_MODEL_PARAMS)
    assert (
        len(mounted_model.shared.blocks.broadcasts),
        len(remote_model.shared.blocks.broadcasts),
    ) == (0, 3)
    assert sorted(remote_model.score(docs_df).collect()) == sorted(
        mounted_model.score(docs_df).collect()
    )


def test_building_word_classes_has_bounded_memory_overhead():
    counts = 1e6 // np.arange(1, 50_001)
    tracemalloc.start()
    try:
        classes = WordClasses.by_frequency(counts)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        len(classes.offsets) == len(counts) + 1 and peak_bytes < 2.75 * retained_bytes
    )


@pytest.mark.parametrize("examples", [0, 2.5, 1 << 24])
def test_bulk_row_updates_match_scatter_add(monkeypatch, examples):
    rng = np.random.default_rng(45)
    classes = WordClasses.by_frequency(rng.integers(1, 1000, 500))
    words = rng.integers(500, size=5000)

    def fit_weights() -> np.ndarray:
        model = MaxEnt.untrained(classes, bits=12)
        model.learn(
            words,
            hash_contexts(words, np.array([5000])),
            np.full(len(model.weights), examples, np.float32),
        )
        return model.weights

    bulk_weights = fit_weights()
    monkeypatch.setattr(
        maxent,
        "_move_rows",
        lambda target, rows, row_values, updates, _: np.add.at(target, rows, updates),
    )
    assert bulk_weights.any()
    np.testing.assert_array_equal(bulk_weights, fit_weights())


def test_scatter_adds_only_duplicate_rows_and_scores_duplicate_tokens_once(monkeypatch):
    words = np.random.default_rng(46).permutation(4096)
    model = MaxEnt.untrained(WordClasses.by_frequency(np.ones(4096)), bits=18)
    contexts = hash_contexts(words, np.array([4096]))
    example_counts = np.zeros(len(model.weights), np.float32)
    scatter_sizes = []
    original_add = maxent._add_rows_at
    scored_sizes = []
    original_decisions = MaxEnt._decisions
    monkeypatch.setattr(
        maxent,
        "_add_rows_at",
        lambda *args: scatter_sizes.append(len(args[1])) or original_add(*args),
    )
    model.learn(words, contexts, example_counts)
    assert 0 < sum(scatter_sizes) < example_counts.sum() / 10
    log_probs = model.log_probabilities(words, contexts)
    monkeypatch.setattr(
        MaxEnt,
        "_decisions",
        lambda *args: scored_sizes.append(len(args[1])) or original_decisions(*args),
    )
    tiled_log_probs = model.log_probabilities(np.tile(words, 4), np.tile(contexts, 4))
    np.testing.assert_allclose(tiled_log_probs, np.tile(log_probs, 4))
    assert sum(scored_sizes) == len(words)


def test_word_index_resolves_hash_collisions_by_comparing_bytes():
    vocabulary = [b"", *(b"w%d" % i for i in range(3000))]
    index = WordIndex.of(TextBuffer.of(vocabulary).to_arrow())
    query_words = Words.of(TextBuffer.of([b"w%d" % i for i in range(6000)]))
    expected = np.minimum(np.arange(1, 6001), len(vocabulary))
    np.testing.assert_array_equal(
        index.find(query_words.to_arrow(), query_words.hashes), expected
    )
    np.testing.assert_array_equal(
        index.find(query_words.to_arrow(), np.full(6000, query_words.hashes[7])),
        expected,
    )


def test_learns_bigrams_and_skip_grams(spark):
    rng = random.Random(14)
    train_texts = [
        f"{a} w{rng.randrange(12)} {b} {c}"
        for a, b, c in [("if", "then", "go"), ("or", "else", "stay")] * 900
    ]
    model = fit_language_model(
        documents(spark, list(enumerate(train_texts))), **SMALL_MODEL_PARAMS
    )
    test_texts = [
        "if new then go",
        "if new else stay",
        "if new then stay",
        "go then new if",
    ]
    scores_df = model.score(documents(spark, list(enumerate(test_texts))))
    matching, wrong_skip_gram, wrong_bigram, reversed_order = sorted(
        scores_df.collect()
    )
    assert matching.score > matching.base_score + 2
    assert (
        matching.score
        > max(wrong_skip_gram.score, wrong_bigram.score, reversed_order.score) + 0.5
    )


@pytest.mark.parametrize(
    "sizes", [SMALL_MODEL_PARAMS, {}], ids=["hash classes", "own outcomes"]
)
def test_distinguishes_infrequent_words_as_contexts_and_outcomes(spark, sizes):
    frequent_texts = [" ".join(f"w{i}" for i in range(100 if sizes else 9000))] * 31
    pairs = [f"a{i} b{i}" for i in range(40)]
    model = fit_language_model(
        documents(spark, list(enumerate(frequent_texts + pairs * 30))), **sizes
    )
    mismatched_pairs = [f"a{i} b{(i + 1) % 40}" for i in range(40)]
    scores = sorted(
        model.score(
            documents(spark, list(enumerate(pairs + mismatched_pairs)))
        ).collect()
    )
    assert len({row.base_score for row in scores}) == 1
    assert (
        sum(
            matched.score > mismatched.score + 0.5
            for matched, mismatched in zip(scores[:40], scores[40:], strict=True)
        )
        >= 36
    )


def test_word_counts_per_hash_class_are_exact(spark):
    text = generate_text(random.Random(33), 2000)
    counts = Counter(tokens(text))
    model = fit_language_model(
        documents(spark, [(1, text)]), rounds=0, **SMALL_MODEL_PARAMS
    )
    outcomes = model.common.look_up(TextBuffer.of([b" ".join(counts)])).outcomes
    expected_counts = np.bincount(
        outcomes, [count + 1 for count in counts.values()], len(model.outcome_counts)
    )
    np.testing.assert_array_equal(np.floor(model.outcome_counts), expected_counts)
    assert model.outcome_counts.sum() == pytest.approx(expected_counts.sum() + 1)


def test_all_tokens_are_unknown_without_training_data(spark):
    model = fit_language_model(documents(spark, []), **SMALL_MODEL_PARAMS)
    (row,) = model.score(documents(spark, [(1, "kalo mi")])).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and row.score <= 0 and math.isfinite(row.score)
    assert model.score(documents(spark, [])).collect() == []


def test_outperforms_unigram_baseline_on_held_out_samples(spark, sample_dir):
    held_out_df = language_model_scores(spark, sample_dir).where("held_out")
    gain_per_token, improved_fraction = held_out_df.selectExpr(
        "sum(score - base_score) / sum(n_tokens)", "avg(int(score > base_score))"
    ).first()
    assert gain_per_token > 0.05 and improved_fraction > 0.9
