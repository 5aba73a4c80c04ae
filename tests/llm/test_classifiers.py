"""Test the language, toxicity and quality classifiers against reference implementations and held-out documents."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from linepulse.llm import queries
from linepulse.llm.arrays import TextBuffer
from linepulse.llm.ftrl import (
    FtrlSettings,
    FtrlOptimizer,
    fit_ftrl,
    sample_labelled_examples,
)
from linepulse.llm.language_id import (
    Landmarks,
    LanguageClassifier,
    fit_language_classifier,
)
from linepulse.llm.quality import (
    FrequencyFeatures,
    fit_quality,
    filter_by_quality_score,
)
from linepulse.llm.toxicity import SETTINGS, PresenceFeatures, fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
DOCS_WITH_LANG_SCHEMA = "doc_id long, text string, lang string"


def test_ngram_kernel_and_folded_weights_match_reference():
    def extract_ngrams(text):
        data = f" {text.lower()} ".encode()
        return {data[i : i + n] for n in range(1, 5) for i in range(len(data) - n + 1)}

    texts = ["Kalo miru kalo", "ZÖschung ei", "kalo ei", "a"]
    landmarks = Landmarks.of(pa.chunked_array([texts[:2]]))
    expected = [
        [
            len(extract_ngrams(a) & extract_ngrams(b))
            / math.sqrt(len(extract_ngrams(a)) * len(extract_ngrams(b)))
            for b in texts[:2]
        ]
        for a in texts
    ]
    np.testing.assert_allclose(landmarks.kernel(pa.array(texts)), expected)
    coefficients = np.array([[1.0, -2.0], [0.5, 3.0]])
    model = LanguageClassifier(
        ["aa", "bb"], landmarks.grams, landmarks.fold(coefficients)
    )
    np.testing.assert_allclose(
        model.regress(pa.array(texts)), expected @ coefficients, atol=1e-5
    )


def test_predicts_languages_and_marks_texts_without_letters_undetermined(spark):
    rng, languages = random.Random(1), list(SYLLABLES)
    train_rows = [
        (i, generate_text(rng, 30, languages[i % 3]), languages[i % 3])
        for i in range(90)
    ]
    train_rows += [
        train_rows[0],
        (None, "kalo", "aa"),
        (91, None, "dd"),
        (92, "12 34", "dd"),
        (93, "kalo", None),
    ]
    model = fit_language_classifier(
        documents(spark, train_rows, DOCS_WITH_LANG_SCHEMA),
        examples_per_language=20,
        landmark_count=24,
    )
    test_rows = [(i, generate_text(rng, 8, languages[i % 3])) for i in range(30)]
    test_rows += [
        (30, generate_text(rng, 300, "aa") + " " + generate_text(rng, 60_000, "bb")),
        (31, "Ñ"),
    ]
    test_rows += [
        (40 + i, text) for i, text in enumerate([None, "", "12 + 3 = 15", "😀"])
    ]
    predictions = collect_by_id(model.predict(documents(spark, test_rows)))
    assert model.languages == languages
    assert [predictions[i].lang_pred for i in range(32)] == [
        *languages * 10,
        "bb",
        "cc",
    ]
    assert all(1 / 3 <= predictions[i].score <= 1 for i in range(32))
    assert {
        (predictions[i].lang_pred, predictions[i].score) for i in range(40, 44)
    } == {("und", 0.0)}


def test_language_is_undetermined_without_training_data(spark):
    empty_df = documents(spark, [], DOCS_WITH_LANG_SCHEMA)
    model = fit_language_classifier(empty_df)
    assert model.predict(empty_df).collect() == []
    assert [
        row.lang_pred
        for row in model.predict(documents(spark, [(None, "kalo")] * 2)).collect()
    ] == ["und"] * 2


def test_ftrl_optimizer_matches_published_update_rule():
    settings = FtrlSettings(alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    rng = random.Random(2)
    optimizer = FtrlOptimizer(4, settings)
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i):
        return (
            0.0
            if abs(z[i]) <= 0.3
            else -(z[i] - math.copysign(0.3, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for _ in range(200):
        vector = {i: rng.random() for i in rng.sample(range(16), 4)}
        label = int(3 in vector)
        optimizer.learn(
            np.array(list(vector)), np.array(list(vector.values()), np.float32), label
        )
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in vector.items())))
            - label
        )
        for i, x in vector.items():
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += (error * x) ** 2
    weights = settings.weights(optimizer.z, optimizer.root_n)
    np.testing.assert_allclose(
        weights, [compute_weight(i) for i in range(16)], atol=1e-4
    )
    resumed = FtrlOptimizer(4, settings)
    resumed.resume(np.arange(16), weights, optimizer.root_n)
    np.testing.assert_allclose(
        settings.weights(resumed.z, resumed.root_n), weights, atol=1e-5
    )


@pytest.mark.parametrize("features", [PresenceFeatures(), FrequencyFeatures()])
def test_batch_features_match_single_text_features(features):
    texts = [
        (text or "").encode()
        for text in ["Kalo, mi! ru", *EDGE_CASE_TEXTS, "te te te te"]
    ]
    for text, (columns, values) in zip(
        texts, features(TextBuffer.of(texts)), strict=True
    ):
        ((single_columns, single_values),) = features(TextBuffer.of([text]))
        assert (
            columns.tolist() == single_columns.tolist()
            and values.tolist() == single_values.tolist()
        )


def test_sharded_training_learns_toxic_words_and_skip_grams_with_sparse_weights(spark):
    rng = random.Random(3)
    # The toxic terms are synthetic: one word, and two harmless words that are toxic only with one word between them.
    endings = [
        lambda: "grobnik",
        lambda: f"zib {generate_text(rng, 1)} zab",
        lambda: "zab zib",
        lambda: "zib zab",
    ]
    rows = [(i, f"{generate_text(rng, 20)} {endings[i % 4]()}") for i in range(2400)]
    labels_df = documents(
        spark,
        [(i, None, int(i % 4 < 2)) for i in range(2000)] + [(None, 1, 1), (0, 1, 1)],
        LABELS_SCHEMA,
    )
    examples_df = sample_labelled_examples(documents(spark, rows), labels_df, "toxic")
    model = fit_ftrl(examples_df, PresenceFeatures(), SETTINGS, shard_bytes=150_000)
    predictions = collect_by_id(
        model.score(
            documents(spark, [*rows[2000:], (-1, "kalo " * 100_000 + "Grobnik!")])
        )
    )
    assert all(predictions[i].predicted == int(i % 4 < 2) for i in range(2000, 2400))
    assert predictions[-1].predicted == 1 and len(model.weights) < 300
    assert (
        150
        < sample_labelled_examples(
            documents(spark, rows), labels_df, "toxic", max_examples=200
        ).count()
        < 250
    )


def test_detects_unseen_inflections_of_toxic_word(spark):
    rng = random.Random(23)
    # The toxic word and its suffixes are synthetic.
    train_rows = [
        (i, f"{generate_text(rng, 20)} {f'grobnik{generate_text(rng, 1)}' * (i % 2)}")
        for i in range(400)
    ]
    model = fit_toxicity(
        documents(spark, train_rows),
        documents(spark, [(i, None, i % 2) for i in range(400)], LABELS_SCHEMA),
    )
    test_rows = [
        (
            i,
            f"{generate_text(rng, 20)} {'Grobnik' * (i % 2)}{generate_text(rng, 1, 'bb')}",
        )
        for i in range(40)
    ]
    assert all(
        row.predicted == row.doc_id % 2
        for row in model.score(documents(spark, test_rows)).collect()
    )


def test_quality_filter_drops_noisy_and_repetitive_texts_and_preserves_other_rows(
    spark,
):
    rng = random.Random(4)
    text_factories = [lambda: generate_text(rng, 40)] * 3
    text_factories += [
        lambda: generate_text(rng, 40).replace(" ", "### "),
        lambda: f"{generate_text(rng, 2)} " * 20,
    ]
    docs_df = documents(spark, [(i, text_factories[i % 5]()) for i in range(400)])
    model = fit_quality(
        docs_df,
        documents(
            spark, [(i, int(i % 5 < 3), None) for i in range(300)], LABELS_SCHEMA
        ),
    )
    assert sorted(filter_by_quality_score(docs_df, model).collect()) == sorted(
        docs_df.where("doc_id % 5 < 3").collect()
    )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_scores_every_edge_case_row_and_defaults_to_one_half_without_labels(spark, fit):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "x")]
    docs_df = documents(spark, rows)
    empty_labels_df = documents(spark, [], LABELS_SCHEMA)
    scores = (
        fit(
            docs_df,
            documents(spark, [(i, i % 2, i % 2) for i in range(9)], LABELS_SCHEMA),
        )
        .score(docs_df)
        .collect()
    )
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if not row.text}) == 1
    untrained_model = fit(docs_df, empty_labels_df)
    assert {
        (row.score, row.predicted) for row in untrained_model.score(docs_df).collect()
    } == {(0.5, 1)}
    assert untrained_model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "job, table, agrees, accuracy",
    [
        (queries.document_languages, "documents", "lang = lang_pred", 0.99),
        (queries.toxicity_scores, "labels", "toxic = predicted", 0.96),
        (queries.quality_scores, "labels", "quality = predicted", 0.98),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, large_dir, job, table, agrees, accuracy
):
    eval_df = (
        job(spark, large_dir)
        .where("held_out")
        .join(queries.read_corpus_table(spark, large_dir, table), "doc_id")
    )
    assert eval_df.selectExpr(f"avg(int({agrees}))").first()[0] >= accuracy


def test_held_out_toxicity_recall_and_false_positive_rate_meet_thresholds(
    spark, large_dir
):
    held_out_df = queries.toxicity_scores(spark, large_dir).where("held_out")
    eval_df = held_out_df.join(
        queries.read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(eval_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01
