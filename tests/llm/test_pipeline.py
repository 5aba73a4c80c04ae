"""End-to-end tests for the document-to-sequence pipeline, with one synthetic case per stage."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linepulse.llm.tokenization import DEFAULT_TOKENIZER
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts, labels, benchmark_texts) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    documents(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    documents(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    documents(
        spark, list(enumerate(benchmark_texts)), "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_output_sequences_reflect_every_stage(spark, tmp_path):
    rng = random.Random(21)
    clean = {i: generate_text(rng, 100) for i in range(60)}
    low_quality = {
        100 + i: generate_text(rng, 50).replace(" ", "$$$ ") for i in range(30)
    }
    benchmark_text = generate_text(rng, 30)
    unique_text = generate_text(rng, 60)
    stage_cases = {
        200: clean[1],
        201: f"{clean[2]} te",
        202: f"{unique_text}.{clean[3][:300]}",
        203: f"{generate_text(rng, 60)} {benchmark_text}",
    }
    stage_cases[204] = clean[4][100:300]
    labels = [(i, 1) for i in range(40)] + [(100 + i, 0) for i in range(20)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        (clean | low_quality | stage_cases).items(),
        labels,
        [benchmark_text],
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    texts = {}
    for sequence in corpus_pipeline.run(spark, data_dir).collect():
        ids = sequence.token_ids
        for doc_id, length in zip(sequence.doc_ids, sequence.piece_lengths):
            texts[doc_id], ids = tokenizer.decode(ids[: length - 1]), ids[length:]
    assert texts == clean | {202: f"{unique_text}."}


@pytest.mark.parametrize(
    "texts",
    [[], [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "ru"), (9, "so " + "y" * 60)]],
)
def test_stages_preserve_schema_for_empty_and_edge_case_input(spark, tmp_path, texts):
    data_dir = write_corpus(spark, tmp_path, texts, [], [None])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema = docs_df.schema
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.schema == schema
    expected = dict(enumerate(EDGE_CASE_TEXTS)) | {9: "so "} if texts else {}
    assert [
        (row.doc_id, row.text, row.n_chars, row.others)
        for row in sorted(docs_df.collect())
    ] == [
        (doc_id, text, text and len(text) or None, "extra")
        for doc_id, text in expected.items()
    ]
    sequences = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    assert {doc_id for sequence in sequences for doc_id in sequence.doc_ids} == set(
        expected
    )
