"""Jobs that run the corpus operators on a directory of Parquet tables, with production settings.

Models are trained on most of the documents and score all of them. `held_out` flags the documents excluded from
training, so that they can be used for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from linepulse.llm.decontamination import find_leaks
from linepulse.llm.language_id import fit_language_classifier
from linepulse.llm.language_model import fit_language_model
from linepulse.llm.near_duplicates import find_near_duplicate_groups
from linepulse.llm.nearest_neighbours import build_index, search_index
from linepulse.llm.packing import tokenize_and_split, pack_pieces
from linepulse.llm.quality import fit_quality
from linepulse.llm.repeats import strip_repeated_spans
from linepulse.llm.token_counts import compute_length_histogram
from linepulse.llm.toxicity import fit_toxicity
from linepulse.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to `fold`, based on the CRC-32 of its id as a string."""
    return (crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 4)
    return (
        fit_language_classifier(docs.where(~held_out))
        .predict(docs)
        .select("doc_id", held_out, "lang_pred", "score")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return model.score(docs).select("doc_id", held_out, "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high-quality text."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return model.score(docs).select("doc_id", held_out, "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, allowing up to 10% of the item to be edited."""
    return find_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack 2048-token sequences, returning each piece's placement and a checksum instead of its token ids."""
    pieces = tokenize_and_split(read_corpus_table(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20, excluding the vector itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.where("vec_id % 20 = 0"), k=20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a language model of the corpus and under its unigram baseline."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 7)
    scores = fit_language_model(docs.where(~held_out)).score(docs)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the totals retained at each context length limit."""
    return compute_length_histogram(read_corpus_table(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 over their five-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), threshold=0.85
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, and report per-document counts and a result checksum."""
    return strip_repeated_spans(
        read_corpus_table(spark, data_dir), min_length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(starts)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


JOBS = {
    job.__name__: job
    for job in (
        document_languages,
        toxicity_scores,
        quality_scores,
        benchmark_leaks,
        packed_pieces,
        embedding_neighbours,
        language_model_scores,
        token_length_histogram,
        near_duplicate_components,
        repeated_passage_removal,
    )
}
