"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Quality filtering runs first because it is the cheapest. Document
deduplication runs before passage deduplication, so that duplicate documents don't survive as fragments.
Decontamination runs after both, so that it checks the text that will actually be used for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from linepulse.llm.decontamination import drop_contaminated
from linepulse.llm.frames import store, materialize_result
from linepulse.llm.near_duplicates import drop_near_duplicates
from linepulse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from linepulse.llm.quality import fit_quality, filter_by_quality_score
from linepulse.llm.queries import read_corpus_table
from linepulse.llm.repeats import remove_repeats


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels`. Keep all documents if there are no labels."""
    return filter_by_quality_score(
        docs, fit_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, one row per ID. Drop null IDs and keep empty texts."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document and update `n_chars`. Drop documents emptied by the removal."""
    metadata = struct("*").dropFields("text").alias("others")
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", length("text").alias("length_before"), metadata)
    )
    is_shortened = coalesce(length("text") < col("length_before"), lit(False))
    n_chars = when(is_shortened, length("text").cast("long")).otherwise(
        col("others.n_chars")
    )
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    columns = (
        updated_columns.get(name, col("others")[name]).alias(name)
        for name in docs.columns
    )
    return deduped_df.where(~(is_shortened & (col("text") == ""))).select(*columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of up to 2048 tokens. Empty text yields only the end token."""
    return assemble_sequences(pack_pieces(tokenize_and_split(docs)))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""

    def apply_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            docs = store(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_result(spark, apply_stages)
