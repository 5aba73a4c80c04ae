"""Exact corpus token counts, computed from a histogram of document lengths.

The corpus is tokenized once and aggregated to a document count per length. A corpus of T tokens has fewer than
sqrt(2T) + 1 distinct lengths, and all other statistics are derived from suffix sums over them without another scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from linepulse.llm.arrays import iter_text_slices
from linepulse.llm.frames import store
from linepulse.llm.tokenization import (
    ENCODE_BYTES,
    ENCODE_ROWS,
    broadcast_tokenizer,
    encoder_for,
)
from linepulse.operators.ranking import with_running_totals


def compute_length_histogram(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per distinct length `n_tokens` of `text`, tokenized without truncation or added special tokens.

    - `n_docs` counts documents of this length.
    - `docs_at_least` and `tokens_at_least` count documents of at least this length and their tokens.
    - `truncated_tokens` is the number of tokens left if every document is truncated to this length.
    - `quantile` is the fraction of documents of at most this length.
    - `total_docs` and `total_tokens` are the same in every row.

    All rows are counted, including duplicates, and null text has length 0. Other columns are ignored. Empty input
    produces an empty result.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = encoder_for(tokenizer_broadcast.value)
            for _, texts in iter_text_slices(batch["text"], ENCODE_BYTES, ENCODE_ROWS):
                lengths, counts = np.unique(
                    np.diff(encoder.encode(texts)[1]), return_counts=True
                )
                yield pa.record_batch({"n_tokens": lengths, "n_docs": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_lengths, "n_tokens long, n_docs long"
    )
    counts = partial_counts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    counts = store(
        counts.selectExpr(
            "*", "n_tokens * n_docs AS tokens", "-n_tokens AS longest_first"
        )
    )
    return with_running_totals(
        counts, [], ["longest_first"], ["n_docs", "tokens"]
    ).selectExpr(
        "n_tokens",
        "n_docs",
        "n_docs_so_far AS docs_at_least",
        "tokens_so_far AS tokens_at_least",
        "tokens_total - tokens_so_far + n_tokens * n_docs_so_far AS truncated_tokens",
        "(n_docs_total - n_docs_so_far + n_docs) / n_docs_total AS quantile",
        "n_docs_total AS total_docs",
        "tokens_total AS total_tokens",
    )


def compute_truncation_stats(
    histogram: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """Return the truncated document count (`docs_cut`), `tokens_kept` and `tokens_lost` for each `context_limit`."""

    def build_stats_struct(limit: int) -> Column:
        num_docs, num_tokens = (
            coalesce(F.max(when(col("n_tokens") > limit, col(name))), lit(0))
            for name in ("docs_at_least", "tokens_at_least")
        )
        tokens_lost = num_tokens - limit * num_docs
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            num_docs.alias("docs_cut"),
            (coalesce(F.max("total_tokens"), lit(0)) - tokens_lost).alias(
                "tokens_kept"
            ),
            tokens_lost.alias("tokens_lost"),
        )

    return histogram.agg(
        array(*map(build_stats_struct, context_limits)).alias("answers")
    ).select(inline("answers"))


def compute_length_quantiles(
    histogram: DataFrame, levels: Sequence[float]
) -> DataFrame:
    """For each `level`, return the smallest `n_tokens` covering that fraction of documents, or null if there are none."""

    def build_quantile_struct(level: float) -> Column:
        meets_level = expr("total_docs - docs_at_least + n_docs") >= lit(
            Decimal(str(level))
        ) * col("total_docs")
        return struct(
            lit(float(level)).alias("level"),
            F.min(when(meets_level, col("n_tokens"))).alias("n_tokens"),
        )

    return histogram.agg(
        array(*map(build_quantile_struct, levels)).alias("answers")
    ).select(inline("answers"))
