"""Quality scores from a logistic regression over hashed word n-grams."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from linepulse.llm.arrays import TextBuffer
from linepulse.llm.ftrl import (
    MAX_EXAMPLES,
    THRESHOLD,
    FtrlSettings,
    LinearClassifier,
    fit_ftrl,
    sample_labelled_examples,
)
from linepulse.llm.sparse import SparseRows
from linepulse.llm.words import PUNCTUATION_SPLIT_TABLE, Words

SETTINGS = FtrlSettings(alpha=2.0, beta=0.1, l1=0.2)


@dataclass(frozen=True)
class FrequencyFeatures:
    """Hashed n-gram features, scaled as sqrt(count / word count) so that long and short texts are comparable.

    Runs of punctuation count as words. Column 0 is the intercept, and column n holds the fraction of n-grams that
    duplicate an earlier one in the text, so that repetitive text is detected regardless of what it repeats.
    """

    bits: int = 22
    longest: int = 3

    def __call__(self, texts: TextBuffer) -> SparseRows:
        words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
        num_reserved = self.longest + 1
        all_rows = np.arange(len(texts))
        rows = [np.repeat(all_rows, num_reserved)]
        columns = [np.tile(np.arange(num_reserved, dtype=np.uint64), len(texts))]
        reserved_features = [np.ones(len(texts))]
        for n in range(1, num_reserved):
            row_idx, hashes = words.grams(range(n))
            rows.append(row_idx)
            columns.append(np.maximum(hashes >> 64 - self.bits, num_reserved))
            ngram_counts = np.maximum(words.counts - n + 1, 0)
            distinct_counts = SparseRows.counting(
                row_idx, columns[-1], len(texts), self.bits
            ).lengths
            reserved_features.append(
                (ngram_counts - distinct_counts) / np.maximum(ngram_counts, 1)
            )
        counts = SparseRows.counting(
            np.concatenate(rows), np.concatenate(columns), len(texts), self.bits
        )
        values = np.sqrt(
            counts.values
            / np.repeat(np.maximum(words.counts, 1).astype(np.float32), counts.lengths)
        )
        for column, feature in enumerate(reserved_features):
            values[counts.offsets[:-1] + column] = feature
        return replace(counts, values=values)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = SETTINGS,
    max_examples: int = MAX_EXAMPLES,
) -> LinearClassifier:
    """Train a classifier for `labels.quality` on the full text of up to roughly `max_examples` labelled `docs`.

    Rows with a null id or label are skipped, null text is treated as empty, and other columns are ignored. With no
    training examples, every score is 0.5.
    """
    return fit_ftrl(
        sample_labelled_examples(docs, labels, "quality", max_examples),
        FrequencyFeatures(),
        settings,
    )


def filter_by_quality_score(
    docs: DataFrame, model: LinearClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least `threshold`, preserving all input columns regardless of name."""
    nested = docs.select(struct("*").alias("row"), "text")
    return model.score(nested).where(col("score") >= threshold).select("row.*")
