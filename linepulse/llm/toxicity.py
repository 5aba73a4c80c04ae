"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from linepulse.llm.arrays import TextBuffer
from linepulse.llm.ftrl import (
    MAX_EXAMPLES,
    FtrlSettings,
    LinearClassifier,
    fit_ftrl,
    sample_labelled_examples,
)
from linepulse.llm.sparse import SparseRows
from linepulse.llm.words import PUNCTUATION_SPLIT_TABLE, Words

SETTINGS = FtrlSettings(alpha=1.0, beta=1.0, l1=4.0, rounds=3, epochs=4)


@dataclass(frozen=True)
class PresenceFeatures:
    """Hashed word and n-gram features without length normalization, so a long text doesn't dilute a single insult.

    Each word also emits stems (prefixes of `stem_sizes` bytes) so that the model generalizes across inflections.
    Unigrams and stems hash into the lower half of the columns, with the intercept in column 0. The n-grams and
    skip-grams in `groups` hash into the upper half and are scaled by `group_value`, because they are far more numerous
    and individually less informative. Feature values grow with the square root of the count, with counts capped at
    `saturation`, which distinguishes a passing mention from abuse.
    """

    bits: int = 22
    stem_sizes: tuple[int, ...] = (4, 5, 6, 7)
    groups: tuple[tuple[int, ...], ...] = ((0, 1), (0, 2), (0, 3))
    group_value: float = 0.3
    saturation: int = 3

    def __call__(self, texts: TextBuffer) -> SparseRows:
        words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
        half_dim = 1 << self.bits - 1
        unigrams = [words.grams((0,)), *words.stems(self.stem_sizes)]
        ngrams = map(words.grams, self.groups)
        rows = [np.arange(len(texts))]
        columns = [np.zeros(len(texts), np.uint64)]
        for column_offset, features in ((0, unigrams), (half_dim, ngrams)):
            for row_idx, hashes in features:
                rows.append(row_idx)
                columns.append((hashes & half_dim - 1) + column_offset)
        counts = SparseRows.counting(
            np.concatenate(rows), np.concatenate(columns), len(texts), self.bits
        )
        scale = np.where(
            counts.columns < half_dim, np.float32(1), np.float32(self.group_value)
        )
        return replace(
            counts, values=scale * np.sqrt(np.minimum(counts.values, self.saturation))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = SETTINGS,
    max_examples: int = MAX_EXAMPLES,
) -> LinearClassifier:
    """Train a classifier for `labels.toxic` on the full text of up to roughly `max_examples` labelled `docs`.

    Rows with a null id or label are skipped, null text is treated as empty, and other columns are ignored. With no
    training examples, every score is 0.5.
    """
    return fit_ftrl(
        sample_labelled_examples(docs, labels, "toxic", max_examples),
        PresenceFeatures(),
        settings,
    )
