"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel (Ionescu et al., "Can characters reveal your native language?",
2014): the number of distinct byte n-grams, up to a maximum length, that two texts share, normalized so that
self-similarity is 1. The Nystroem method approximates the kernel matrix from each text's kernel values against a few
landmark texts, which reduces training to one small one-vs-rest ridge regression per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, create_map, lit

from linepulse.llm.arrays import (
    TextBuffer,
    flatten_list_column,
    parent_indices,
    iter_text_slices,
)
from linepulse.llm.frames import lottery, ship_library, store
from linepulse.llm.sparse import SparseRows
from linepulse.storage.scratch import short_lived_scratch

UNDETERMINED = "und"
MAX_NGRAM_BYTES = 4
NGRAM_HASH_BITS = 21
_LETTER = r"\p{L}"
_SLICE_BYTES = 1 << 18
# The 32-bit golden-ratio multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = 0x9E3779B1


def extract_ngrams(texts: TextBuffer) -> SparseRows:
    """Extract hashed n-grams of 1 to `MAX_NGRAM_BYTES` bytes from each text in a slice, chunking long texts."""
    if len(texts.data) <= _SLICE_BYTES:
        return _extract_ngrams_batch(texts)
    presence = np.zeros((len(texts), 1 << NGRAM_HASH_BITS), bool)
    for start in range(0, len(texts.data), _SLICE_BYTES):
        chunk = texts.data[start : start + _SLICE_BYTES + MAX_NGRAM_BYTES]
        chunk_ngrams = _extract_ngrams_batch(
            TextBuffer(chunk, (texts.offsets - start).clip(0, len(chunk)))
        )
        presence[parent_indices(chunk_ngrams.lengths), chunk_ngrams.columns] = True
    return SparseRows.counting(*np.nonzero(presence), len(texts), NGRAM_HASH_BITS)


def _extract_ngrams_batch(texts: TextBuffer) -> SparseRows:
    data = np.frombuffer(texts.data, np.uint8)
    row_ids = parent_indices(texts.lengths).astype(np.uint32)
    rows, ngrams = [], []
    rolling_hash = np.ones(len(data), np.uint32)
    for offset in range(MAX_NGRAM_BYTES):
        count = max(len(data) - offset, 0)
        rolling_hash = (
            (rolling_hash ^ rolling_hash >> 15)[:count] + data[offset:]
        ) * _HASH_MULTIPLIER
        same_row = row_ids[:count] == row_ids[offset:]
        rows.append(row_ids[:count][same_row])
        ngrams.append(rolling_hash[same_row] >> 32 - NGRAM_HASH_BITS)
    return SparseRows.counting(
        np.concatenate(rows), np.concatenate(ngrams), len(texts), NGRAM_HASH_BITS
    )


def _lowercase_and_pad(
    column: pa.Array | pa.ChunkedArray,
) -> pa.Array | pa.ChunkedArray:
    """Lowercase each text and pad it with spaces, so that the first and last words also have word boundaries."""
    return pc.binary_join_element_wise(
        "", pc.utf8_lower(column.cast(pa.string()).fill_null("")), "", " "
    )


@dataclass(frozen=True)
class Landmarks:
    """Landmark texts stored as a bit-packed n-gram presence matrix.

    Bit l of `holds[g]` is set if landmark l contains the n-gram `grams[g]`. `norms[l]` is the square root of that
    landmark's distinct n-gram count.
    """

    grams: np.ndarray
    holds: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> Landmarks:
        ngram_sets = [
            ngrams
            for _, texts in iter_text_slices(_lowercase_and_pad(column), _SLICE_BYTES)
            for ngrams, _ in extract_ngrams(texts)
        ]
        ngrams, ngram_indices = np.unique(
            np.concatenate(ngram_sets), return_inverse=True
        )
        sizes = np.array([len(ngram_set) for ngram_set in ngram_sets])
        landmark_ids = parent_indices(sizes)
        presence = np.zeros((len(ngrams), len(ngram_sets) // 8 + 1), np.uint8)
        np.bitwise_or.at(
            presence,
            (ngram_indices, landmark_ids // 8),
            (128 >> landmark_ids % 8).astype(np.uint8),
        )
        return cls(ngrams, presence, np.sqrt(sizes))

    def kernel(self, column: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        ngram_lookup = _build_ngram_lookup(self.grams)
        values = np.zeros((len(column), len(self.norms)))
        for row_slice, texts in iter_text_slices(
            _lowercase_and_pad(column), _SLICE_BYTES
        ):
            for row, (ngrams, _) in enumerate(extract_ngrams(texts), row_slice.start):
                ngram_indices = ngram_lookup[ngrams]
                presence = np.unpackbits(
                    self.holds[ngram_indices[ngram_indices >= 0]],
                    axis=1,
                    count=len(self.norms),
                )
                values[row] = presence.sum(axis=0, dtype=np.int32) / np.sqrt(
                    len(ngrams)
                )
        return values / self.norms

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark `coefficients` to per-n-gram weights, which are equivalent as the kernel is bilinear."""
        weights = np.zeros((len(self.grams), coefficients.shape[1]))
        for landmark_id, scaled_coefficients in enumerate(
            coefficients / self.norms[:, None]
        ):
            weights[
                self.holds[:, landmark_id // 8] & (128 >> landmark_id % 8) > 0
            ] += scaled_coefficients
        return weights.astype(np.float32)


def _build_ngram_lookup(ngrams: np.ndarray) -> np.ndarray:
    """Build a lookup table from every possible n-gram hash to its index in `ngrams`, or -1 if absent."""
    lookup = np.full(1 << NGRAM_HASH_BITS, -1, np.int32)
    lookup[ngrams] = np.arange(len(ngrams))
    return lookup


@dataclass(frozen=True)
class LanguageClassifier:
    """A one-vs-rest linear classifier, where `weights[g, k]` is the weight of n-gram `grams[g]` for `languages[k]`."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` (the language of the full `text`) and `score` (its share of the positive regression outputs).

        Text that is null or has no letters gets 'und' and a score of 0, as does all text if the model is empty. Ties
        are broken by language name. Rows are scored independently, and existing output columns are overwritten.
        """
        ship_library(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("lang_pred string, score double")
        def identify_language(column: pa.Array) -> pa.Array:
            return broadcast_model.value.identify(column)

        prediction = identify_language("text")
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def regress(self, column: pa.Array) -> np.ndarray:
        """Compute regression outputs per text and language by multiplying the presence matrix by the weights."""
        ngram_lookup = _build_ngram_lookup(self.grams)
        weights = np.vstack([self.weights, np.zeros(len(self.languages), np.float32)])
        outputs = np.zeros((len(column), len(self.languages)))
        for row_slice, texts in iter_text_slices(
            _lowercase_and_pad(column),
            _SLICE_BYTES * 16 // max(len(self.languages), 16),
        ):
            presence = extract_ngrams(texts)
            dot_products = presence.row_sums(
                weights.take(ngram_lookup[presence.columns], axis=0)
            )
            outputs[row_slice] = dot_products / np.sqrt(presence.lengths)[:, None]
        return outputs

    def identify(self, column: pa.Array) -> pa.StructArray:
        lang_ids = np.full(len(column), len(self.languages))
        scores = np.zeros(len(column))
        has_letter = (
            pc.match_substring_regex(column, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages:
            outputs = self.regress(column.filter(has_letter))
            clipped = outputs.clip(min=1e-12)
            lang_ids[has_letter], scores[has_letter] = outputs.argmax(
                axis=1
            ), clipped.max(axis=1) / clipped.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_classifier(
    docs: DataFrame,
    examples_per_language: int = 4000,
    landmark_count: int = 400,
    reg_param: float = 1e-3,
) -> LanguageClassifier:
    """Train a classifier to predict `lang` from the full `text`.

    Uses a deterministic stratified sample of up to about `examples_per_language` rows per language. The
    `landmark_count` landmarks are split evenly across languages, with at least two each. Rows with a null language or
    no letters are dropped, and the sample is deduplicated. The normal equations are aggregated on the executors, so the
    driver only collects the landmarks and a matrix whose size is quadratic in their count.
    """
    spark = docs.sparkSession
    ship_library(spark)
    labelled = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL")
    lang_counts = dict(labelled.groupBy("lang").count().collect())
    fractions = [
        lit(value)
        for lang, count in lang_counts.items()
        for value in (lang, examples_per_language / count)
    ]
    hashed = labelled.withColumn("draw", lottery("doc_id", "text"))
    fraction = create_map(*fractions).cast("map<string, double>")[col("lang")]
    with short_lived_scratch():
        filtered = hashed.where((col("draw") < fraction) & col("text").rlike(_LETTER))
        sample = store(filtered.distinct())
        row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        is_landmark = col("turn") <= max(landmark_count // max(len(lang_counts), 1), 2)
        landmark_rows = (
            sample.withColumn("turn", row_number)
            .where(is_landmark)
            .toArrow()
            .sort_by("draw")
        )
        languages = sorted(set(landmark_rows["lang"].to_pylist()))
        if not languages:
            return LanguageClassifier(
                [], np.zeros(0, np.int32), np.zeros((0, 0), np.float32)
            )
        landmarks = Landmarks.of(landmark_rows["text"])
        gram_matrix, moments = np.hsplit(
            _compute_normal_equations(sample, landmarks, languages),
            [len(landmark_rows)],
        )
    penalty = reg_param * landmarks.kernel(landmark_rows["text"])
    coefficients = np.linalg.lstsq(gram_matrix + penalty, moments, rcond=None)[0]
    return LanguageClassifier(languages, landmarks.grams, landmarks.fold(coefficients))


def _compute_normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute K^T [K Y], where K is the sample-by-landmark kernel matrix and Y holds the one-hot language labels."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(landmarks)
    num_landmarks = len(landmarks.norms)
    shape = (num_landmarks, num_landmarks + len(languages))

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            kernel = broadcast_landmarks.value.kernel(batch["text"])
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            total += kernel.T @ np.hstack([kernel, targets])
        if total.any():
            yield pa.record_batch(
                {"landmark": np.arange(num_landmarks), "sums": pa.array(list(total))}
            )

    def merge(partial_sums: pa.Table) -> pa.Table:
        sums = (
            flatten_list_column(partial_sums, "sums")
            .reshape(len(partial_sums), -1)
            .sum(axis=0)
        )
        return pa.table({"landmark": partial_sums["landmark"][:1], "sums": [sums]})

    schema = "landmark long, sums array<double>"
    df = (
        sample.select("text", "lang")
        .mapInArrow(accumulate, schema)
        .groupBy("landmark")
        .applyInArrow(merge, schema)
    )
    return flatten_list_column(df.toArrow().sort_by("landmark"), "sums").reshape(shape)
