"""Score documents with a maximum-entropy language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended. Exact token counts are kept
in a vocabulary table that grows with the corpus and is never broadcast. The `maxent` model predicts each token from
hashes of the actual preceding words. Each common word has its own outcome. Any other word is predicted through its
hash class, whose probability is split among its words in proportion to their add-one smoothed counts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    length,
    log10,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from linepulse.llm.arrays import (
    TextBuffer,
    build_list_array,
    lengths_to_offsets,
    parent_indices,
    iter_text_slices,
)
from linepulse.llm.frames import compute_num_buckets, hash_bucket, ship_library, store
from linepulse.llm.maxent import BRANCHING_FACTOR, MaxEnt, WordClasses, hash_contexts
from linepulse.llm.side_tables import SideTable
from linepulse.llm.words import WordIndex, Words
from linepulse.operators.joins import lookup_join
from linepulse.storage.scratch import create_scratch_folder, short_lived_scratch

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = b""
MAX_COMMON_WORD_LENGTH = 64
TASKS_PER_TEAM = 1 << 10
# Each task's update is as large as the weights, so amortize it over many tokens.
TOKENS_PER_TASK = 1 << 22
_SLICE_BYTES = 4 << 20
_SLICE_ROWS = 1 << 16
_BLOCK_ROWS = 1 << 10
# Transfer weights in chunks of this many rows so that no process holds a second full copy.
_PIECE_ROWS = _BLOCK_ROWS << 8
_UPDATES_PER_BATCH = 32
_WEIGHTS_SCHEMA = "first_row long, seen binary, weights binary"
_UPDATE_SCHEMA = "first_row long, tasks long, seen binary, change binary"
_UPDATE_ARROW_SCHEMA = pa.schema(
    {
        "first_row": pa.int64(),
        "tasks": pa.int64(),
        "seen": pa.binary(),
        "change": pa.binary(),
    }
)
_FLOAT16_LOOKUP = (
    np.arange(1 << 16, dtype=np.uint16).view(np.float16).astype(np.float32)
)


@dataclass(frozen=True)
class Tokens:
    """A batch of tokenized texts, with the token count of each text in `lengths`.

    `index` holds each token's index in the common words, or the number of common words if the token is `rare`.
    """

    index: np.ndarray
    lengths: np.ndarray
    rare: pa.Array
    outcomes: np.ndarray
    contexts: np.ndarray


@dataclass(frozen=True)
class CommonWords:
    """The end-of-text token and the most frequent words, with their counts.

    The first `predicted` words each have their own outcome. The rest are hashed into `hash_classes` extra outcomes.
    """

    words: pa.Array
    counts: np.ndarray
    predicted: int
    hash_classes: int

    def look_up(self, texts: TextBuffer) -> Tokens:
        tokenized = Words.of(texts)
        words = tokenized.to_arrow()
        end_offsets = lengths_to_offsets(tokenized.counts)[1:]
        lengths = tokenized.counts + 1
        word_ids = self._index.find(words, tokenized.hashes)
        hashes = np.insert(tokenized.hashes, end_offsets, 0)
        del tokenized
        token_ids = np.insert(word_ids, end_offsets, 0)
        rare_words = words.take(np.flatnonzero(word_ids == len(self.words)))
        outcomes = token_ids.astype(np.int64)
        hashed_idx = np.flatnonzero(token_ids >= self.predicted)
        outcomes[hashed_idx] = self.predicted + _hash_class(
            hashes[hashed_idx], self.hash_classes
        )
        return Tokens(
            token_ids, lengths, rare_words, outcomes, hash_contexts(hashes, lengths)
        )

    @cached_property
    def _index(self) -> WordIndex:
        return WordIndex.of(self.words)


@dataclass(frozen=True)
class _BroadcastModel:
    """Model state distributed to Spark tasks.

    `head` holds the state that is fixed during training: common words, outcome counts, word classes and table bits.
    `blocks` holds the weights (float16) and example counts (float32) of each trained block of rows.
    """

    head: Broadcast
    blocks: SideTable

    def receive(self) -> tuple[CommonWords, np.ndarray, MaxEnt]:
        """Load a task-local copy of the common words, the outcome counts and the model, with float32 weights."""
        common_words, outcome_counts, classes, table_bits = _deserialize_broadcast(
            self.head
        )
        maxent = MaxEnt.untrained(classes, table_bits)
        for first_row, weights in self._stored("weights", np.float16):
            _to_float32(
                weights, maxent.weights[first_row : first_row + _BLOCK_ROWS].ravel()
            )
        return common_words, outcome_counts, maxent

    def experience(self, rows: int) -> np.ndarray:
        """Return the number of training examples seen by each of the model's `rows` weight rows."""
        seen = np.zeros(rows, np.float32)
        for first_row, example_counts in self._stored("seen", np.float32):
            seen[first_row : first_row + _BLOCK_ROWS] = example_counts
        return seen

    def updates(
        self, weights: np.ndarray, seen: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield deltas from the shared model for blocks with new examples. Overwrites `weights` and `seen`."""
        seen -= self.experience(len(seen))
        for first_row, initial_weights in self._stored("weights", np.float16):
            weights[first_row : first_row + _BLOCK_ROWS] -= _to_float32(
                initial_weights
            ).reshape(-1, BRANCHING_FACTOR)
        blocks = (
            slice(first_row, first_row + _BLOCK_ROWS)
            for first_row in range(0, len(seen), _BLOCK_ROWS)
        )
        records = (
            _make_update_record(block.start, 1, seen[block], weights[block])
            for block in blocks
            if seen[block].any()
        )
        while batch := list(islice(records, _UPDATES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, _UPDATE_ARROW_SCHEMA)

    def _stored(
        self, column: str, kind: type[np.floating]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each trained block's first row index and its `column`, decoded as an array of dtype `kind`."""
        for batch in self.blocks.read("first_row", column):
            for first_row, values in zip(
                batch["first_row"].to_pylist(), batch[column], strict=True
            ):
                yield first_row, np.frombuffer(values.as_buffer(), kind)
        pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its vocabulary statistics.

    `vocabulary` (word, count) has `distinct` rows, whose counts sum to `tokens`.
    `outcome_counts` holds the add-one smoothed word counts, summed by outcome.
    """

    vocabulary: DataFrame
    tokens: int
    distinct: int
    common: CommonWords
    outcome_counts: np.ndarray
    shared: _BroadcastModel

    @property
    def maxent(self) -> MaxEnt:
        """A local copy of the trained model, for inspection. Not needed for fitting or scoring."""
        return self.shared.receive()[-1]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full `text` of each document.

        Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score and score. `score` is the
        text's log10 probability under the model, and `base_score` under an add-one smoothed unigram model. Null text is
        treated as empty. Rows are scored independently, even with null or duplicate ids. Other columns are ignored.

        Words outside the common set are joined with the vocabulary. By definition they are rare in the training data;
        if one is a hot key in the scored texts, its rows are spread across many tasks to avoid skew.
        """
        smoothed_total = self.tokens + self.distinct + 1
        partial_scores = store(
            self._score_common(docs, smoothed_total).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        rare_words = partial_scores.select("row", explode("rare_words").alias("word"))
        rare_scores = (
            lookup_join(rare_words, self.vocabulary, "word", "row", "inner")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(col("count") + 1)).alias("rare_log"),
            )
        )
        return partial_scores.join(rare_scores, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_common + coalesce(n_rare, 0) AS n_known",
            f"{self.tokens}L AS train_tokens",
            "base_score + coalesce(rare_log, 0) AS base_score",
            "score + coalesce(rare_log, 0) AS score",
        )

    def _score_common(self, docs: DataFrame, smoothed_total: int) -> DataFrame:
        """Compute partial scores, treating every word outside the common set as unseen in training."""
        ship_library(docs.sparkSession)
        broadcast_model = self.shared

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            common_words, outcome_counts, maxent = broadcast_model.receive()
            common_counts = np.append(common_words.counts, 0)
            unigram_log_probs = np.log10((common_counts + 1) / smoothed_total)

            def score_tokens(doc_ids: pa.Array, tokens: Tokens) -> pa.RecordBatch:
                pa.default_memory_pool().release_unused()
                log_probs = maxent.log_probabilities(
                    tokens.outcomes, tokens.contexts
                ) / np.log(10)
                doc_idx = parent_indices(tokens.lengths)
                counts = common_counts.take(tokens.index)
                hashed_idx = np.flatnonzero(tokens.outcomes >= common_words.predicted)
                log_probs[hashed_idx] += np.log10(
                    (counts[hashed_idx] + 1)
                    / outcome_counts[tokens.outcomes[hashed_idx]]
                )
                rare_counts = np.bincount(
                    doc_idx[tokens.index == len(common_words.words)],
                    minlength=len(doc_ids),
                )
                return pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "n_tokens": tokens.lengths,
                        "n_common": tokens.lengths
                        - np.bincount(doc_idx[counts == 0], minlength=len(doc_ids)),
                        "base_score": np.bincount(
                            doc_idx, unigram_log_probs.take(tokens.index)
                        ),
                        "score": np.bincount(doc_idx, log_probs),
                        "rare_words": build_list_array(
                            tokens.rare.cast(pa.binary()), rare_counts
                        ),
                    }
                )

            for batch in batches:
                for rows, texts in iter_text_slices(
                    batch["text"], _SLICE_BYTES, _SLICE_ROWS
                ):
                    yield score_tokens(
                        batch["doc_id"][rows], common_words.look_up(texts)
                    )

        schema = "doc_id long, n_tokens long, n_common long, base_score double, score double, rare_words array<binary>"
        return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
            score_partition, schema
        )


def fit_language_model(
    docs: DataFrame,
    predicted_words: int | None = None,
    common_words: int = 1 << 18,
    table_bits: int = 20,
    rounds: int = 2,
    hash_classes: int = 1 << 18,
) -> LanguageModel:
    """Train a language model on every token in the `text` column.

    Null text is treated as empty. If there are no rows, the model treats all tokens as unknown.

    The texts are split across `rounds`. In each round, every task runs gradient descent on its partition starting from
    the current weights, and the updates are averaged per weight row, weighted by example count. Tasks read the weights
    from a stored table. Only the word classes and the top `common_words` short words are broadcast, once.

    Each common word, or only the first `predicted_words` if given, has its own outcome. The remaining words are hashed
    into as many classes as there are such words, capped at `hash_classes`.
    """
    ship_library(docs.sparkSession)
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    vocabulary = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    end_count = F.sum(when(col("word") == END, col("count")))
    num_tokens, vocab_size, end_count = (
        total or 0
        for total in vocabulary.agg(F.sum("count"), count("*"), end_count).first()
    )
    top_words = _get_top_words(
        vocabulary.where(length("word").between(1, MAX_COMMON_WORD_LENGTH)),
        common_words,
    )
    words = pa.concat_arrays(
        [pa.array([END]), top_words["word"].combine_chunks()]
    ).cast(pa.large_binary())
    num_predicted = min(predicted_words or len(words), len(words))
    hash_classes = max(min(hash_classes, vocab_size - num_predicted), 1)
    common_vocab = CommonWords(
        words,
        np.append(end_count, top_words["count"].to_numpy()),
        num_predicted,
        hash_classes,
    )
    outcome_counts = _compute_outcome_counts(vocabulary, common_vocab)
    pa.default_memory_pool().release_unused()
    metadata = _serialize_and_broadcast(
        docs.sparkSession,
        (
            common_vocab,
            outcome_counts,
            WordClasses.by_frequency(outcome_counts),
            table_bits,
        ),
    )
    return LanguageModel(
        vocabulary,
        num_tokens,
        vocab_size,
        common_vocab,
        outcome_counts,
        _train(texts, metadata, num_tokens, rounds),
    )


def _train(
    texts: DataFrame, metadata: Broadcast, num_tokens: int, rounds: int
) -> _BroadcastModel:
    """Train on `texts` for the given number of `rounds`. Only the final round's weights remain in storage."""
    spark = texts.sparkSession
    num_tasks = compute_num_buckets(num_tokens // max(rounds, 1), TOKENS_PER_TASK)
    blocks_per_chunk = _PIECE_ROWS // _BLOCK_ROWS
    weights = spark.createDataFrame([], _WEIGHTS_SCHEMA).limit(0)
    blocks = SideTable([], [], blocks_per_chunk)
    final_weights_dir = create_scratch_folder(spark, "weights")
    with short_lived_scratch():
        for round_idx in range(rounds):
            round_texts = texts.where(
                hash_bucket("text", rounds) == round_idx
            ).coalesce(num_tasks)
            updates = _compute_weight_updates(
                round_texts, _BroadcastModel(metadata, blocks)
            )
            weights = store(
                _apply_updates(weights, updates),
                final_weights_dir if round_idx == rounds - 1 else None,
            )
            blocks.release()
            blocks = SideTable.of(
                weights, col("first_row") / _BLOCK_ROWS, blocks_per_chunk
            )
    return _BroadcastModel(metadata, blocks)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"], _SLICE_BYTES, _SLICE_ROWS):
            words, counts = pc.value_counts(Words.of(texts).to_arrow()).flatten()
            yield pa.record_batch({"word": words.cast(pa.binary()), "count": counts})
            yield pa.record_batch({"word": [END], "count": [len(texts)]})
    pa.default_memory_pool().release_unused()


def _get_top_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent words. Finding the count cutoff first avoids collecting `limit` rows from every task."""
    min_count, running_total = 0, 0
    for min_count, num_words in (
        vocabulary.groupBy("count").agg(count("*")).orderBy(desc("count")).take(limit)
    ):
        if (running_total := running_total + num_words) >= limit:
            break
    return (
        vocabulary.where(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _hash_class(hashes: np.ndarray, num_classes: int) -> np.ndarray:
    return (hashes % num_classes).view(np.int64)


def _compute_class_counts(word_counts: pa.RecordBatch, num_classes: int) -> np.ndarray:
    """Sum the add-one smoothed `word_counts` (word, count) by hash class, excluding the end-of-text token."""
    words = Words.of(TextBuffer.from_arrow(word_counts["word"]))
    return np.bincount(
        _hash_class(words.hashes, num_classes),
        word_counts["count"].to_numpy()[words.rows] + 1,
        num_classes,
    )


def _compute_outcome_counts(
    vocabulary: DataFrame, common_words: CommonWords
) -> np.ndarray:
    """Return add-one smoothed counts for the predicted words, followed by the hash classes.

    The unknown word's pseudocount is split evenly across the hash classes.
    """
    num_classes = common_words.hash_classes

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (_compute_class_counts(batch, num_classes) for batch in batches),
            np.zeros(num_classes),
        ).astype(np.int64)
        yield pa.record_batch(
            {"class": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        vocabulary.mapInArrow(count_partition, "class long, count long")
        .groupBy("class")
        .sum("count")
        .toArrow()
    )
    predicted_counts = pa.record_batch(
        {"word": common_words.words, "count": common_words.counts}
    )[: common_words.predicted]
    class_counts = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), num_classes
    ) - _compute_class_counts(predicted_counts, num_classes)
    return np.append(
        common_words.counts[: common_words.predicted] + 1,
        class_counts + 1 / num_classes,
    )


def _to_float32(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Convert float16 to float32 with a lookup table, which is faster than NumPy's cast."""
    return _FLOAT16_LOOKUP.take(values.view(np.uint16), out=out, mode="clip")


def _serialize_and_broadcast(spark: SparkSession, value: object) -> Broadcast:
    buffer = pa.BufferOutputStream()
    with pa.CompressedOutputStream(buffer, "zstd") as stream:
        pickle.dump(value, stream, pickle.HIGHEST_PROTOCOL)
    return spark.sparkContext.broadcast(buffer.getvalue().to_pybytes())


def _deserialize_broadcast(broadcast: Broadcast) -> Any:
    """Load a value written by `_serialize_and_broadcast`, streaming it to avoid a second copy in memory."""
    return pickle.load(
        pa.CompressedInputStream(pa.BufferReader(broadcast.value), "zstd")
    )


def _compute_weight_updates(
    texts: DataFrame, broadcast_model: _BroadcastModel
) -> DataFrame:
    """Train a copy of `broadcast_model` on each partition and return the weight deltas in blocks of rows."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words, _, local_model = broadcast_model.receive()
        seen = broadcast_model.experience(len(local_model.weights))
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"], _SLICE_BYTES, _SLICE_ROWS):
                tokens = common_words.look_up(texts)
                local_model.learn(tokens.outcomes, tokens.contexts, seen)
                del tokens
                pa.default_memory_pool().release_unused()
        yield from broadcast_model.updates(local_model.weights, seen)

    return texts.mapInArrow(train_partition, _UPDATE_SCHEMA)


def _make_update_record(
    first_row: int, tasks: int, seen: np.ndarray, change: np.ndarray
) -> dict[str, Any]:
    """Serialize a block's example counts (`seen`) and weight delta (`change`), both averaged over `tasks` tasks."""
    serialized = {
        "seen": seen.astype(np.float32).tobytes(),
        "change": change.astype(np.float16).tobytes(),
    }
    return {"first_row": first_row, "tasks": tasks, **serialized}


def _apply_updates(weights: DataFrame, updates: DataFrame) -> DataFrame:
    """Add each block's mean update to `weights`, pre-aggregating groups of tasks to limit reducer fan-in."""
    tagged_updates = updates.withColumn(
        "team", floor(spark_partition_id() / TASKS_PER_TEAM)
    )
    partial_means = tagged_updates.groupBy("first_row", "team").applyInArrow(
        _average_update_group, _UPDATE_SCHEMA
    )
    return (
        partial_means.groupBy("first_row")
        .cogroup(weights.groupBy("first_row"))
        .applyInArrow(_apply_block_updates, _WEIGHTS_SCHEMA)
    )


def _average_update_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_pylist([_average_updates(batches)], _UPDATE_ARROW_SCHEMA)


def _apply_block_updates(updates: pa.Table, block: pa.Table) -> pa.Table:
    """Add the mean of `updates` to a `block` of weights. Either table may be empty; missing weights default to zero."""
    if not len(updates):
        return block
    mean_update = _average_updates(updates.to_batches())
    seen = np.frombuffer(mean_update["seen"], np.float32)
    weights = np.frombuffer(mean_update["change"], np.float16)
    for previous in block.to_pylist():
        seen = seen + np.frombuffer(previous["seen"], np.float32)
        weights = weights + np.frombuffer(previous["weights"], np.float16)
    return pa.table(
        {
            "first_row": [mean_update["first_row"]],
            "seen": [seen.tobytes()],
            "weights": [weights.tobytes()],
        }
    )


def _average_updates(batches: Iterable[pa.RecordBatch]) -> dict[str, Any]:
    """Average one block's updates in a single streaming pass, weighting deltas by example count."""
    first_row = 0
    num_tasks = 0
    total_seen = 0.0
    weighted_sum = 0.0
    for batch in batches:
        for update in batch.to_pylist():
            example_counts = (
                update["tasks"]
                * np.frombuffer(update["seen"], np.float32).astype(np.float64)[:, None]
            )
            weighted_sum += example_counts * _to_float32(
                np.frombuffer(update["change"], np.float16)
            ).reshape(-1, BRANCHING_FACTOR)
            first_row = update["first_row"]
            num_tasks = num_tasks + update["tasks"]
            total_seen = total_seen + example_counts
    return _make_update_record(
        first_row,
        num_tasks,
        total_seen / num_tasks,
        weighted_sum / np.maximum(total_seen, 1),
    )
