"""Sparse logistic regression on hashed text features, trained with FTRL-proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013): learning rates are
per-coordinate, and L1 regularization keeps most weights at exactly zero, so the model is small enough to broadcast.
Training runs on shards of the examples in parallel, and their weights are averaged after each round (McDonald
et al., "Distributed Training Strategies for the Structured Perceptron", 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from linepulse.llm.arrays import TextBuffer, iter_text_slices
from linepulse.llm.frames import (
    compute_num_buckets,
    hash_bucket,
    lottery,
    deduplicate_by_id,
    ship_library,
    store,
)
from linepulse.llm.sparse import SparseRows
from linepulse.storage.scratch import short_lived_scratch

MAX_EXAMPLES = 40_000
SHARD_BYTES = 12 << 20
THRESHOLD = 0.3
# Per-example overhead, added to the text size when sizing shards.
_EXAMPLE_BYTES = 64


class FeatureExtractor(Protocol):
    """Converts texts to sparse feature vectors of dimension 2 ** `bits`."""

    bits: int

    def __call__(self, texts: TextBuffer) -> SparseRows: ...


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters.

    The per-coordinate learning rate is alpha / (beta + sqrt(sum of squared gradients)). Each round makes `epochs`
    passes over the data.
    """

    alpha: float
    beta: float
    l1: float
    l2: float = 0.0
    rounds: int = 2
    epochs: int = 3

    def stiffness(self, root_n: np.ndarray) -> np.ndarray:
        return (self.beta + root_n) / self.alpha + self.l2

    def weights(self, z: np.ndarray, root_n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss."""
        return (z.clip(-self.l1, self.l1) - z) / self.stiffness(root_n)


@dataclass(frozen=True)
class LinearClassifier:
    """A sparse logistic regression model, stored as non-zero `weights` and their feature indices (`columns`)."""

    features: FeatureExtractor
    columns: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score` (the probability of label 1 for the full `text`) and `predicted` (1 if `score` >= `threshold`).

        Rows are scored independently, including duplicates, and null text is treated as empty. Existing columns with
        these names are overwritten. No shuffle is required.
        """
        ship_library(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            dense_weights = np.zeros(1 << model.features.bits, np.float32)
            dense_weights[model.columns] = model.weights
            for batch in batches:
                margins = np.zeros(len(batch))
                for row_slice, texts in iter_text_slices(batch):
                    margins[row_slice] = model.features(texts).dot(dense_weights)
                yield pa.array(sigmoid(margins))

        scored = docs.withColumn("score", predict_proba("text"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class FtrlOptimizer:
    """Per-coordinate FTRL-proximal state: adjusted gradient sum `z` and `root_n` = sqrt(sum of squared gradients)."""

    def __init__(self, bits: int, settings: FtrlSettings):
        self.settings = settings
        self.z = np.zeros(1 << bits, np.float32)
        self.root_n = np.zeros(1 << bits, np.float32)

    def resume(
        self, indices: np.ndarray, weights: np.ndarray, root_n: np.ndarray
    ) -> None:
        """Warm-start the optimizer by reconstructing the state that produces `weights`."""
        self.root_n[indices] = root_n
        self.z[indices] = (
            -weights * self.settings.stiffness(root_n)
            - np.sign(weights) * self.settings.l1
        )

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        indices = indices.astype(np.intp)
        z, root_n = self.z[indices], self.root_n[indices]
        weights = self.settings.weights(z, root_n)
        gradient = float(sigmoid(float(weights @ values)) - label) * values
        new_root_n = np.sqrt(root_n * root_n + gradient * gradient)
        self.z[indices] = (
            z + gradient - (new_root_n - root_n) / self.settings.alpha * weights
        )
        self.root_n[indices] = new_root_n


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return documents with their `text` and 0/1 `label`, deterministically downsampled to about `max_examples` ids.

    Smaller inputs are kept in full. Rows with a null id or label are dropped. Duplicate ids are reduced to one row with
    the maximum text and label.
    """
    valid_labels = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    fraction = max_examples / max(valid_labels.count(), 1)
    sample = (
        valid_labels.where(lottery("doc_id") < fraction)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    # Safe to broadcast because the sample size is bounded.
    return deduplicate_by_id(
        docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    )


def fit_ftrl(
    examples: DataFrame,
    extractor: FeatureExtractor,
    settings: FtrlSettings,
    shard_bytes: int = SHARD_BYTES,
) -> LinearClassifier:
    """Train a classifier on `examples` (doc_id, text, label). Empty input gives all-zero weights and scores of 0.5.

    Shard assignment and row order depend only on the data, so the model is independent of the cluster configuration.
    Each shard emits only its non-zero weights, and only their average is collected to the driver.
    """
    spark = examples.sparkSession
    ship_library(spark)
    state = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    with short_lived_scratch():
        row_bytes = coalesce(octet_length("text"), lit(0)) + _EXAMPLE_BYTES
        row_hash = xxhash64("doc_id", "text")
        examples = store(
            examples.select(
                row_hash.alias("turn"), "text", "label", row_bytes.alias("size")
            )
        )
        num_shards = compute_num_buckets(
            examples.agg(F.sum("size")).first()[0], shard_bytes
        )
        sharded = examples.select(
            hash_bucket("turn", num_shards).alias("shard"), "turn", "text", "label"
        )
        for _ in range(settings.rounds):
            shard_states = _train_shards(sharded, state, extractor, settings)
            mean_state = shard_states.groupBy("column").agg(
                F.sum("weight") / num_shards, avg("root_n")
            )
            state = tuple(
                column.to_numpy()
                for column in mean_state.toArrow().sort_by("column").columns
            )
    indices, weights, _ = state
    return LinearClassifier(
        extractor, indices.astype(np.int32), weights.astype(np.float32)
    )


def _train_shards(
    sharded: DataFrame,
    state: tuple,
    extractor: FeatureExtractor,
    settings: FtrlSettings,
) -> DataFrame:
    broadcast_state = sharded.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        optimizer = FtrlOptimizer(extractor.bits, settings)
        optimizer.resume(*broadcast_state.value)
        vectors = [
            vector
            for _, texts in iter_text_slices(shard["text"])
            for vector in extractor(texts)
        ]
        for _ in range(settings.epochs):
            for (indices, values), label in zip(
                vectors, shard["label"].to_pylist(), strict=True
            ):
                optimizer.learn(indices, values, label)
        active = np.flatnonzero(np.abs(optimizer.z) > settings.l1)
        root_n = optimizer.root_n[active]
        return pa.table(
            {
                "column": active,
                "weight": settings.weights(optimizer.z[active], root_n),
                "root_n": root_n,
            }
        )

    return sharded.groupBy("shard").applyInArrow(
        train_shard, "column long, weight float, root_n float"
    )
