"""Near-duplicate detection using SuperMinHash LSH banding, exact verification and union-find.

1. A single pass computes each document's shingle set fingerprint and signature band keys. Documents with identical
   sets are deduplicated to one representative.
2. Documents that share a band key are candidates. Buckets are never expanded into pairs: each candidate is verified on
   full shingle sets against one pivot, the most central document it shares a bucket with.
3. A bucket is resolved if all its members matched the same pivot. Members of the remaining buckets go through the exact
   join in `set_join`, so no link between candidates is lost, regardless of bucket size.
4. Union-find groups the verified links into connected components.

Every join on a potentially skewed key reads materialized tables and is not followed by a grouping on that key, which
lets adaptive query execution (AQE) split the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    size,
    struct,
    when,
)

from linepulse.llm.arrays import TextBuffer, build_list_array, iter_text_slices
from linepulse.llm.frames import (
    deduplicate_by_id,
    ship_library,
    store,
    materialize_result,
)
from linepulse.llm.set_join import TILE_WEIGHT, is_similar, link_similar_labels
from linepulse.llm.superminhash import (
    ShingleSets,
    compute_band_keys,
    choose_band_length,
)
from linepulse.llm.union_find import find_connected_components

THRESHOLD = 0.8
SHINGLE_WORDS = 5


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns doc_id, n_shingles, component_id (the smallest id in the connected component) and `kept` (whether doc_id
    equals component_id).

    Documents are linked if their word shingle sets, computed over the full text with A-Z lowercased, have a Jaccard
    similarity of at least `threshold`. There are no false positives, and the false negative rate at the threshold is at
    most 1 in 100,000. A text shorter than `shingle_words` forms a single shingle; a null text or one with no words is
    never linked. Rows with a null id are dropped, duplicate ids keep the maximum text, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)

    def build_groups() -> DataFrame:
        texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
        sketches = store(
            _compute_sketches(texts, shingle_words, choose_band_length(threshold))
        )
        agg_exprs = [F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")]
        representatives = store(
            sketches.where("n_shingles > 0").groupBy("fingerprint").agg(*agg_exprs)
        )
        bucket_members = _find_bucket_collisions(representatives)
        shingle_sets = store(
            _with_shingles(
                texts.join(_assign_pivots(bucket_members), "doc_id"), shingle_words
            )
        )
        labels = _assign_verified_labels(shingle_sets, exact_threshold)
        unresolved = store(
            shingle_sets.join(
                _find_unresolved_candidates(bucket_members, labels), "doc_id"
            ).select("doc_id", "label", "shingles")
        )
        components = find_connected_components(
            labels.toDF("a", "b").union(
                link_similar_labels(unresolved, exact_threshold, tile_weight)
            )
        )
        fingerprint_components = representatives.join(
            components, col("doc_id") == col("node"), "left"
        )
        fingerprint_components = store(
            fingerprint_components.selectExpr(
                "fingerprint", "coalesce(component, doc_id) AS component"
            )
        )
        return (
            sketches.join(fingerprint_components, "fingerprint", "left")
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
            )
            .withColumn("kept", col("doc_id") == col("component_id"))
        )

    ship_library(docs.sparkSession)
    return materialize_result(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`: the one with the smallest id, with all its columns."""
    duplicates = find_near_duplicate_groups(docs, threshold, shingle_words).where(
        "NOT kept"
    )
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(
        duplicates, unique_docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, band_length: int
) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_slices(batch["text"]):
                shingle_sets = ShingleSets.of(chunk, shingle_words)
                band_keys = compute_band_keys(shingle_sets.signatures(), band_length)
                fingerprints = TextBuffer(
                    shingle_sets.fingerprints().tobytes(),
                    16 * np.arange(len(chunk) + 1),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "n_shingles": shingle_sets.sizes,
                        "fingerprint": fingerprints.to_arrow().cast(pa.binary()),
                        "buckets": build_list_array(
                            band_keys.ravel(),
                            np.full(len(band_keys), band_keys.shape[1]),
                        ),
                    }
                )

    return texts.mapInArrow(
        sketch_partition,
        "doc_id long, n_shingles long, fingerprint binary, buckets array<long>",
    )


def _find_bucket_collisions(representatives: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id` and the bucket size (`crowd`) for each member of a bucket with multiple members."""
    bucket_members = representatives.select(
        "doc_id", explode("buckets").alias("bucket")
    )
    bucket_sizes = store(
        bucket_members.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .where("crowd > 1")
    )
    return store(bucket_members.join(bucket_sizes, "bucket"))


def _assign_pivots(bucket_members: DataFrame) -> DataFrame:
    """Assign each candidate a `pivot`: the document in its buckets with the largest total bucket size.

    The source text of a group of near-duplicates tends to fall in the group's largest buckets.
    """
    centrality = bucket_members.groupBy("doc_id").agg(
        F.sum("crowd").alias("reach"), collect_list("bucket").alias("buckets")
    )
    pivot_candidates = centrality.select(
        explode("buckets").alias("bucket"), struct("reach", "doc_id").alias("claim")
    )
    bucket_pivots = store(
        pivot_candidates.groupBy("bucket").agg(F.max("claim").alias("claim"))
    )
    return (
        bucket_members.join(bucket_pivots, "bucket")
        .groupBy("doc_id")
        .agg(F.max("claim")["doc_id"].alias("pivot"))
    )


def _with_shingles(candidates: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_slices(batch["text"]):
                shingle_sets = ShingleSets.of(chunk, shingle_words)
                shingles = build_list_array(
                    shingle_sets.hashes.view(np.int64), shingle_sets.sizes
                )
                yield batch.select(["doc_id", "pivot"])[rows].append_column(
                    "shingles", shingles
                )

    return candidates.mapInArrow(
        shingle_partition, "doc_id long, pivot long, shingles array<long>"
    )


def _assign_verified_labels(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Label each candidate with its pivot if their similarity meets `threshold`, otherwise with its own id."""
    pairs = shingle_sets.join(
        shingle_sets.selectExpr("doc_id AS pivot", "shingles AS others"), "pivot"
    )
    intersection_size = size(array_intersect("shingles", "others")).cast("long")
    meets_threshold = is_similar(
        intersection_size, size("shingles").cast("long") + size("others"), threshold
    )
    label = when(
        (col("doc_id") != col("pivot")) & meets_threshold, col("pivot")
    ).otherwise(col("doc_id"))
    return store(pairs.select("doc_id", label.alias("label")))


def _find_unresolved_candidates(
    bucket_members: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the doc_id and label of each candidate that shares a bucket with a differently labelled one."""
    labelled_members = bucket_members.join(labels, "doc_id")
    mixed_buckets = store(
        labelled_members.groupBy("bucket")
        .agg(expr("min(label) < max(label) AS mixed"))
        .where("mixed")
    )
    return labels.join(
        bucket_members.join(mixed_buckets, "bucket").select("doc_id"),
        "doc_id",
        "left_semi",
    )
