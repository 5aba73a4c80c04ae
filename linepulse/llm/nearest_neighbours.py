"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Vectors are hash-partitioned by id, so shards stay bounded and balanced however many duplicates a vector has. The index
is a table with one row of flat arrays per shard. Queries are sent to the shards in blocks, each shard returns its top
k, and the results are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, size

from linepulse.llm.arrays import (
    flatten_list_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from linepulse.llm.frames import (
    compute_num_buckets,
    hash_bucket,
    deduplicate_by_id,
    ship_library,
    store,
)
from linepulse.llm.hnsw import NO_NODE, HnswGraph, build_graph

INDEX_SCHEMA = (
    "dimensions int, shard int, vectors array<double>, copies array<long>, vec_ids array<long>, "
    "links array<array<int>>, places_per_node array<int>"
)
SHARD_ROWS = 1 << 13
BLOCK_ROWS = 1 << 13
# Graph search runs in single precision, so fetch a few extra candidates and rerank in double precision.
_EXTRA_CANDIDATES = 8


def build_index(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    degree: int = 16,
    beam_width: int = 100,
) -> DataFrame:
    """Build an index over `vectors` (vec_id, embedding). The result is materialized and can be saved like any table.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a null or non-finite
    value. Duplicate ids keep the maximum vector, and other columns are ignored. Identical vectors within a shard share
    one graph node.
    """

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        vec_ids = shard["vec_id"].to_numpy()
        unique_vectors, first_idx, inverse_idx = np.unique(
            _to_embedding_matrix(shard), axis=0, return_index=True, return_inverse=True
        )
        permutation = np.argsort(mix64(vec_ids[first_idx].view(np.uint64)))
        node_ids = np.argsort(permutation)[inverse_idx.ravel()]
        graph = build_graph(
            _to_scaled_float32(unique_vectors[permutation]), degree, beam_width
        )
        return pa.table(
            {
                "dimensions": shard["dimensions"][:1],
                "shard": shard["shard"][:1],
                "vectors": [unique_vectors[permutation].ravel()],
                "copies": [np.bincount(node_ids)],
                "vec_ids": [vec_ids[np.argsort(node_ids, kind="stable")]],
                "links": [[layer.ravel() for layer in graph.layers]],
                "places_per_node": [
                    np.array([layer.shape[1] for layer in graph.layers], np.int32)
                ],
            }
        )

    ship_library(vectors.sparkSession)
    sharded = _filter_valid_vectors(vectors).withColumn(
        "shard", hash_bucket("vec_id", compute_num_buckets(vectors.count(), shard_rows))
    )
    return store(
        sharded.groupBy("dimensions", "shard").applyInArrow(
            build_shard_index, INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 160,
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find up to `k` approximate nearest neighbours for each row of `queries` (vec_id, embedding).

    Returns query_id, rank, vec_id and score. `score` is the double-precision inner product of the original vectors, and
    ties go to the smaller id. A larger `beam_width` improves recall. Queries are filtered as in `build_index` and are
    compared only with vectors of the same dimensionality.
    """

    def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        result_columns = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(shard) and len(query_block):
            result_columns = _search_shard(
                shard,
                query_block,
                k,
                max(beam_width, k + _EXTRA_CANDIDATES),
                exclude_self,
            )
        return pa.table(result_columns, ["query_id", "vec_id", "score"])

    ship_library(index.sparkSession)
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0
    num_blocks = compute_num_buckets(queries.count(), block_rows)
    query_blocks = _filter_valid_vectors(queries).withColumn(
        "block", hash_bucket("vec_id", num_blocks)
    )
    cogroup_keys = ["dimensions", "shard", "block"]
    shards = index.selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
    ).groupBy(*cogroup_keys)
    query_blocks = query_blocks.selectExpr(
        "*", f"explode(sequence(0, {max_shard_id})) AS shard"
    ).groupBy(*cogroup_keys)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        shards.cogroup(query_blocks)
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    valid_vectors = deduplicate_by_id(typed_vectors, "vec_id", "embedding").where(
        f"{all_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid_vectors.withColumn("dimensions", size("embedding"))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return flatten_list_column(table, "embedding").reshape(len(table), -1)


def _to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale and cast to float32. Scaling prevents overflow and preserves the ranking of inner products."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int, exclude_self: bool
) -> list[np.ndarray]:
    ids_per_node = flatten_list_column(shard, "copies")
    vec_ids = flatten_list_column(shard, "vec_ids")
    vectors = flatten_list_column(shard, "vectors").reshape(len(ids_per_node), -1)
    queries = _to_embedding_matrix(query_block)
    layers = zip(
        shard["links"][0], flatten_list_column(shard, "places_per_node"), strict=True
    )
    graph = HnswGraph(
        _to_scaled_float32(vectors),
        [
            links.values.to_numpy().reshape(-1, max_degree)
            for links, max_degree in layers
        ],
    )
    candidates = graph.search(_to_scaled_float32(queries, axis=1), beam_width)[
        :, : k + _EXTRA_CANDIDATES
    ]
    scores = np.column_stack(
        [(queries * vectors[nodes]).sum(axis=1) for nodes in candidates.T]
    )
    query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)
    node_ids = candidates[query_idx, candidate_idx]
    # Duplicate vectors have equal scores, so only a node's smallest ids can reach the top k.
    take_counts = np.minimum(ids_per_node[node_ids], k + 1)
    query_id = np.repeat(query_block["vec_id"].to_numpy()[query_idx], take_counts)
    score = np.repeat(scores[query_idx, candidate_idx], take_counts)
    vec_id = vec_ids[
        concat_ranges(lengths_to_offsets(ids_per_node)[node_ids], take_counts)
    ]
    order = np.lexsort((vec_id, -score, query_id))
    if exclude_self:
        order = order[(vec_id != query_id)[order]]
    starts, counts = find_runs(query_id[order])
    top_k_idx = order[concat_ranges(starts, np.minimum(counts, k))]
    return [query_id[top_k_idx], vec_id[top_k_idx], score[top_k_idx]]
