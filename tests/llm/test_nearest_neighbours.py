"""Tests for sharded HNSW search, compared with brute-force inner product search."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from linepulse.llm.hnsw import build_graph
from linepulse.llm.nearest_neighbours import build_index, search_index
from linepulse.llm.queries import embedding_neighbours, read_corpus_table
from tests.llm.corpora import documents

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def exact_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[int]:
    candidate_ids = [
        i
        for i in vectors
        if i != query_id and len(vectors[i]) == len(vectors[query_id])
    ]
    return sorted(
        candidate_ids, key=lambda i: (-float(np.dot(vectors[i], vectors[query_id])), i)
    )[:k]


def collect_neighbours(result_df, vectors) -> dict[int, list[int]]:
    neighbours = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours[row.query_id])
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )
    return neighbours


@pytest.mark.parametrize("shape", ["even", "clustered", "uneven lengths"])
def test_single_graph_meets_recall_target(shape):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(3000, 48))
    if shape == "clustered":
        vectors += 5 * rng.normal(size=(30, 48))[rng.integers(30, size=3000)]
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (3000, 1))
    graph = build_graph(vectors.astype(np.float32), degree=16, width=100)
    approximate = graph.search(graph.vectors[::20], width=160)[:, :20]
    exact = np.argsort(-vectors[::20] @ vectors.T)[:, :20]
    assert len(graph.layers) > 1
    assert (
        np.mean([len(np.intersect1d(a, b)) for a, b in zip(approximate, exact)])
        >= 0.95 * 20
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = {i: [1.0, 2.0] for i in range(10, 60)} | {
        1: [3.0, -1.0],
        2: [-1e150, 1.0],
        3: [1.0, 0.0, 2.0],
    }
    valid |= {4: [0.5, 0.5, 0.5], 5: [7.0]}
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, start=70),
        (10, [1.0, 2.0]),
        (1, [2.0, 9.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = documents(spark, rows, VECTORS_SCHEMA)
    result_df = search_index(
        build_index(vectors_df, shard_rows=25), vectors_df, k=5, block_rows=30
    )
    assert collect_neighbours(result_df, valid) == {
        i: exact_neighbours(valid, i, 5) for i in valid if i != 5
    }


def test_empty_index_or_queries_return_no_neighbours(spark):
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    single_df = documents(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert (
        search_index(build_index(empty_df), single_df).collect()
        == search_index(build_index(single_df), empty_df).collect()
        == []
    )


def test_search_meets_recall_target_on_sample_data(spark, large_dir):
    rows = read_corpus_table(spark, large_dir, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    neighbours = collect_neighbours(embedding_neighbours(spark, large_dir), vectors)
    assert set(neighbours) == {i for i in vectors if i % 20 == 0}
    assert (
        np.mean(
            [
                len(set(neighbours[i]) & set(exact_neighbours(vectors, i, 20)))
                for i in neighbours
            ]
        )
        >= 0.95 * 20
    )
