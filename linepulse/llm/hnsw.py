"""Per-shard HNSW (hierarchical navigable small world) graph for maximum inner product search.

Based on Malkov and Yashunin (2018). Node ids are assigned in descending level order, so node 0 is the entry point and
each layer contains a prefix of the nodes. A layer's adjacency lists are stored in one array with a fixed number of
slots per node. To vectorize both search and construction, queries advance in lockstep and nodes are inserted in
batches that are small relative to the current graph.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from linepulse.llm.arrays import parent_indices, concat_ranges, find_runs

NO_NODE = -1
_SEARCH_BATCH_SIZE = 512
# A beam entry packs the score, node id and an "expanded" flag (lowest bit) into a uint64 that sorts nearest first.
_EMPTY_SLOT = np.uint64(0xFFFFFFFFFFFFFFFF)


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index. The last column of the bottom layer, `layers[0]`, forms a ring so that every node is reachable."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return `width` approximate nearest neighbours per query, nearest first and padded with `NO_NODE`."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), np.int32)
            for level in reversed(range(len(self.layers))):
                nodes = _search_layer(
                    self.vectors,
                    self.layers[level],
                    batch,
                    nodes[:, 0],
                    1 if level else width,
                )
            results.append(nodes)
        return np.concatenate(results)


def build_graph(vectors: np.ndarray, degree: int, width: int) -> HnswGraph:
    """Build an HNSW graph from float32 `vectors`, which must be in random order.

    Each inserted node is linked to up to `degree` neighbours, selected from a beam of size `width`.
    """
    sizes = [len(vectors)]
    while sizes[-1] >= 2 * degree:
        sizes.append(sizes[-1] // degree)
    layers = [
        np.full((size, degree if level else 2 * degree), NO_NODE, np.int32)
        for level, size in enumerate(sizes)
    ]
    start = 1
    while start < len(vectors):
        end = min(
            start + min(start // 4 + 1, _SEARCH_BATCH_SIZE),
            *(size for size in sizes if size > start),
        )
        new_nodes = np.arange(start, end, dtype=np.int32)
        nodes = np.zeros((len(new_nodes), 1), np.int32)
        for links in reversed(layers):
            in_layer = end <= len(links)
            nodes = _search_layer(
                vectors,
                links,
                vectors[new_nodes],
                nodes[:, 0],
                min(width, start) if in_layer else 1,
            )
            if in_layer:
                links[new_nodes, :degree] = _select_diverse_neighbours(
                    vectors, new_nodes, nodes, degree
                )
                _add_reverse_links(vectors, links, new_nodes, links[new_nodes, :degree])
        start = end
    ring = np.roll(np.arange(len(vectors), dtype=np.int32), -1)[:, None]
    layers[0] = np.hstack(
        [
            layers[0],
            np.where((layers[0] == ring).any(axis=1, keepdims=True), NO_NODE, ring),
        ]
    )
    return HnswGraph(vectors, layers)


def _pack_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = scores.view(np.uint32)
    descending_keys = np.where(bits >> 31, bits, bits ^ 0x7FFFFFFF)
    return descending_keys.astype(np.uint64) << 32 | nodes.astype(np.uint64) << 1


def _unpack_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return beam_entries.astype(np.uint32).view(np.int32) >> 1


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    width: int,
) -> np.ndarray:
    """Run beam search, expanding each query's nearest unexpanded node until its top `width` nodes are all expanded."""
    active = np.arange(len(queries))
    visited = np.zeros((len(queries), len(links) + 1), bool)
    visited[:, NO_NODE] = visited[active, entry_points] = True
    beam = np.full((len(queries), width + links.shape[1]), _EMPTY_SLOT)
    beam[:, 0] = _pack_beam_entries(
        np.einsum("ij,ij->i", queries, vectors[entry_points]), entry_points
    )
    result = np.empty((len(queries), width), np.int32)
    while len(active):
        rows = np.arange(len(active))
        nearest_slots = (beam[:, :width].astype(np.uint8) & 1).argmin(axis=1)
        selected = beam[rows, nearest_slots]
        beam[rows, nearest_slots] = selected | 1
        if (finished := selected & 1 == 1).any():
            result[active[finished]] = _unpack_node_ids(beam[finished, :width])
            active = active[~finished]
            beam = beam[~finished]
            selected = selected[~finished]
        neighbours = links[_unpack_node_ids(selected)]
        row, slot = np.nonzero(~visited[active[:, None], neighbours])
        query_ids = active[row]
        node_ids = neighbours[row, slot]
        visited[query_ids, node_ids] = True
        beam[:, width:] = _EMPTY_SLOT
        scores = np.einsum(
            "ij,ij->i", queries.take(query_ids, axis=0), vectors.take(node_ids, axis=0)
        )
        beam[row, width + slot] = _pack_beam_entries(scores, node_ids)
        beam.sort(axis=1)
    return result


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to `degree` of each node's nearest `candidates` using the HNSW diversity heuristic.

    Candidates that are closer to an already selected neighbour than to the node are ranked last.
    """
    selected = np.full((len(nodes), degree), NO_NODE, np.int32)
    for start in range(0, len(nodes), _SEARCH_BATCH_SIZE):
        batch = slice(start, start + _SEARCH_BATCH_SIZE)
        candidate_ids = candidates[batch]
        rows = np.arange(len(candidate_ids))
        candidate_vectors = vectors[candidate_ids]
        scores = np.einsum("ijk,ik->ij", candidate_vectors, vectors[nodes[batch]])
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
            > scores[:, None, :]
        )
        rank = np.argsort(np.argsort(-scores, axis=1), axis=1).astype(np.int16)
        penalty = np.int16(candidate_ids.shape[1])
        excluded_rank = np.int16(2 * candidate_ids.shape[1])
        rank[candidate_ids == NO_NODE] = excluded_rank
        is_dominated = np.zeros(candidate_ids.shape, bool)
        for slot in range(min(degree, candidate_ids.shape[1])):
            best = (rank + penalty * is_dominated).argmin(axis=1)
            selected[batch, slot] = np.where(
                rank[rows, best] < excluded_rank, candidate_ids[rows, best], NO_NODE
            )
            rank[rows, best] = excluded_rank
            is_dominated |= dominates[rows, best]
    return selected


def _add_reverse_links(
    vectors: np.ndarray, links: np.ndarray, new_nodes: np.ndarray, edges: np.ndarray
) -> None:
    """Add reverse links to the new nodes and prune any neighbour list that exceeds the maximum degree."""
    max_degree = links.shape[1]
    sources = np.repeat(new_nodes, edges.shape[1])[edges.ravel() != NO_NODE]
    targets = edges[edges != NO_NODE]
    order = np.lexsort(
        (-np.einsum("ij,ij->i", vectors[sources], vectors[targets]), targets)
    )
    starts, counts = find_runs(targets[order])
    nodes = targets[order[starts]]
    counts = np.minimum(counts, max_degree)
    merged = np.pad(links[nodes], ((0, 0), (0, counts.max())), constant_values=NO_NODE)
    merged[
        parent_indices(counts), concat_ranges((merged != NO_NODE).sum(axis=1), counts)
    ] = sources[order[concat_ranges(starts, counts)]]
    overflow = merged[:, max_degree] != NO_NODE
    merged[overflow, :max_degree] = _select_diverse_neighbours(
        vectors, nodes[overflow], merged[overflow], max_degree
    )
    links[nodes] = merged[:, :max_degree]
