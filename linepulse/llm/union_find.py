"""Connected components: run union-find within bounded edge shards, then merge the components that span shards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from linepulse.llm.frames import compute_num_buckets, hash_bucket, ship_library, store
from linepulse.operators.graph import connected_components

LINKS_PER_SHARD = 1 << 20


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the undirected edges (src[i], dst[i]) and the smallest node in each node's component.

    The union step is vectorized over all edges: roots are attached to smaller roots, followed by full path compression.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return nodes, nodes[parent]


def find_connected_components(
    edges: DataFrame, links_per_shard: int = LINKS_PER_SHARD
) -> DataFrame:
    """Return each `node` connected by `edges` (a, b) and its `component`, identified by the smallest reachable node.

    Edges are hash-partitioned on both endpoints, so a high-degree node is spread across all shards. Each shard reduces
    its edges to star graphs, which are merged across shards by distributed contraction.
    """

    def find_local_components(shard: pa.Table) -> pa.Table:
        return pa.table(
            list(find_component_roots(shard["a"].to_numpy(), shard["b"].to_numpy())),
            ["node", "component"],
        )

    ship_library(edges.sparkSession)
    edges = store(edges.where("a <> b"))
    num_shards = compute_num_buckets(edges.count(), links_per_shard)
    sharded_edges = edges.withColumn("shard", hash_bucket(struct("a", "b"), num_shards))
    star_edges = store(
        sharded_edges.groupBy("shard").applyInArrow(
            find_local_components, "node long, component long"
        )
    )
    return (
        star_edges
        if num_shards == 1
        else store(connected_components(star_edges.toDF("a", "b")))
    )
