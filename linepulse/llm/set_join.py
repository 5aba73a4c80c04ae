"""Exact set similarity join, linking similar sets that aren't already in the same group.

Candidates come from prefix filtering: two sets of Jaccard similarity t share one of their rarest (1 - t) * size + 1
elements (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). Sets linked by such
elements form a connected component (`family`), and matches exist only within a component. A passage common to many
sets is never in their prefixes unless they contain little else, so it generates no candidates. Components are compared
in tiles of bounded size, and each tile returns a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from linepulse.llm.arrays import parent_indices
from linepulse.llm.frames import hash_bucket, store
from linepulse.llm.union_find import find_connected_components, find_component_roots

# Maximum weight of one side of a tile. A set's weight is its size plus `_SET_WEIGHT`, which also bounds the set count.
TILE_WEIGHT = 1 << 19
_SET_WEIGHT = 256
# A component that would leave tasks idle gets smaller tiles, down to this fraction of the full weight.
_MIN_TILE_FRACTION = 1 / 16
_COLUMN_BATCH_SIZE = 1 << 10


def is_similar(
    overlap: np.ndarray | Column, size_sum: np.ndarray | Column, threshold: Fraction
) -> np.ndarray | Column:
    """Return whether two sets' Jaccard similarity is at least `threshold`, using integers so that ties are exact."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def link_similar_labels(
    sets: DataFrame, threshold: Fraction, tile_weight: int = TILE_WEIGHT
) -> DataFrame:
    """Return edges (a, b) that connect the labels of all similar sets.

    `sets` (doc_id, label, shingles) must already be materialized. Sets with the same label are already grouped. Those
    with a component's highest-weight label aren't compared with each other, so the cost of a large near-duplicate group
    is its size times the number of its outliers, rather than quadratic in its size.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        left = tile.filter(tile["is_left"])
        right = tile.filter(tile["is_right"])
        left_idx, right_idx = _find_similar_pairs(
            left["shingles"], right["shingles"], threshold
        )
        return pa.table(
            list(
                find_component_roots(
                    left["label"].to_numpy()[left_idx],
                    right["label"].to_numpy()[right_idx],
                )
            ),
            ["a", "b"],
        )

    components = find_connected_components(
        _link_by_rare_elements(sets, threshold)
    ).toDF("label", "family")
    members = store(
        sets.join(components, "label").withColumn(
            "weight", size("shingles") + _SET_WEIGHT
        )
    )
    num_tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled = _assign_tiles(members, tile_weight, num_tasks).repartitionById(
        num_tasks, "task"
    )
    return tiled.groupBy("task", "family", "tile").applyInArrow(
        compare_tile, "a long, b long"
    )


def _link_by_rare_elements(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges between labels whose sets share a prefix element, as a star graph per element rather than all pairs.

    An element unique to one label can't link two labels. Such elements rank as the rarest and can be skipped.
    """
    elements = sets.select(
        "doc_id",
        "label",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats = elements.groupBy("shingle").agg(
        count("*").alias("holders"), expr("min(label) < max(label) AS shared")
    )
    shared_shingles = store(shingle_stats.where("shared").drop("shared"))
    min_overlap = f"(bigint(size) * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    prefixes = store(
        elements.join(shared_shingles, "shingle")
        .repartition("doc_id")
        .groupBy("doc_id", "label", "size")
        .agg(sort_array(collect_list(struct("holders", "shingle"))).alias("ranked"))
        .selectExpr(
            "label",
            f"explode(slice(ranked.shingle, 1, greatest(size(ranked) - {min_overlap} + 1, 0))) AS shingle",
        )
        .distinct()
    )
    hubs = store(prefixes.groupBy("shingle").agg(F.min("label").alias("hub")))
    return store(
        prefixes.join(hubs, "shingle")
        .where("label <> hub")
        .selectExpr("label AS a", "hub AS b")
    ).distinct()


def _assign_tiles(members: DataFrame, tile_weight: int, num_tasks: int) -> DataFrame:
    """Replicate each set to every `tile` of its slice, and assign each component's tiles to tasks round-robin.

    A tile pairs two slices, or a slice with itself. Slices of the highest-weight label are numbered last, and are never
    paired with each other.
    """
    slice_weight = f"least({tile_weight}, greatest({tile_weight * _MIN_TILE_FRACTION}, weight / sqrt(4 * {num_tasks})))"
    slice_counts = store(
        members.groupBy("family", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("family")
        .agg(
            F.max(struct("weight", "label")).alias("main"),
            F.sum("weight").alias("weight"),
        )
        .selectExpr(
            "family",
            "main.label AS main",
            f"int(ceil((weight - main.weight) / {slice_weight})) AS other_slices",
            f"int(ceil(main.weight / {slice_weight})) AS main_slices",
        )
    )
    is_main = col("label") == col("main")
    other_slices = col("other_slices")
    main_slices = col("main_slices")
    slice_id = when(
        is_main, other_slices + hash_bucket("doc_id", main_slices)
    ).otherwise(hash_bucket("doc_id", other_slices))
    partner_slice_ids = sequence(
        lit(0), when(is_main, other_slices).otherwise(other_slices + main_slices) - 1
    )
    return (
        members.join(slice_counts, "family")
        .select("*", slice_id.alias("own"), explode(partner_slice_ids).alias("partner"))
        .withColumn(
            "tile",
            expr("bigint(greatest(own, partner)) * other_slices + least(own, partner)"),
        )
        .selectExpr(
            f"int(pmod(hash(family) + tile, {num_tasks})) AS task",
            "family",
            "tile",
            "own <= partner AS is_left",
            "own >= partner AS is_right",
            "label",
            "shingles",
        )
    )


def _find_similar_pairs(
    left: pa.ChunkedArray, right: pa.ChunkedArray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the indices of similar set pairs. Overlaps are products of incidence matrices over the common elements."""
    sizes = [
        pc.list_value_length(side).to_numpy().astype(np.int64) for side in (left, right)
    ]
    elements = [pc.list_flatten(side).to_numpy() for side in (left, right)]
    common = np.intersect1d(*elements)
    incidences = []
    for side_elements, side_sizes in zip(elements, sizes, strict=True):
        order = np.argsort(side_elements)
        column = np.searchsorted(common, side_elements[order])
        is_common = np.searchsorted(common, side_elements[order], "right") > column
        incidences.append(
            (
                len(side_sizes),
                parent_indices(side_sizes)[order[is_common]],
                column[is_common],
            )
        )
    overlap = np.zeros((len(left), len(right)), np.int64)
    for batch_start in range(0, len(common), _COLUMN_BATCH_SIZE):
        blocks = []
        for num_sets, rows, columns in incidences:
            start, end = np.searchsorted(
                columns, [batch_start, batch_start + _COLUMN_BATCH_SIZE]
            )
            blocks.append(np.zeros((num_sets, _COLUMN_BATCH_SIZE), np.float32))
            blocks[-1][rows[start:end], columns[start:end] - batch_start] = 1
        overlap += (blocks[0] @ blocks[1].T).astype(np.int16)
    return np.nonzero(is_similar(overlap, sizes[0][:, None] + sizes[1], threshold))
