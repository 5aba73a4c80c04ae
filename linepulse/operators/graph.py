"""Graph algorithms implemented as iterative joins.

Every pass is materialized to shared storage, which truncates lineage and limits recomputation after an
executor failure to one pass. Both algorithms spread the edges of high-degree nodes over many tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from linepulse.operators.joins import union_all, with_group_aggregate
from linepulse.operators.linear import gram_matrix, weighted_sum
from linepulse.storage.scratch import materialize

STEPS_PER_PASS = 8
WEIGHT_PER_SHARD = 1_000_000
LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked `node` of undirected `edges` (a, b) with its `component`, the smallest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never add edges and flatten a chain in about log(length) passes.
    """
    pairs = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    while True:
        pairs = materialize(_small_star(materialize(_large_star(pairs))))
        if _is_star_forest(pairs):
            roots = pairs.selectExpr("other AS node", "other").distinct()
            return pairs.unionByName(roots).withColumnRenamed("other", "component")


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_pairs = pairs.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    return (
        with_group_aggregate(
            symmetric_pairs, "node", F.min, "other", "smallest", spread_by="other"
        )
        .where("other > node")
        .selectExpr("other AS node", "least(smallest, node) AS other")
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    return (
        with_group_aggregate(
            pairs, "node", F.min, "other", "smallest", spread_by="other"
        )
        .selectExpr("if(other = smallest, node, other) AS node", "smallest AS other")
        .distinct()
    )


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node that links to a smaller node has no other link."""
    endpoints = pairs.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_larger)"
    )
    node_status = endpoints.groupBy("node").agg(
        expr("any(is_larger) AND count(*) > 1 AS unfinished")
    )
    return node_status.where("unfinished").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return the weighted PageRank (node, rank) of `nodes` (node) over `edges` (source, target, weight).

    Weights are counts, and both inputs are read more than once. Dangling nodes distribute their rank
    uniformly. This is equivalent to solving mass = 1 + damping * inflow(mass) and normalizing the result to
    sum to 1, so no step needs a global sum. A node's `residual` is its remaining error in that equation;
    the largest residual bounds every node's relative error, and iteration stops once it is within `tolerance`.

    Each pass runs several power iterations and then takes the combination with the smallest residual (reduced
    rank extrapolation), which converges in far fewer steps. If extrapolation ever does worse than power
    iteration's guaranteed rate, the remaining passes fall back to power iteration, which ensures termination.
    """
    iteration_session = _create_iteration_session(nodes.sparkSession)
    # Spark infers this filter for all steps but the last; making it explicit lets a pass reuse one shuffle of the links.
    links = materialize(
        _build_transition_links(nodes, edges, damping), iteration_session
    ).where("target IS NOT NULL")
    link_count, is_sharded = links.selectExpr("count(*)", "any(shards > 1)").first()
    iteration_session.conf.set(
        "spark.sql.shuffle.partitions", link_count // LINKS_PER_TASK + 1
    )
    state = links.where("stays").selectExpr(
        "target AS node", "shards", "0D AS mass", "1D AS residual"
    )
    residual_cols = [f"residual_{step}" for step in range(STEPS_PER_PASS + 1)]
    last_step_weights = np.eye(len(residual_cols))[-1]
    extrapolate, residual_bound = True, float("inf")
    while True:
        steps = materialize(
            _run_power_iterations(state, links, is_sharded, residual_cols)
        )
        initial_residual_sum, final_residual_max = steps.agg(
            F.sum(F.abs(residual_cols[0])), F.max(F.abs(residual_cols[-1]))
        ).first()
        if initial_residual_sum is None or final_residual_max <= tolerance:
            masses = materialize(
                _combine_steps(steps, residual_cols, last_step_weights),
                nodes.sparkSession,
            )
            return masses.select(
                "node", (col("mass") / masses.agg(F.sum("mass")).scalar()).alias("rank")
            )
        extrapolate = extrapolate and initial_residual_sum <= residual_bound
        residual_bound = initial_residual_sum * damping**STEPS_PER_PASS
        state = _combine_steps(
            steps,
            residual_cols,
            (
                _solve_min_residual_weights(gram_matrix(steps, residual_cols))
                if extrapolate
                else last_step_weights
            ),
        )


def _create_iteration_session(spark: SparkSession) -> SparkSession:
    """Create a session that plans each pass once and runs it as one job, since all steps have the same known size."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def _build_transition_links(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return edges with their damped transition probability (`share`), plus a state-carrying self-loop per node.

    A node with a high outgoing weight has its edges split across shards, each of which gets a copy of its state.
    """
    num_shards = expr(f"int(greatest(ceil(weight_out / {WEIGHT_PER_SHARD}), 1))")
    transitions = with_group_aggregate(
        edges, "source", F.sum, "weight", "weight_out", spread_by="target"
    ).select(
        col("source").alias("node"),
        pmod(F.hash("target"), num_shards).alias("shard"),
        "target",
        (damping * col("weight") / col("weight_out")).alias("share"),
        lit(False).alias("stays"),
    )
    self_loops = (
        union_all([nodes.select("node"), edges.selectExpr("source AS node", "weight")])
        .groupBy("node")
        .agg(F.sum("weight").alias("weight_out"))
        .withColumn("shards", num_shards)
        .selectExpr(
            "node",
            "0 AS shard",
            "node AS target",
            "0D AS share",
            "true AS stays",
            "shards",
        )
    )
    return union_all([transitions, self_loops])


def _run_power_iterations(
    state: DataFrame, links: DataFrame, is_sharded: bool, residual_cols: list[str]
) -> DataFrame:
    """Propagate the residual along the edges repeatedly, keeping each step's result as a column.

    Unless some node has several shards, each step's output is already partitioned by the next join key.
    """
    join_keys = ["node", "shard"] if is_sharded else ["node"]
    state = state.withColumnRenamed("residual", residual_cols[0])
    for step, residual_col in enumerate(residual_cols[1:], start=1):
        state_cols = ["mass", *residual_cols[:step]]
        if is_sharded:
            state = state.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
        state = (
            state.selectExpr(*join_keys, *state_cols)
            .join(links, join_keys)
            .groupBy(col("target").alias("node"))
            .agg(
                expr("max(shards) AS shards"),
                *(
                    expr(f"sum(if(stays, {column}, 0D)) AS {column}")
                    for column in state_cols
                ),
                expr(f"sum(share * {state_cols[-1]}) AS {residual_col}"),
            )
        )
    return state


def _solve_min_residual_weights(gram: np.ndarray) -> np.ndarray:
    """Return the step weights, summing to 1, that minimize the combined residual's sum of squares."""
    scale = np.sqrt(np.diag(gram))
    weights = (
        np.linalg.solve(
            gram / np.outer(scale, scale) + 1e-14 * np.eye(len(gram)), 1 / scale
        )
        / scale
    )
    return weights / weights.sum()


def _combine_steps(
    steps: DataFrame, residual_cols: list[str], weights: np.ndarray
) -> DataFrame:
    """Combine the steps into one state using `weights`. The mass after step k includes residuals 0 to k-1."""
    mass = col("mass") + weighted_sum(1 - np.cumsum(weights), residual_cols)
    return steps.select(
        "node",
        "shards",
        mass.alias("mass"),
        weighted_sum(weights, residual_cols).alias("residual"),
    )
