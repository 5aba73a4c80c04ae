"""Tests that compare the generic operators with brute-force Python results, using cluster-like query plans."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from linepulse.operators import graph
from linepulse.operators.joins import (
    asof_join,
    null_safe_join,
    lookup_join,
    with_group_aggregate,
)
from linepulse.operators.keys import latest_per_key, one_row_per_key
from linepulse.operators.ranking import (
    exact_percentiles,
    with_row_number,
    with_running_totals,
)
from linepulse.operators.sequences import merge_spans
from linepulse.plans.sites.mobility import site_importance_rank
from linepulse.sources.tables import create_small_df
from linepulse.storage.scratch import materialize
from tests.comparison import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def day(number: int) -> date:
    return date(2025, 1, 1) + timedelta(days=number)


def exact_page_rank(nodes: list, weights: dict[tuple, int]) -> np.ndarray:
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[nodes.index(source), nodes.index(target)] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )


@pytest.fixture(scope="module")
def skewed():
    """Return (id, group, value) rows with one hot group, a null group and many tied values."""
    rng = random.Random(3)
    groups = ("hot", "hot", "hot", "a", None)
    return [
        (n, rng.choice(groups), float(rng.choice((0, rng.randrange(-50, 50)))))
        for n in range(900)
    ]


def test_one_row_per_key_deduplicates_and_drops_conflicts(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (2, "a", None),
        (2, None, "a"),
        (3, "", "b"),
        (3, None, "b"),
    ]
    rows += [(4, None, None), (None, "a", "b")]
    deduplicated_df = one_row_per_key(
        create_small_df(spark, rows, "k int, x string, y string").repartition(3), "k"
    )
    assert_same_rows(deduplicated_df.collect(), [(1, "a", None), (4, None, None)])


@pytest.mark.parametrize("order", [["id"], ["major", "id"]])
def test_latest_per_key_returns_whole_row_including_nulls(spark, order):
    versions = [(1, 1, 1, "old"), (1, 2, 9, None), (1, 2, 9, None)]
    df = create_small_df(spark, versions, "k int, major int, id int, x string")
    assert_same_rows(latest_per_key(df, ["k"], order).collect(), [(1, 2, 9, None)])


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_small_df(
        spark, [(None, "a", 1), ("x", None, 2)], "p string, q string, l int"
    )
    right_df = create_small_df(
        spark, [(None, "a", 3), (None, None, 4)], "p string, q string, r int"
    )
    joined_df = null_safe_join(left_df, right_df, ["p", "q"], "full")
    assert_same_rows(
        joined_df.collect(),
        [(None, "a", 1, 3), ("x", None, 2, None), (None, None, None, 4)],
    )


def test_asof_join_includes_same_day_and_excludes_future_rows(spark):
    left_df = create_small_df(
        spark, [(1, day(0)), (1, day(5)), (1, day(9)), (2, day(9))], "k int, dt date"
    )
    right_df = create_small_df(
        spark,
        [(1, day(1), 10), (1, day(5), None), (1, day(10), 30)],
        "k int, dt date, v int",
    )
    assert_same_rows(
        asof_join(left_df, right_df, "k", "dt", "seen").collect(),
        [
            (1, day(0), None, None),
            (1, day(5), day(5), None),
            (1, day(9), day(5), None),
            (2, day(9), None, None),
        ],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_plain_join_and_distributes_hot_and_null_keys(spark, how):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k", "id"
    )
    lookup_df = materialize(spark.range(1500).selectExpr("id AS k", "-id AS v"))
    joined_rows = (
        lookup_join(df, lookup_df, "k", "id", how)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in joined_rows], df.join(lookup_df, "k", how).collect()
    )
    assert max(Counter(row.task for row in joined_rows).values()) < 750


def test_small_lookup_is_broadcast_without_salting(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1MB"})
    lookup_join(spark.range(9), materialize(spark.range(3)), "id", "id").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_salted_group_aggregate_matches_unsalted_sum(spark, skewed):
    df = create_small_df(spark, skewed, "id int, g string, v double")
    totals = {
        group: sum(v for _, g, v in skewed if g == group) for group in ("hot", "a")
    }
    result_df = with_group_aggregate(
        df, "g", F.sum, "v", "total", spread_by="id"
    ).select("id", "total")
    assert_same_rows(result_df.collect(), [(n, totals[g]) for n, g, _ in skewed if g])


def test_row_numbers_and_running_totals_continue_across_partitions(spark, skewed):
    df = create_small_df(spark, skewed, "id int, g string, v double")
    row_numbers, totals = [], []
    for group in ("hot", "a", None):
        members = sorted((v, n) for n, g, v in skewed if g == group)
        sums = np.cumsum([v for v, _ in members]).tolist()
        row_numbers += [
            (n, row_number, len(members))
            for row_number, (_, n) in enumerate(members, start=1)
        ]
        totals += [
            (n, running_total, sums[-1]) for (_, n), running_total in zip(members, sums)
        ]
    assert_same_rows(
        with_row_number(df, ["g"], ["v", "id"]).drop("g", "v").collect(), row_numbers
    )
    assert_same_rows(
        with_running_totals(df, ["g"], ["v", "id"], ["v"]).drop("g", "v").collect(),
        totals,
    )


def test_percentiles_interpolate_like_numpy(spark, skewed):
    rows = [*skewed, (-1, "single", 7.0)]
    quantiles = {"low": 0.0, "p10": 0.1, "p87": 0.87, "high": 1.0}
    expected = []
    for group in ("hot", "a", None, "single"):
        values = [v for _, g, v in rows if g == group]
        expected.append(
            (
                group,
                len(values),
                *np.quantile(values, list(quantiles.values())).tolist(),
            )
        )
    df = create_small_df(spark, rows, "id int, g string, v double")
    assert_same_rows(exact_percentiles(df, ["g"], "v", quantiles).collect(), expected)


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    spans = [
        (1, day(first), day(last))
        for first, last in ((0, 9), (2, 3), (10, 10), (12, 13), (13, 15))
    ]
    merged_df = merge_spans(
        create_small_df(spark, spans, "k int, first_dt date, last_dt date"),
        "k",
        1,
        [count("*")],
    )
    assert_same_rows(
        merged_df.collect(), [(1, 1, day(0), day(10), 3), (1, 2, day(12), day(15), 2)]
    )


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 140)),
        (200, 201),
        (201, 202),
        (202, 200),
    ]
    components_df = graph.connected_components(
        create_small_df(spark, [*edges, (300, 300), edges[0]], "a int, b int")
    )
    assert_same_rows(
        components_df.collect(),
        [(node, node // 100 * 100) for node in {n for e in edges for n in e}],
    )


def test_page_rank_is_exact_when_hub_is_sharded(spark, monkeypatch):
    monkeypatch.setattr(graph, "WEIGHT_PER_SHARD", 10)
    weights = (
        {(0, leaf): leaf for leaf in range(1, 12)}
        | {(leaf, leaf + 1): 1 for leaf in range(1, 14)}
        | {(5, 0): 3}
    )
    nodes = list(range(16))
    ranks_df = graph.page_rank(
        create_small_df(spark, [(node,) for node in nodes], "node int"),
        create_small_df(
            spark,
            [(*edge, w) for edge, w in weights.items()],
            "source int, target int, weight bigint",
        ),
    )
    assert_same_rows(
        ranks_df.collect(), list(zip(nodes, exact_page_rank(nodes, weights).tolist()))
    )


def test_site_importance_matches_exact_page_rank(spark, sample_dir):
    _, locations = run_sql(
        "SELECT h01toh08_site, h09toh16_site, h17toh00_site FROM ${kept_locations}",
        sample_dir,
    )
    sites = sorted({site for visited in locations for site in visited} - {None})
    edges = (
        edge
        for visited in locations
        for edge in zip(visited, visited[1:] + visited[:1])
    )
    weights = Counter(edge for edge in edges if None not in edge and edge[0] != edge[1])
    expected = [
        (
            site,
            *(
                sum(n for edge, n in weights.items() if edge[endpoint] == site)
                for endpoint in (1, 0)
            ),
            rank,
        )
        for site, rank in zip(sites, exact_page_rank(sites, weights).tolist())
    ]
    assert_same_rows(site_importance_rank(spark, sample_dir).collect(), expected)
