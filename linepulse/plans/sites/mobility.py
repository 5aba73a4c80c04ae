"""Subscriber line locations by daypart, and the graph of movements between sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
)

from linepulse.functions.scalar import first_match
from linepulse.functions.telecom import (
    DAY_SITE,
    EVENING_SITE,
    NIGHT_SITE,
    SITE_COLUMNS,
    kbit_to_gb,
    site_id,
)
from linepulse.operators.graph import connected_components, page_rank
from linepulse.operators.joins import with_group_aggregate
from linepulse.plans.lines import LineViews, join_lines
from linepulse.sources.registry import KEY
from linepulse.sources.tables import read_table
from linepulse.storage.scratch import materialize

DAYPARTS = ("day", "evening", "night")


def site_fallback_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which daypart each site was resolved from, and how often another daypart has a different site."""
    resolved_from = first_match(
        [(isnotnull(column), column) for column in SITE_COLUMNS], "none"
    )
    has_site_mismatch = (col(EVENING_SITE) != col("site_id")) | (
        col(NIGHT_SITE) != col("site_id")
    )
    return (
        read_table(spark, data_dir, "device_location")
        .withColumns({"site_id": site_id(), "resolved_from": resolved_from})
        .groupBy("site_id", "resolved_from")
        .agg(
            count("*").alias("row_count"),
            count_distinct(KEY).alias("msisdns"),
            count_if(has_site_mismatch).alias("disagreeing_rows"),
        )
    )


def site_daypart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that each site serves by day, in the evening and at night, for capacity planning."""
    stack_args = ", ".join(
        f"{column}, {1 << bit}" for bit, column in enumerate(SITE_COLUMNS)
    )
    peak = greatest(*(f"{daypart}_lines" for daypart in DAYPARTS))
    return (
        read_table(spark, data_dir, "device_location")
        .selectExpr(KEY, f"stack(3, {stack_args}) AS (site_id, part_bit)")
        .where("msisdn IS NOT NULL AND site_id IS NOT NULL")
        .groupBy("site_id", KEY)
        .agg(bit_or("part_bit").alias("parts"))
        .groupBy("site_id")
        .agg(
            *(
                expr(f"sum(getbit(parts, {bit})) AS {daypart}_lines")
                for bit, daypart in enumerate(DAYPARTS)
            ),
            count("*").alias("any_lines"),
        )
        .withColumn(
            "busiest",
            first_match(
                [(col(f"{daypart}_lines") == peak, daypart) for daypart in DAYPARTS]
            ),
        )
    )


def site_commute_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute origin-destination flows of lines and their data traffic from night sites to day sites."""
    line_views = LineViews(spark, data_dir)
    commuters_df = (
        line_views.locations()
        .selectExpr(KEY, f"{NIGHT_SITE} AS night_site", f"{DAY_SITE} AS day_site")
        .dropna()
    )
    # Aggregate both directions of a site pair in one row to get the net flow without a self-join.
    flows_df = materialize(
        join_lines(commuters_df, line_views.data())
        .withColumn("upward", expr("night_site <= day_site"))
        .groupBy(
            expr("least(night_site, day_site) AS low"),
            expr("greatest(night_site, day_site) AS high"),
        )
        .agg(
            expr("count_if(upward) AS up"),
            expr("count_if(NOT upward) AS down"),
            expr("sum(if(upward, data_traffic, NULL)) AS up_traffic"),
            expr("sum(if(upward, NULL, data_traffic)) AS down_traffic"),
        )
        .selectExpr("""stack(2, low, high, up, if(low = high, 0, up - down), up_traffic,
                        high, low, down, down - up, down_traffic)
               AS (night_site, day_site, line_count, net_lines, traffic)""")
        .where("line_count > 0")
    )
    return with_group_aggregate(
        flows_df,
        "night_site",
        F.sum,
        "line_count",
        "origin_lines",
        spread_by="day_site",
    ).select(
        "night_site",
        "day_site",
        "line_count",
        expr("line_count / origin_lines AS share_of_origin"),
        "net_lines",
        kbit_to_gb(col("traffic")).alias("data_gb"),
    )


def site_catchment_areas(
    spark: SparkSession, data_dir: str, min_commuters: int = 3
) -> DataFrame:
    """Group sites into catchment areas using connected components.

    Two sites are linked if at least `min_commuters` lines use one by day and the other at night.
    """
    site_pairs_df = materialize(
        LineViews(spark, data_dir)
        .locations()
        .groupBy(
            least(DAY_SITE, NIGHT_SITE).alias("a"),
            greatest(DAY_SITE, NIGHT_SITE).alias("b"),
        )
        .count()
        .where("a IS NOT NULL")
        .selectExpr("a", "b", f"a <> b AND count >= {min_commuters} AS linked")
    )
    sites_df = (
        site_pairs_df.selectExpr("explode(array(a, b)) AS node", "linked")
        .groupBy("node")
        .agg(count_if("linked").alias("links"))
        .join(connected_components(site_pairs_df.where("linked")), "node", "left")
        .selectExpr(
            "node AS site_id",
            "coalesce(component, node) AS area_id",
            "links",
            "1L AS one",
        )
    )
    with_area_size_df = with_group_aggregate(
        sites_df, "area_id", F.sum, "one", "area_sites", spread_by="site_id"
    )
    return with_area_size_df.select("site_id", "area_id", "area_sites", "links")


def site_importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by weighted PageRank over the lines' daily transitions: night to day to evening to night."""
    stack_args = f"{NIGHT_SITE}, {DAY_SITE}, {DAY_SITE}, {EVENING_SITE}, {EVENING_SITE}, {NIGHT_SITE}"
    edges_df = materialize(
        LineViews(spark, data_dir)
        .locations()
        .selectExpr(f"stack(3, {stack_args}) AS (source, target)")
        .where("source IS NOT NULL")
        .groupBy("source", "target")
        .agg(expr("count_if(source <> target) AS weight"))
    )
    nodes_df = (
        edges_df.selectExpr(
            "stack(2, source, 0L, weight, target, weight, 0L) AS (node, moves_in, moves_out)"
        )
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    return nodes_df.join(
        page_rank(nodes_df, edges_df.where("weight > 0")), "node"
    ).selectExpr("node AS site_id", "moves_in", "moves_out", "rank AS importance")
