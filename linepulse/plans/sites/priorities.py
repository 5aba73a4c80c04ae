"""Investment planning reports: site upgrade priority and outage exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
)

from linepulse.functions.scalar import positive_or_null
from linepulse.functions.telecom import SITE_COLUMNS, kbit_to_gb
from linepulse.operators.ranking import with_running_totals
from linepulse.operators.sequences import merge_spans
from linepulse.plans.complaints.tickets import site_complaint_spikes
from linepulse.plans.lines import LineViews
from linepulse.sources.registry import KEY


def site_5g_rollout_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by the total download time of their lines without 5G, which an upgrade would reduce.

    Download time is traffic divided by throughput, so busy or slow sites rank first. `cumulative_share` is
    the share of that time, network-wide, covered by upgrading all sites up to and including that priority.
    """
    line_views = LineViews(spark, data_dir)
    sites_df = (
        line_views.data()
        .where(
            "dl_traffic_4g > 0 AND dl_throughput_4g > 0 AND coalesce(dl_traffic_5g, 0) <= 0"
        )
        .join(line_views.sites().dropna(), KEY)
        .groupBy("site_id")
        .agg(
            count("*").alias("lines_without_5g"),
            kbit_to_gb(F.sum("dl_traffic_4g")).alias("dl_4g_gb"),
            expr("sum(dl_traffic_4g / dl_throughput_4g) AS waiting"),
            expr(
                "sum(dl_traffic_4g) / sum(dl_traffic_4g / dl_throughput_4g) AS effective_throughput"
            ),
        )
        .withColumns({"longest_first": -col("waiting"), "sites": lit(1)})
    )
    return with_running_totals(
        sites_df, [], ["longest_first", "site_id"], ["sites", "waiting"]
    ).selectExpr(
        "sites_so_far AS priority",
        "site_id",
        "lines_without_5g",
        "dl_4g_gb",
        "effective_throughput",
        "waiting / waiting_total AS share_of_waiting",
        "waiting_so_far / waiting_total AS cumulative_share",
    )


def site_outage_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive days of complaint spikes into outages and report the subscribers and revenue exposed.

    Most subscribers never complain, so everyone who uses the site in any daypart counts as exposed.
    """
    line_views = LineViews(spark, data_dir)
    spikes_df = site_complaint_spikes(spark, data_dir).selectExpr(
        "*", "dt AS first_dt", "dt AS last_dt"
    )
    exposure_df = (
        line_views.subscribers()
        .join(line_views.locations(), KEY)
        .withColumn("site_id", explode(array_distinct(array(*SITE_COLUMNS))))
        .groupBy("site_id")
        .agg(
            count("*").alias("exposed_subs"),
            count_if(col("p_segment") == "High Value").alias("exposed_high_value_subs"),
            F.sum(positive_or_null("arpu")).alias("exposed_revenue"),
        )
    )
    return (
        merge_spans(
            spikes_df, "site_id", 1, [F.max("complainants").alias("peak_complainants")]
        )
        .drop("span_no")
        .join(exposure_df, "site_id", "left")
        .fillna(0)
    )
