"""Subscriber clustering by revenue and usage."""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, count, expm1, expr, lit, log1p

from linepulse.functions.scalar import non_negative_or_null
from linepulse.operators.joins import union_all
from linepulse.operators.linear import NotConverged, build_standardization_exprs
from linepulse.plans.lines import LineViews, join_lines
from linepulse.sources.registry import KEY
from linepulse.storage.scratch import materialize
from linepulse.storage.warehouse import MARTS, Warehouse

USAGE_COLUMNS = ("arpu", "voice_traffic", "data_traffic")


def subscriber_usage_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clusters: int = 5,
    seed: int = 1,
    max_steps: int = 200,
) -> DataFrame:
    """Run k-means on standardised log revenue, voice and data usage, to complement the assigned segments.

    Returns each subscriber's cluster and distance to its centroid, or nulls if a value is missing or negative.
    Writes each cluster's size, centroid and typical values in original units to `marts.usage_cluster_centres`.
    Emits a `NotConverged` warning if k-means reaches `max_steps` iterations.
    """
    views = LineViews(spark, data_dir)
    log_cols = [f"log_{name}" for name in USAGE_COLUMNS]
    usage_df = materialize(
        join_lines(views.subscribers(), views.data()).select(
            KEY,
            *(
                log1p(non_negative_or_null(name)).alias(f"log_{name}")
                for name in USAGE_COLUMNS
            ),
        )
    )
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in log_cols))
    complete_df = usage_df.where(is_complete)
    scaling_exprs = build_standardization_exprs(complete_df, log_cols)
    scaled_df = complete_df.selectExpr(
        "*", *(f"{scaling_exprs[f'log_{name}']} AS {name}" for name in USAGE_COLUMNS)
    )

    if scaled_df.isEmpty():
        clustered_df = scaled_df.withColumn("cluster_id", lit(0))
    else:
        vectors_df = VectorAssembler(
            inputCols=list(USAGE_COLUMNS), outputCol="features"
        ).transform(scaled_df)
        model = KMeans(
            k=clusters,
            seed=seed,
            maxIter=max_steps,
            tol=0.005,
            predictionCol="cluster_id",
        ).fit(vectors_df)
        if model.summary.numIter >= max_steps:
            warnings.warn(
                f"the usage clusters had not settled after {max_steps} steps",
                NotConverged,
                stacklevel=2,
            )
        clustered_df = model.transform(vectors_df)

    summary_df = clustered_df.groupBy("cluster_id").agg(
        count("*").alias("subs"),
        *(avg(name).alias(f"centre_{name}") for name in USAGE_COLUMNS),
        *(expm1(avg(f"log_{name}")).alias(f"typical_{name}") for name in USAGE_COLUMNS),
    )
    centroids_df = Warehouse(spark, warehouse_dir).replace(
        MARTS, "usage_cluster_centres", summary_df
    )
    squared_distance_sql = " + ".join(
        f"pow({name} - centre_{name}, 2)" for name in USAGE_COLUMNS
    )
    # One row per cluster, so the broadcast size is bounded.
    distances_df = clustered_df.join(broadcast(centroids_df), "cluster_id").selectExpr(
        KEY, "cluster_id", f"sqrt({squared_distance_sql}) AS distance"
    )
    return union_all([distances_df, usage_df.where(~is_complete).select(KEY)])
