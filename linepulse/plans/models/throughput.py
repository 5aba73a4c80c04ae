"""Log-linear models of 4G download throughput with multiplicative site and device effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, exp, isnull, lit, log

from linepulse.functions.scalar import first_match, positive_or_null
from linepulse.operators.joins import lookup_join
from linepulse.operators.linear import fit_group_effects
from linepulse.plans.lines import LineViews, join_lines
from linepulse.plans.models import features
from linepulse.plans.models.classifier import write_quality_report
from linepulse.sources.registry import KEY, SUBSCRIBERS
from linepulse.storage.warehouse import MARTS, Warehouse


def site_device_effects(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Compute each site's throughput index relative to the network, both raw and adjusted for device mix.

    `penalty` shrinks the adjusted index towards 1 for sites with few lines.
    """
    views = LineViews(spark, data_dir)
    measured_df = (
        views.subscribers()
        .where(col("screen_type").isin(*SUBSCRIBERS.accepted_values["screen_type"]))
        .join(views.sites().dropna(), KEY)
        .join(views.data().where("dl_throughput_4g > 0"), KEY)
    )
    table = features.build_feature_table(
        measured_df,
        [features.log_speed().alias("log_speed")],
        features.one_hot("screen_type"),
    )
    centred_df, _ = _centre_log_speed(table.rows)
    return fit_group_effects(
        centred_df, "site_id", table.names, "log_speed", penalty
    ).groups.selectExpr(
        "site_id",
        "members AS measured_lines",
        "exp(mean_target) AS raw_index",
        "exp(effect) AS adjusted_index",
    )


def missing_throughput_estimates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    penalty: float = 2.0,
) -> DataFrame:
    """Estimate every subscriber's 4G throughput from site, device and voice quality, to impute missing values.

    20% of the measured lines are held out from training and used to report the test error.
    """
    views = LineViews(spark, data_dir)
    throughput = positive_or_null("dl_throughput_4g")
    table = features.build_feature_table(
        join_lines(views.subscribers(), views.sites(), views.voice(), views.data()),
        keep=[
            first_match(
                [(isnull(throughput), "missing"), (features.is_holdout(), "test")],
                "train",
            ).alias("split"),
            throughput.alias("measured_throughput"),
            log(throughput).alias("log_speed"),
        ],
        features=features.one_hot("screen_type")
        | features.volte_features()
        | features.voice_features(),
    )
    input_exprs = features.build_model_input_exprs(
        table.rows.where("split = 'train'"), table.names
    )
    inputs_df = table.rows.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in input_exprs.items())
    )
    train_df, mean = _centre_log_speed(inputs_df.where("split = 'train'"))
    model = fit_group_effects(
        train_df, "site_id", list(input_exprs), "log_speed", penalty
    )

    estimate = exp(lit(mean) + model.linear_part + coalesce("effect", lit(0.0)))
    estimates_df = lookup_join(
        inputs_df, model.groups, "site_id", spread_by=KEY
    ).select(
        KEY, "split", "measured_throughput", estimate.alias("estimated_throughput")
    )
    warehouse = Warehouse(spark, warehouse_dir)
    stored_df = warehouse.replace(MARTS, "throughput_estimates", estimates_df)
    test_metrics_df = stored_df.where("split = 'test'").selectExpr(
        "count(*) AS lines",
        "avg(measured_throughput) AS mean_throughput",
        "avg(abs(estimated_throughput - measured_throughput)) AS mean_absolute_error",
    )
    write_quality_report(warehouse, "throughput_estimates", test_metrics_df)
    return stored_df


def _centre_log_speed(df: DataFrame) -> tuple[DataFrame, float | None]:
    """Mean-centre `log_speed` and return the centred DataFrame and the original mean."""
    mean = df.agg(avg("log_speed")).first()[0]
    return df.withColumn("log_speed", col("log_speed") - lit(mean)), mean
