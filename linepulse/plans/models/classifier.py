"""Training, persistence and evaluation of binary classifiers for subscriber lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, count_if, lit

from linepulse.operators.joins import union_all
from linepulse.operators.ranking import with_running_totals
from linepulse.plans.models.features import (
    FeatureTable,
    is_holdout,
    build_model_input_exprs,
)
from linepulse.sources.tables import create_small_df
from linepulse.storage.files import OwnedFolder
from linepulse.storage.warehouse import MARTS, QUALITY, Warehouse

log = logging.getLogger(__name__)

# Ridge penalty as an equivalent number of lines, so it stabilises small samples and barely affects large ones.
PRIOR_LINES = 200


def build_preprocessing_stages(
    train_df: DataFrame, feature_cols: Sequence[str]
) -> list[Transformer]:
    """Build stages that scale features using `train_df` statistics and assemble the `features` vector."""
    input_exprs = build_model_input_exprs(train_df, feature_cols)
    scaling_sql = ", ".join(f"{expr} AS {name}" for name, expr in input_exprs.items())
    return [
        SQLTransformer(statement=f"SELECT *, {scaling_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(input_exprs), outputCol="features"),
    ]


def fit_logistic_regression(
    df: DataFrame, label_col: str, output_col: str
) -> Transformer:
    """Fit a logistic regression on `features` that adds `output_col`, the probability that `label_col` is true.

    Uses iteratively reweighted least squares (IRLS), which takes about six passes where gradient methods
    take a hundred.
    """
    num_features = df.schema["features"].metadata["ml_attr"]["num_attrs"]
    # Laplace smoothing: one pseudo-observation per class at the feature means keeps the
    # coefficients finite if a class never occurs.
    prior_df = create_small_df(
        df.sparkSession, [(0.0,), (1.0,)], "label double"
    ).withColumn("features", array_to_vector(array_repeat(lit(0.0), num_features)))
    train_df = union_all(
        [df.select("features", col(label_col).cast("double").alias("label")), prior_df]
    ).persist()
    try:
        penalty = PRIOR_LINES / train_df.count()
        glm = GeneralizedLinearRegression(
            family="binomial", regParam=penalty, tol=1e-3, predictionCol=output_col
        )
        return glm.fit(train_df)
    finally:
        train_df.unpersist()


def evaluate_scores(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with the line count, observed rate, mean score and exact ROC AUC (ties count as half)."""
    counts_df = df.groupBy(score_col).agg(
        count_if(label_col).alias("hits"), count_if(~col(label_col)).alias("misses")
    )
    return with_running_totals(counts_df, [], [score_col], ["misses"]).selectExpr(
        "coalesce(sum(hits + misses), 0) AS lines",
        "sum(hits) / sum(hits + misses) AS observed_rate",
        f"sum((hits + misses) * {score_col}) / sum(hits + misses) AS mean_score",
        "try_divide(sum(hits * (misses_so_far - misses / 2)), double(sum(hits)) * sum(misses)) AS area_under_roc",
    )


def write_quality_report(
    warehouse: Warehouse, name: str, summary_df: DataFrame
) -> None:
    """Write a model's one-row summary to `quality.<name>_report` and log it."""
    log.info(
        "%s: %s",
        name,
        warehouse.replace(QUALITY, f"{name}_report", summary_df).first().asDict(),
    )


def train_and_score(
    warehouse: Warehouse, name: str, table: FeatureTable, label_col: str, score_col: str
) -> DataFrame:
    """Train on the non-holdout lines, save the model and score every line with the saved model.

    Writes the scores to `marts.<name>`, records the model path in that table's metadata and reports
    holdout metrics.
    """
    df = table.rows.withColumn("held_out", is_holdout())
    path = f"{OwnedFolder(warehouse.spark, warehouse.path('models'), name).path}/model"
    train_df = df.where("NOT held_out")
    stages = build_preprocessing_stages(train_df, table.names)
    PipelineModel(
        [
            *stages,
            fit_logistic_regression(
                PipelineModel(stages).transform(train_df), label_col, score_col
            ),
        ]
    ).save(path)
    scored_df = (
        PipelineModel.load(path)
        .transform(df)
        .select("msisdn", "held_out", label_col, score_col)
    )
    stored_df = warehouse.replace(MARTS, name, scored_df, model=path)
    write_quality_report(
        warehouse,
        name,
        evaluate_scores(stored_df.where("held_out"), label_col, score_col),
    )
    return stored_df
