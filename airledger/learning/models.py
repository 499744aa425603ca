"""Model training, persistence and scoring.

Each training run saves a new model to the warehouse, scores with the saved copy and logs its
holdout metric. The model is registered as the current version in the same commit as the log entry.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from airledger.sources.scratch import materialize_with_metric
from airledger.sources.tables import Table
from airledger.sources.warehouse import Warehouse

MODEL_LOG = Table(
    "model_log",
    {
        "model": "string",
        "trained_at": "timestamp_ntz",
        "folder": "string",
        "measure": "string",
        "quality": "double",
    },
    stamped=("trained_at",),
)

_CURRENT_MODELS = "models"
_REG_PARAM = 0.003


def train_classifier(warehouse: Warehouse, name: str, examples: DataFrame) -> DataFrame:
    """Fit a logistic regression and add each example's positive-class probability as ``score``.

    The logged metric is ROC AUC, or null unless the holdout set contains both classes.
    """
    examples, label_stats = _with_label_summary(examples)
    if label_stats.training_varies:
        estimator = LogisticRegression(featuresCol="vector", regParam=_REG_PARAM)
        stages = [estimator.fit(_prepare_training_data(examples))]
    else:
        stages = [build_constant_model(label_stats.training_mean)]

    def compute_roc_auc(scored: DataFrame) -> float | None:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        return (
            evaluator.evaluate(scored.filter("held_out"))
            if label_stats.held_out_varies
            else None
        )

    return publish_model(
        warehouse, name, stages, examples, "area_under_roc", compute_roc_auc
    )


def train_forecaster(warehouse: Warehouse, name: str, examples: DataFrame) -> DataFrame:
    """Fit a linear regression on the log-transformed label and add the forecast as ``score``.

    The logged metric is root mean squared logarithmic error (RMSLE).
    """
    examples, label_stats = _with_label_summary(examples)
    if label_stats.training_varies:
        estimator = LinearRegression(
            featuresCol="vector", regParam=_REG_PARAM, solver="normal"
        )
        model = estimator.fit(
            _prepare_training_data(examples).withColumn("label", F.log1p("label"))
        )
        stages = [
            model.setPredictionCol("logged"),
            _build_sql_predictor("greatest(expm1(logged), 0)"),
        ]
    else:
        stages = [build_constant_model(label_stats.training_mean)]

    def compute_rmsle(scored: DataFrame) -> float | None:
        log_error = F.log1p("score") - F.log1p("label")
        return (
            scored.filter("held_out")
            .agg(F.sqrt(F.avg(log_error * log_error)))
            .first()[0]
        )

    return publish_model(warehouse, name, stages, examples, "log_error", compute_rmsle)


def publish_model(
    warehouse: Warehouse,
    name: str,
    stages: list[Transformer],
    df: DataFrame,
    metric_name: str,
    evaluate: Callable[[DataFrame], float | None],
) -> DataFrame:
    """Save a fitted model as the current version of ``name`` and return ``df`` with its scores."""
    model_dir = f"_models/{name}/{uuid4().hex}"
    PipelineModel(stages).save(f"{warehouse.root}/{model_dir}")
    scored = _score_with_saved_model(f"{warehouse.root}/{model_dir}", df)
    log_entry = {
        "model": name,
        "folder": model_dir,
        "measure": metric_name,
        "quality": evaluate(scored),
    }
    with warehouse.transaction() as tx:
        tx.append_records(MODEL_LOG, [log_entry])
        tx.progress.setdefault(_CURRENT_MODELS, {})[name] = model_dir
    logging.getLogger(__name__).info(
        "model %(model)s: %(measure)s is %(quality)s", log_entry
    )
    return scored


def score(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Add a ``score`` column by applying the current version of model ``name`` to ``features``."""
    return _score_with_saved_model(
        f"{warehouse.root}/{warehouse.snapshot().progress[_CURRENT_MODELS][name]}", df
    )


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Assemble the ``features`` struct into an MLlib ``vector`` column."""
    feature_names = df.schema["features"].dataType.names
    return df.withColumn(
        "vector",
        array_to_vector(F.array(*[f"features.{name}" for name in feature_names])),
    )


def build_constant_model(value: float | None) -> Transformer:
    """Build a constant predictor, the fallback when training data is empty or has no variance."""
    return _build_sql_predictor(repr(value or 0.0))


def _score_with_saved_model(path: str, df: DataFrame) -> DataFrame:
    predictions = PipelineModel.load(path).transform(with_feature_vector(df))
    has_probability = "probability" in predictions.columns
    score_col = (
        vector_to_array(F.col("probability"))[1]
        if has_probability
        else F.col("prediction")
    )
    return predictions.select(*df.columns, score_col.alias("score")).drop("features")


def _with_label_summary(examples: DataFrame) -> tuple[DataFrame, Row]:
    label = F.col("label").cast("double")
    training_label = F.when(~F.col("held_out"), label)
    holdout_label = F.when(F.col("held_out"), label)
    summary = F.struct(
        F.avg(training_label).alias("training_mean"),
        (F.min(training_label) < F.max(training_label)).alias("training_varies"),
        (F.min(holdout_label) < F.max(holdout_label)).alias("held_out_varies"),
    )
    return materialize_with_metric(examples, summary)


def _prepare_training_data(examples: DataFrame) -> DataFrame:
    return with_feature_vector(examples.filter("not held_out"))


def _build_sql_predictor(expression: str) -> Transformer:
    return SQLTransformer(
        statement=f"SELECT *, double({expression}) AS prediction FROM __THIS__"
    )
