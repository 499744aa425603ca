"""K-means segmentation of MSISDNs by service mix."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.learning.models import (
    build_constant_model,
    publish_model,
    with_feature_vector,
)
from airledger.operators.parallel import run_in_parallel
from airledger.sources.scratch import materialize, materialize_counted
from airledger.sources.tables import CALL_TYPES
from airledger.sources.warehouse import Warehouse

SHARE_COLUMNS = [f"{call_type.lower()}_share" for call_type in CALL_TYPES]

# K-means can converge to a poor local optimum, so run it with several seeds and keep the best model.
_KMEANS_RESTARTS = 3


def compute_service_mix(cdrs: DataFrame) -> DataFrame:
    """Compute each service's share of records per MSISDN, as columns and a ``features`` struct."""
    call_type = F.col("call_type")
    shares = [F.count_if(call_type == service) / F.count("*") for service in CALL_TYPES]
    return (
        cdrs.filter(call_type.isin(*CALL_TYPES))
        .groupBy("subscriber_msisdn")
        .agg(*[share.alias(name) for name, share in zip(SHARE_COLUMNS, shares)])
        .withColumn("features", F.struct(*SHARE_COLUMNS))
    )


def train_segments(
    warehouse: Warehouse, name: str, service_mix: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Fit and save a k-means model, and add each row's nearest cluster as ``segment``.

    Identical feature vectors are deduplicated into one weighted point. The number of segments is
    reduced only if there are too few distinct points. The logged metric is the sum of squared
    distances to the centroids.
    """
    service_mix = materialize(service_mix)
    points, num_points = materialize_counted(service_mix.groupBy("features").count())
    model, cost = build_constant_model(0.0), 0.0
    if num_points > 1:
        model = _fit_best_kmeans(
            with_feature_vector(points), min(num_segments, num_points)
        )
        cost = model.summary.trainingCost
    scored = publish_model(
        warehouse, name, [model], service_mix, "squared_distance", lambda _: cost
    )
    return scored.withColumn("segment", F.col("score").cast("int")).drop("score")


def _fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # One initialisation step per cluster yields enough distinct centroids even on tiny inputs.
        kmeans = KMeans(
            featuresCol="vector",
            weightCol="count",
            k=num_clusters,
            initSteps=num_clusters,
        )
        return kmeans.setSeed(seed).fit(points)

    def ranking_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    models = run_in_parallel(
        points.sparkSession, *[partial(fit, seed) for seed in range(_KMEANS_RESTARTS)]
    )
    return min(models, key=ranking_key)
