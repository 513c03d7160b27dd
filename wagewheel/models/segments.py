"""Courier segmentation using k-means clustering."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagewheel.operators.grouping import summarise
from wagewheel.pay.orders import aggregate_per_courier
from wagewheel.rules import STANDARD_RULES, Rules
from wagewheel.sources.scratch import Materialized, materialize
from wagewheel.sources.warehouse import open_tables

_FEATURES = {
    "workload": "ln(orders_count)",
    "rating": "mean_rate",
    "tipping": "tipped_share",
}
# A valid clustering has at most this ratio of within-cluster to total variance, and at least
# this fraction of couriers closest to their own cluster's centroid.
_MAX_VARIANCE_RATIO = 0.6
_MIN_STABLE_RATIO = 0.95
_CONVERGENCE_PARAMS = {"maxIter": 2**31 - 1, "tol": 1e-9}

_log = logging.getLogger(__name__)


def courier_segments(
    spark: SparkSession,
    location: str,
    *,
    segments: int = 4,
    starts: int = 10,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Cluster couriers by workload, rating and tipping, to see whom a tariff change affects.

    The three features are standardized to mean 0 and variance 1, and k-means runs to
    convergence. If it reaches a poor local optimum, it restarts with a new seed. If none of the
    `starts` attempts gives a valid clustering, the lowest-cost one is returned with a warning.
    """
    couriers = materialize(
        aggregate_per_courier(
            open_tables(spark, location),
            rules,
            by=[],
            orders_count="count(*)",
            mean_rate="avg(rate)",
            tipped_share="count_if(tip_sum > 0) / count(*)",
        ),
        **{
            name: f"array(avg({sql}), stddev_pop({sql}))"
            for name, sql in _FEATURES.items()
        },
    )
    scaled_exprs = []
    for name, sql in _FEATURES.items():
        mean, stddev = couriers.metrics[name]
        if stddev:
            scaled_exprs.append(f"({sql} - {mean}D) / {stddev}D")
    if not scaled_exprs:
        return couriers.rows.selectExpr("*", "0 AS segment")

    feature_array = F.expr(f"array({', '.join(scaled_exprs)})")
    points = couriers.derive(
        lambda df: df.withColumns(
            {"point": feature_array, "features": array_to_vector(feature_array)}
        )
    )
    models = []
    for seed in range(starts):
        kmeans = KMeans(
            k=segments, predictionCol="segment", seed=seed, **_CONVERGENCE_PARAMS
        )
        models.append(best_model := kmeans.fit(points.rows))
        if _is_valid_clustering(best_model, points, len(scaled_exprs)):
            break
    else:
        _log.warning("the couriers do not fall into %d clear segments", segments)
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points.rows).drop("point", "features")


def _is_valid_clustering(
    model: KMeansModel, points: Materialized, num_features: int
) -> bool:
    summary = model.summary
    if summary.trainingCost < _CONVERGENCE_PARAMS["tol"]:
        return True
    has_low_variance = (
        summary.trainingCost <= _MAX_VARIANCE_RATIO * points.count * num_features
    )
    if not has_low_variance or not all(summary.clusterSizes):
        return False
    assignments = model.transform(points.rows)
    centroid_expr = (
        f"array({', '.join(f'avg(point[{index}])' for index in range(num_features))})"
    )
    distance_exprs = ", ".join(
        " + ".join(
            f"pow(point[{index}] - {value}D, 2)" for index, value in enumerate(centroid)
        )
        for _, centroid in sorted(
            summarise(assignments, ["segment"], centre=centroid_expr).collect()
        )
    )
    is_stable_expr = (
        f"array({distance_exprs})[segment] <= array_min(array({distance_exprs}))"
    )
    return assignments.where(is_stable_expr).count() >= _MIN_STABLE_RATIO * points.count
