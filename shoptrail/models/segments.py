"""Cluster users by their search, click, order and payment behaviour."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
)

from shoptrail.sources.actions import kind_counts
from shoptrail.workspace import materialize

MAX_ITERATIONS = 200

_ACTION_KINDS = ("search", "click", "order", "pay")
_log = logging.getLogger(__name__)


def shopper_segments(actions: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Return each user's action counts and k-means `segment`, numbered from least to most active.

    Features are the log-scaled counts, standardized over all users. Many users share a feature vector, so
    k-means runs on the distinct vectors, weighted by user count.
    """
    users = materialize(
        actions.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*kind_counts(*_ACTION_KINDS))
    )
    count_cols = users.columns[1:]
    log_counts = [log1p(column) for column in count_cols]
    means, stddevs = users.agg(
        array(*map(avg, log_counts)), array(*map(stddev_pop, log_counts))
    ).first()
    if not any(stddevs):
        return users.withColumn("segment", lit(0))

    features = array(
        *(
            (value - mean) / (stddev or 1.0)
            for value, mean, stddev in zip(log_counts, means, stddevs)
        )
    )
    points = materialize(
        users.groupBy(*count_cols).count().orderBy(*count_cols)
    ).withColumn("features", array_to_vector(features))
    model = KMeans(
        k=k, seed=seed, weightCol="count", maxIter=MAX_ITERATIONS, tol=0.003
    ).fit(points)
    if model.summary.numIter >= MAX_ITERATIONS:
        _log.warning(
            "the segments have not converged after %d iterations", MAX_ITERATIONS
        )
    activity = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment = array_position(lit(clusters_by_activity), col("prediction")) - 1
    predictions = model.transform(
        users.withColumn("features", array_to_vector(features))
    )
    return predictions.select(*users.columns, segment.cast("int").alias("segment"))
