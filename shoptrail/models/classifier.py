"""Logistic regression shared by the scoring models."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

MAX_ITERATIONS = 200

_log = logging.getLogger(__name__)


def predict_probability(
    train: DataFrame,
    to_score: DataFrame,
    label_col: str,
    penalty: float,
    standardize: bool,
) -> DataFrame:
    """Fit the boolean `label_col` on the `features` of `train`, and add its probability to `to_score` as `score`.

    `penalty` is a fixed-strength L2 (ridge) prior, so its effect shrinks as the training set grows. If the training
    set is empty or has only one class, every score is the Laplace-smoothed positive rate.
    """
    total, positives = train.agg(count("*"), count_if(label_col)).first()
    if positives in (0, total):
        return to_score.withColumn("score", lit((positives + 1) / (total + 2)))
    estimator = LogisticRegression(
        regParam=penalty / total, standardization=standardize, tol=1e-5
    )
    estimator.setMaxIter(MAX_ITERATIONS)
    model = estimator.fit(
        train.select("features", col(label_col).cast("double").alias("label"))
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        _log.warning(
            "the model of %s has not converged after %d iterations",
            label_col,
            MAX_ITERATIONS,
        )
    return model.transform(to_score).select(
        *to_score.columns, vector_to_array("probability")[1].alias("score")
    )
