"""Score users for click fraud, using the existing blacklist as training labels."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    log,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from shoptrail.analytics.bans import flag_banned
from shoptrail.functions.times import DAY, HOUR, MINUTE, period_index
from shoptrail.models.classifier import predict_probability
from shoptrail.workspace import materialize

_NIGHT_END_HOUR = 6


def build_click_features(clicks: DataFrame) -> DataFrame:
    """Return `user_id, click_count, first_click, habits` per user, where `habits` is a numeric feature array.

    For each grouping of a user's clicks (by ad, location, day, minute, etc.), the features capture the number
    of groups and the size of the largest. Bot clicks tend to be concentrated, while human clicks are dispersed.
    """
    periods = [period_index("clicked_at", seconds) for seconds in (DAY, HOUR, MINUTE)]
    groupings = [
        xxhash64("ad_id"),
        xxhash64("day", "ad_id"),
        xxhash64("area", "city"),
        *periods,
    ]
    is_night = pmod(period_index("clicked_at", HOUR), lit(24)) < _NIGHT_END_HOUR
    groups = (
        clicks.select(
            "user_id",
            "clicked_at",
            posexplode(array(*groupings)).alias("grouping", "value"),
        )
        .groupBy("user_id", "grouping", "value")
        .agg(
            count("*").alias("clicks"),
            count_if(is_night).alias("nightly"),
            F.min("clicked_at").alias("first"),
        )
    )
    click_count = F.sum(when(col("grouping") == 0, col("clicks")))
    features = [log(click_count), F.sum("nightly") / F.sum("clicks")]
    for grouping_index in range(len(groupings)):
        group_sizes = when(col("grouping") == grouping_index, col("clicks"))
        features += [log(count(group_sizes) / click_count), log(F.max(group_sizes))]
    return groups.groupBy("user_id").agg(
        click_count.alias("click_count"),
        F.min("first").alias("first_click"),
        array(*features).alias("habits"),
    )


def click_fraud_scores(
    clicks: DataFrame, banned: DataFrame, n_folds: int = 3
) -> DataFrame:
    """Score how closely each user's click behavior resembles that of banned users, from 0 to 1.

    Scores are out-of-fold predictions: each fold is scored by a model trained on the others. Folds are assigned
    by hashing click statistics, so neither a user's own label nor their id affects their score.
    """
    fold = pmod(xxhash64("first_click", "click_count"), lit(n_folds))
    users = materialize(
        flag_banned(build_click_features(clicks), banned).withColumn("fold", fold)
    )
    users = users.withColumn("features", array_to_vector("habits"))

    def score_fold(test_fold: int) -> DataFrame:
        train = users.filter(col("fold") != test_fold)
        test = users.filter(col("fold") == test_fold)
        # Regularize heavily because banned users are rare and the features are strongly correlated.
        return predict_probability(
            train, test, "already_banned", penalty=30.0, standardize=True
        )

    scores = reduce(DataFrame.unionByName, map(score_fold, range(n_folds)))
    return scores.select("user_id", "click_count", "already_banned", "score")
