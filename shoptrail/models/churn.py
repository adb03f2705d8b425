"""Predict which known users are about to churn."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import median

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    log,
    log1p,
    pmod,
    regr_intercept,
    regr_slope,
    when,
)

from shoptrail.functions.times import (
    DAY,
    HOUR,
    day_of,
    start_of_day,
    period_index,
    seconds_between,
)
from shoptrail.models.classifier import predict_probability
from shoptrail.sources.actions import is_kind, filter_timed_actions
from shoptrail.workspace import materialize, release_materialized

HORIZON_DAYS = 4
# L2 regularization strength, expressed as an equivalent number of users.
_REGULARIZATION = 2.0


def user_churn_scores(
    actions: DataFrame, users: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return `user_id, last_seen, churned, score` for every user active before the `cutoff` date.

    A user has `churned` if they have no actions in the `horizon_days` starting at the cutoff; `score` is the predicted
    churn probability. The model is trained on a snapshot from one horizon earlier, so actions on or after the cutoff
    cannot leak into the scores. Guests, actions without a valid timestamp and duplicate rows are ignored.
    """
    horizon = timedelta(horizon_days)
    daily_activity = materialize(_active_days(actions))
    train = materialize(
        _build_user_snapshot(daily_activity, users, cutoff - horizon, horizon)
    )
    features = _build_feature_vector(*_fit_activity_prior(train))
    to_score = _build_user_snapshot(daily_activity, users, cutoff, horizon).withColumn(
        "features", features
    )
    scored = predict_probability(
        train.withColumn("features", features),
        to_score,
        "churned",
        _REGULARIZATION,
        False,
    )
    release_materialized(train)
    return scored.select("user_id", "last_seen", "churned", "score")


def _active_days(actions: DataFrame) -> DataFrame:
    """Aggregate per user and day: the `latest` action time, the number of active `hours` and an `ordered` flag."""
    hour_bit = F.pow(2, pmod(period_index("action_time", HOUR), DAY // HOUR)).cast(
        "int"
    )
    return (
        filter_timed_actions(actions.filter(col("user_id").isNotNull()))
        .groupBy("user_id", day_of("action_time").alias("day"))
        .agg(
            F.max("action_time").alias("latest"),
            bit_count(bit_or(hour_bit)).alias("hours"),
            bool_or(is_kind("order")).alias("ordered"),
        )
    )


def _build_user_snapshot(
    daily_activity: DataFrame, users: DataFrame, as_of: date, horizon: timedelta
) -> DataFrame:
    """Summarize each user's activity before `as_of`, and count their active days in the horizon (`later_days`)."""
    in_history = col("day") < as_of
    history_length, horizon_length = _activity_weighted_lengths(
        daily_activity.filter(in_history), as_of, horizon
    )
    return (
        daily_activity.filter(col("day") < as_of + horizon)
        .groupBy("user_id")
        .agg(
            F.max(when(in_history, col("latest"))).alias("last_seen"),
            count_if(in_history).alias("days"),
            F.sum(when(in_history, col("hours"))).alias("hours"),
            count_if(in_history & col("ordered")).alias("order_days"),
            count_if(~in_history).alias("later_days"),
        )
        .filter("days > 0")
        .join(users.select("user_id", lit(1.0).alias("has_account")), "user_id", "left")
        .withColumns(
            {
                "today": lit(as_of),
                "history": lit(history_length),
                "ahead": lit(horizon_length),
            }
        )
        .withColumn("churned", col("later_days") == 0)
    )


def _activity_weighted_lengths(
    history: DataFrame, as_of: date, horizon: timedelta
) -> tuple[float, float]:
    """Return the history and horizon lengths, weighting each day by its active users relative to the peak day.

    Weighting keeps outlier dates from inflating the history and accounts for users being likelier to return on busy
    days such as weekends. A future day uses its weekday's historical peak, or the median peak for an unseen weekday.
    """
    traffic = (
        history.groupBy("day")
        .count()
        .groupBy(F.weekday("day"))
        .agg(F.sum("count"), F.max("count"))
        .collect()
    )
    peaks = {weekday: peak for weekday, _, peak in traffic} or {as_of.weekday(): 1}
    max_peak = max(peaks.values())
    median_peak = median(peaks.values())
    projected_users = (
        peaks.get((as_of + timedelta(offset)).weekday(), median_peak)
        for offset in range(horizon.days)
    )
    return (
        sum(total for _, total, _ in traffic) / max_peak,
        sum(projected_users) / max_peak,
    )


def _fit_activity_prior(snapshot: DataFrame) -> tuple[float, float]:
    """Fit the prior (a, b) so that (days + a) / (history + b) best predicts a user's activity rate in the horizon.

    Unlike a raw count of active days, this smoothed rate is comparable across history lengths (Bühlmann, 1967).
    """
    regr_cols = col("later_days") / col("ahead"), col("days")
    slope, intercept, history_length = snapshot.agg(
        regr_slope(*regr_cols), regr_intercept(*regr_cols), F.max("history")
    ).first()
    if slope is None or slope <= 0:
        return 0.0, 0.0
    return max(intercept / slope, 0.0), max(1 / slope - history_length, 0.0)


def _build_feature_vector(prior_days: float, prior_history: float) -> Column:
    activity_rate = (col("days") + prior_days) / (col("history") + prior_history)
    expected_active_days = activity_rate * col("ahead")
    days_inactive = seconds_between("last_seen", start_of_day("today")) / DAY
    return array_to_vector(
        array(
            expected_active_days,
            log(expected_active_days),
            # Expected visits missed since the last one: inactivity is a stronger churn signal for frequent users.
            log1p(activity_rate * days_inactive),
            log(col("hours") / col("days")),
            col("order_days") / col("days"),
            coalesce("has_account", lit(0.0)),
        )
    )
