"""Per-session summaries and session length distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct, when

from shoptrail.functions.times import seconds_between
from shoptrail.sources.actions import kind_counts, filter_session_actions


def first_known_user() -> Column:
    """Return an aggregate expression for the earliest non-null `user_id`, breaking ties by the smallest id."""
    return F.min(when(col("user_id").isNotNull(), struct("action_time", "user_id")))[
        "user_id"
    ]


def session_summary(actions: DataFrame) -> DataFrame:
    """Summarize each session: user, start and end times, duration, page count and action counts by kind."""
    started_at = F.min("action_time")
    ended_at = F.max("action_time")
    return (
        filter_session_actions(actions)
        .groupBy("session_id")
        .agg(
            first_known_user().alias("user_id"),
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            seconds_between(started_at, ended_at).alias("duration_s"),
            count("*").alias("action_count"),
            count_distinct("page_id").alias("page_count"),
            *kind_counts("search", "click", "order", "pay"),
        )
    )


def session_length_distribution(actions: DataFrame) -> DataFrame:
    """Compute histograms of session length, in actions and in seconds, using power-of-two buckets."""
    bucket_start = expr(
        "IF(amount = 0, 0L, shiftleft(1L, length(bin(amount)) - 1)) AS band_start"
    )
    total_sessions = F.sum("session_count").over(Window.partitionBy("measure"))
    return (
        session_summary(actions)
        .selectExpr(
            "order_count",
            "stack(2, 'actions', action_count, 'seconds', duration_s) AS (measure, amount)",
        )
        .groupBy("measure", bucket_start)
        .agg(
            count("*").alias("session_count"),
            expr("count_if(order_count > 0) AS ordering_sessions"),
        )
        .withColumn("share", col("session_count") / total_sessions)
        .select("measure", "band_start", "session_count", "share", "ordering_sessions")
    )
