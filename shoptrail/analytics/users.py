"""User reports: activity profiles and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
)

from shoptrail.analytics.categories import COUNTED_ACTION_KINDS
from shoptrail.functions.times import day_of
from shoptrail.operators.ranking import top_n
from shoptrail.sources.actions import (
    fill_null_id,
    filter_category_clicks,
    kind_counts,
    filter_timed_actions,
)


def _with_day(actions: DataFrame) -> DataFrame:
    return filter_timed_actions(actions).withColumn("day", day_of("action_time"))


def user_activity_profile(
    actions: DataFrame, users: DataFrame, banned_users: DataFrame
) -> DataFrame:
    """Return one row per user with recency, frequency, purchases, most clicked category and ban status."""
    dated_actions = _with_day(actions.withColumn("user_id", fill_null_id("user_id")))
    count_columns = [f"{kind}_count" for kind in COUNTED_ACTION_KINDS]
    activity = (
        dated_actions.groupBy("user_id", "day", "session_id")
        .agg(
            F.min("action_time").alias("first"),
            F.max("action_time").alias("last"),
            *kind_counts(*COUNTED_ACTION_KINDS),
        )
        .groupBy("user_id")
        .agg(
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            count_distinct("day").alias("active_days"),
            count_distinct("session_id").alias("session_count"),
            *(F.sum(column).alias(column) for column in count_columns),
        )
    )
    category = col("click_category_id").cast("string").alias("top_category")
    category_clicks = (
        filter_category_clicks(dated_actions).groupBy("user_id", category).count()
    )
    top_categories = top_n(
        category_clicks, ["user_id"], [desc("count"), "top_category"], 1
    )
    return (
        users.select("user_id")
        .join(activity, "user_id", "left")
        .fillna(0)
        .join(top_categories.select("user_id", "top_category"), "user_id", "left")
        .join(
            banned_users.selectExpr("user_id AS banned_id"),
            expr("string(user_id) = banned_id"),
            "left",
        )
        .withColumn("banned", col("banned_id").isNotNull())
        .drop("banned_id")
    )


def user_retention(actions: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by their first active day."""
    return (
        _with_day(actions.filter("user_id IS NOT NULL"))
        .groupBy("user_id")
        .agg(F.min("day").alias("cohort_day"), collect_set("day").alias("days"))
        .withColumn("day", explode("days"))
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("active_users"))
        # Every user in a cohort is active on day 0, so the maximum daily count equals the cohort size.
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )
