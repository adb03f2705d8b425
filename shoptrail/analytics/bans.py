"""Daily click limit: a user who clicks the same ad `threshold` times in one day is permanently banned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from shoptrail.analytics.ads import USER_AD, daily_user_ad_counts
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ranking import top_n
from shoptrail.sources.messages import CLICK_KEY_COLUMNS
from shoptrail.workspace import materialize

BAN_THRESHOLD = 100


def find_users_reaching_threshold(
    user_ad_counts: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Return the distinct users with any `daily_user_ad_counts` row at or above the threshold."""
    return (
        user_ad_counts.filter(col("click_count") >= threshold)
        .select("user_id")
        .distinct()
    )


def build_blacklist(
    user_ad_counts: DataFrame, blacklist: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Return the union of the existing blacklist and the users who reach the threshold."""
    return (
        find_users_reaching_threshold(user_ad_counts, threshold)
        .union(blacklist.select("user_id"))
        .distinct()
    )


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    allowed_clicks = join_lookup(
        clicks, blacklist.select("user_id"), ["user_id"], "left_anti"
    )
    return allowed_clicks.select(*clicks.columns)


def flag_banned(
    user_stats: DataFrame, blacklist: DataFrame, flag_col: str = "already_banned"
) -> DataFrame:
    """Add a boolean column marking blacklisted users. Intended for aggregates with few rows per user."""
    flagged = user_stats.join(
        blacklist.select("user_id", lit(True).alias(flag_col)), "user_id", "left"
    )
    return flagged.select(
        *user_stats.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def ban_evidence(
    clicks: DataFrame, blacklist: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Return each user's first violation (time, ad and daily click count) and their number of later clicks."""
    clicks = clicks.select("record_id", "clicked_at", *USER_AD)
    violations = materialize(
        daily_user_ad_counts(clicks).filter(col("click_count") >= threshold)
    )
    ranked_clicks = top_n(
        join_lookup(clicks, violations, USER_AD), USER_AD, ["clicked_at"], threshold
    )
    first_violations = top_n(
        ranked_clicks.filter(col("rank") == threshold),
        ["user_id"],
        ["clicked_at", "ad_id"],
        1,
    )
    bans = materialize(
        first_violations.selectExpr(
            "user_id", "clicked_at AS banned_at", "ad_id", "click_count AS day_clicks"
        )
    )
    evidence = (
        join_lookup(clicks.drop("day", "ad_id"), bans, ["user_id"])
        .groupBy(*bans.columns)
        .agg(count_if(col("clicked_at") > col("banned_at")).alias("later_clicks"))
    )
    return flag_banned(evidence, blacklist)


def ban_threshold_sweep(
    clicks: DataFrame, thresholds: Sequence[int] = (10, 25, 50, 100, 200, 500)
) -> DataFrame:
    """Count the users that each candidate threshold would ban, along with their total clicks."""
    threshold_aggs = [
        struct(
            lit(threshold).alias("threshold"),
            count_if(col("peak") >= threshold).alias("user_count"),
            coalesce(
                F.sum(when(col("peak") >= threshold, col("clicks"))), lit(0)
            ).alias("click_count"),
        )
        for threshold in thresholds
    ]
    return (
        daily_user_ad_counts(clicks)
        .groupBy("user_id")
        .agg(F.max("click_count").alias("peak"), F.sum("click_count").alias("clicks"))
        .agg(
            array(*threshold_aggs).alias("outcomes"),
            F.sum("clicks").alias("all_clicks"),
        )
        .select(inline("outcomes"), "all_clicks")
        .withColumn("click_share", try_divide("click_count", "all_clicks"))
        .drop("all_clicks")
    )


def billable_clicks(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return billable clicks by deduplicating redelivered clicks and excluding blacklisted users."""
    return drop_blacklisted(
        clicks.select("day", *CLICK_KEY_COLUMNS).distinct(), blacklist
    )


def billing_report(
    user_ad_counts: DataFrame, blacklist: DataFrame, billable: DataFrame
) -> DataFrame:
    """Break down each ad's daily clicks into blacklisted, billable and duplicate counts."""
    billable_counts = billable.groupBy("day", "ad_id").agg(
        count("*").alias("billable_count")
    )
    return (
        flag_banned(user_ad_counts, blacklist, "banned")
        .groupBy("day", "ad_id")
        .agg(
            F.sum("click_count").alias("click_count"),
            expr("sum(IF(banned, click_count, 0)) AS blacklisted_count"),
        )
        .join(billable_counts, ["day", "ad_id"], "left")
        .fillna(0)
        .withColumn(
            "repeat_count", expr("click_count - blacklisted_count - billable_count")
        )
    )
