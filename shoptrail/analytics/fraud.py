"""Detect click fraud that the daily click limit misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    unix_date,
    unix_millis,
    unix_seconds,
    when,
)

from shoptrail.analytics.ads import daily_user_ad_counts
from shoptrail.analytics.bans import BAN_THRESHOLD, flag_banned
from shoptrail.functions.times import DAY, millis_between
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.pairs import linked_components
from shoptrail.operators.sequences import with_leads
from shoptrail.workspace import materialize


def rolling_limit_evaders(
    clicks: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Find users who reach the threshold on an ad in a rolling 24-hour window, but never in one calendar day.

    Candidates are prefiltered on daily counts: below the threshold every day, but reaching it over two consecutive
    days. The rolling window runs only on their clicks, fewer than `threshold` per day.
    """
    keys = ["user_id", "ad_id"]
    two_day_window = (
        Window.partitionBy(*keys).orderBy(unix_date("day")).rangeBetween(-1, 0)
    )
    candidates = materialize(
        daily_user_ad_counts(clicks)
        .withColumn("two_day_count", F.sum("click_count").over(two_day_window))
        .groupBy(*keys)
        .agg(
            F.max("click_count").alias("peak_daily"),
            F.max("two_day_count").alias("peak_two_days"),
        )
        .filter((col("peak_daily") < threshold) & (col("peak_two_days") >= threshold))
    )
    rolling_window = (
        Window.partitionBy(*keys)
        .orderBy(unix_millis("clicked_at"))
        .rangeBetween(1 - DAY * 1000, 0)
    )
    return (
        join_lookup(clicks.select("record_id", "clicked_at", *keys), candidates, keys)
        .withColumn("rolling", count("*").over(rolling_window))
        .filter(col("rolling") >= threshold)
        .groupBy(*keys)
        .agg(
            F.max("rolling").alias("peak_rolling"),
            F.max("peak_daily").alias("peak_daily"),
            F.min("clicked_at").alias("reached_at"),
        )
    )


def ad_area_hopping(
    clicks: DataFrame, blacklist: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Detect impossible travel: users with consecutive clicks from different areas at most `within_seconds` apart."""
    locations = clicks.groupBy("user_id", "clicked_at", "area").agg(
        count("*").alias("copies")
    )
    leads = {"next_at": ("clicked_at", 1), "next_area": ("area", 1)}
    is_area_jump = (col("area") != col("next_area")) & (
        millis_between("clicked_at", "next_at") <= within_seconds * 1000
    )
    suspicious_users = (
        with_leads(locations, ["user_id"], ["clicked_at", "area"], leads)
        .groupBy("user_id")
        .agg(
            count_if(is_area_jump).alias("jump_count"),
            F.sum("copies").alias("click_count"),
            count_distinct("area").alias("area_count"),
            F.min(when(is_area_jump, col("next_at"))).alias("first_jump_at"),
        )
        .filter("jump_count > 0")
    )
    return flag_banned(suspicious_users, blacklist)


def click_fraud_rings(
    clicks: DataFrame, blacklist: DataFrame, min_cooccurrences: int = 5
) -> DataFrame:
    """Detect fraud rings of users with synchronized clicks.

    Users are linked if they share at least `min_cooccurrences` distinct (second, ad, area, city) keys. A ring is a
    connected component of that graph, identified by its smallest user id.
    """
    # Click fields cannot contain spaces, so the space-delimited composite key cannot collide.
    group_key = concat_ws(" ", unix_seconds("clicked_at"), "ad_id", "area", "city")
    user_groups = materialize(
        clicks.select(
            group_key.alias("group"), col("user_id").alias("member")
        ).distinct()
    )
    members = linked_components(user_groups, min_cooccurrences).toDF(
        "user_id", "ring_id"
    )
    rings = (
        flag_banned(members, blacklist)
        .groupBy("ring_id")
        .agg(
            count("*").alias("ring_size"),
            count_if("already_banned").alias("banned_members"),
        )
    )
    return join_lookup(members, rings, ["ring_id"]).select("user_id", *rings.columns)
