"""Approximate aggregations using mergeable sketches, for queries whose exact result would shuffle every user."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from shoptrail.analytics.ads import USER_AD, daily_user_ad_counts
from shoptrail.analytics.bans import BAN_THRESHOLD
from shoptrail.functions.times import day_of
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.pairs import find_minhash_candidates
from shoptrail.sources.actions import fill_null_id, filter_timed_actions
from shoptrail.workspace import materialize

# 2**13 HyperLogLog registers: at most 8 KB per sketch, with a standard error of about 1.2%.
HLL_PRECISION = 13


def user_sketch() -> Column:
    """Aggregate `user_id` into a HyperLogLog sketch. Ids are hashed first so that empty strings are counted."""
    return hll_sketch_agg(xxhash64("user_id"), HLL_PRECISION)


def daily_reach_sketches(clicks: DataFrame) -> DataFrame:
    """Compute the exact `click_count` and a `users` sketch per ad and day."""
    return clicks.groupBy("ad_id", "day").agg(
        count("*").alias("click_count"), user_sketch().alias("users")
    )


def period_reach(
    sketches: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Merge the daily sketches into each ad's click count and approximate distinct users over a date range."""
    if first_day is not None:
        sketches = sketches.filter(col("day") >= first_day)
    if last_day is not None:
        sketches = sketches.filter(col("day") <= last_day)
    return sketches.groupBy("ad_id").agg(
        F.sum("click_count").alias("click_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("reach"),
    )


def ad_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each ad's daily reach and its all-time reach, reported as period "all"."""
    daily = sketches.selectExpr(
        "ad_id",
        "string(day) AS period",
        "click_count",
        "hll_sketch_estimate(users) AS reach",
    )
    return daily.unionByName(period_reach(sketches).withColumn("period", lit("all")))


def rolling_active_users(actions: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users per city for each day and for the rolling `days`-day window ending on that day."""
    daily_users = F.max(when(col("age") == 0, hll_sketch_estimate("users")))
    return (
        filter_timed_actions(actions.filter("user_id IS NOT NULL"))
        .groupBy(day_of("action_time").alias("day"), fill_null_id("city_id"))
        .agg(user_sketch().alias("users"))
        .withColumn("age", explode(lit(list(range(days)))))
        .groupBy(date_add("day", "age").alias("day"), "city_id")
        .agg(
            daily_users.alias("daily_users"),
            hll_sketch_estimate(hll_union_agg("users")).alias("weekly_users"),
        )
        .filter("daily_users IS NOT NULL")
        .withColumn("weekly_users", greatest("weekly_users", "daily_users"))
    )


def find_blacklist_candidates(
    clicks: DataFrame, record_count: int, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Find the (day, ad, user) keys that reach the threshold without keeping a counter for every key.

    Keys are hashed into buckets whose mean count is about a fifth of the threshold for `record_count` clicks.
    Hash collisions can only overcount, so there are no false negatives. Only clicks in the few buckets that reach
    the threshold are counted exactly (Fang et al., "Computing iceberg queries efficiently", 1998).
    """
    num_buckets = max(1, 5 * record_count // threshold)
    hashed = clicks.select(
        "record_id",
        *USER_AD,
        pmod(xxhash64(*USER_AD), lit(num_buckets)).alias("counter"),
    )
    heavy_buckets = materialize(
        hashed.groupBy("counter")
        .count()
        .filter(col("count") >= threshold)
        .drop("count")
    )
    return (
        daily_user_ad_counts(
            join_lookup(hashed, heavy_buckets, ["counter"], "left_semi")
        )
        .filter(col("click_count") >= threshold)
        .withColumnRenamed("click_count", "click_estimate")
    )


def ad_audience_overlap(
    clicks: DataFrame,
    min_overlap: float = 0.15,
    min_users: int = 10,
    bins: int = 8192,
    bands: int = 512,
) -> DataFrame:
    """Find ad pairs whose audiences have an estimated Jaccard similarity of at least `min_overlap`.

    Users are hashed into `bins` bins and each ad keeps its minimum hash per bin. Similarity is the fraction of
    matching bins among those used by either ad (Li, Owen and Zhang, "One permutation hashing", 2012). Only ads that
    match in at least one LSH band are compared; by default this misses 1 in 500 pairs with a similarity of 0.2.
    """
    user_hash = xxhash64("user_id")
    min_hashes = clicks.groupBy("ad_id", pmod(user_hash, lit(bins)).alias("bin")).agg(
        F.min(user_hash).alias("hash")
    )
    signatures = materialize(
        min_hashes.groupBy(col("ad_id").alias("member"))
        .agg(collect_list("bin").alias("bins"), collect_list("hash").alias("hashes"))
        .filter(size("bins") >= min_users)
    )
    jaccard_expr = (
        "size(array_intersect(hashes_a, hashes_b)) / size(array_union(bins_a, bins_b))"
    )
    return (
        find_minhash_candidates(signatures, bands)
        .join(signatures.toDF("a", "bins_a", "hashes_a"), "a")
        .join(signatures.toDF("b", "bins_b", "hashes_b"), "b")
        .selectExpr("a AS ad_a", "b AS ad_b", f"{jaccard_expr} AS overlap")
        .filter(col("overlap") >= min_overlap)
    )
