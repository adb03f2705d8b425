"""Attribution of orders to ad clicks. A click's `user_id` is joined to the account id cast to a string."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, count_distinct, explode

from shoptrail.analytics.ads import count_clicks
from shoptrail.functions.times import DAY, MINUTE, period_index, add_seconds
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.sequences import fill_nearest
from shoptrail.sources.actions import is_kind, filter_timed_actions


def get_order_events(actions: DataFrame) -> DataFrame:
    """Return `user_id` (as a string) and `ordered_at` for each order action by a signed-in user."""
    orders = filter_timed_actions(
        actions.filter(is_kind("order") & col("user_id").isNotNull())
    )
    return orders.select(
        col("user_id").cast("string"), col("action_time").alias("ordered_at")
    )


def get_distinct_orders(actions: DataFrame) -> DataFrame:
    """Return order events deduplicated by user and timestamp."""
    return get_order_events(actions).distinct()


def ad_order_attribution(
    clicks: DataFrame, actions: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """Count orders per ad using last-click attribution within the lookback window."""
    timeline = (
        clicks.selectExpr("user_id", "clicked_at AS at", "ad_id")
        .union(get_distinct_orders(actions).selectExpr("user_id", "ordered_at", "NULL"))
        .groupBy("user_id", "at")
        .agg(
            F.min("ad_id").alias("ad_id"),
            bool_or(col("ad_id").isNull()).alias("ordered"),
        )
        .selectExpr(
            "user_id",
            "at",
            "ordered",
            "IF(ad_id IS NULL, NULL, struct(at, ad_id)) AS click",
        )
    )
    attributed_counts = (
        fill_nearest(timeline, ["user_id"], "at", "click")
        .filter(
            col("ordered") & (col("at") <= add_seconds("click.at", lookback_seconds))
        )
        .groupBy(col("click.ad_id").alias("ad_id"))
        .agg(
            count("*").alias("order_count"),
            count_distinct("user_id").alias("buyer_count"),
        )
    )
    return (
        count_clicks(clicks, "ad_id").join(attributed_counts, "ad_id", "left").fillna(0)
    )


def join_clicks_to_orders(
    clicks: DataFrame, orders: DataFrame, within_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Join each click to its user's orders (from `get_distinct_orders`) placed up to `within_seconds` later.

    The join key includes the click's time bucket, so only rows that are close in time are compared.
    """
    keyed_clicks = clicks.select("record_id", "ad_id", "user_id", "clicked_at")
    keyed_clicks = keyed_clicks.withColumn(
        "bucket", period_index("clicked_at", within_seconds)
    )
    bucket = period_index("ordered_at", within_seconds)
    keyed_orders = orders.select(
        "user_id", "ordered_at", explode(array(bucket - 1, bucket)).alias("bucket")
    )
    return (
        join_lookup(keyed_clicks, keyed_orders, ["user_id", "bucket"])
        .filter(
            col("ordered_at").between(
                col("clicked_at"), add_seconds("clicked_at", within_seconds)
            )
        )
        .select("record_id", "ad_id", "user_id", "clicked_at", "ordered_at")
    )
