"""Product category rankings, user segment breakdowns and conversion funnels.

`actions` is always the typed log. Category ids are strings: clicked ids are cast, and ids from lists are used as is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from shoptrail.functions.accounts import age_group, segment_label
from shoptrail.functions.times import day_of
from shoptrail.operators.ranking import rank_all, top_n
from shoptrail.sources.actions import (
    fill_null_id,
    filter_category_clicks,
    is_kind,
    kind_counts,
    filter_session_actions,
    filter_timed_actions,
)
from shoptrail.workspace import materialize

COUNTED_ACTION_KINDS = ("click", "order", "pay")
# Columns needed to derive an action's categories.
CATEGORY_ACTION_COLUMNS = (
    "action_kind",
    "click_category_id",
    "order_category_ids",
    "pay_category_ids",
)


def popularity_sort_order(tie_breaker: str) -> list[Column]:
    """Return the sort keys: click, order and payment counts descending, then `tie_breaker` ascending."""
    return [*(desc(f"{kind}_count") for kind in COUNTED_ACTION_KINDS), asc(tie_breaker)]


def _clicked_category() -> Column:
    return col("click_category_id").cast("string").alias("category_id")


def explode_action_categories(actions: DataFrame) -> DataFrame:
    """Explode each action into one row per clicked, ordered or paid `category_id`."""
    categories = (
        when(is_kind("click"), array(_clicked_category()))
        .when(is_kind("order"), col("order_category_ids"))
        .when(is_kind("pay"), col("pay_category_ids"))
    )
    return actions.withColumn("category_id", explode(categories))


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Count the occurrences of each category by action kind."""
    return (
        explode_action_categories(actions)
        .groupBy("category_id", "action_kind")
        .agg(count("*").alias("mentions"))
    )


def category_metrics(
    actions: DataFrame, per: Sequence[Column | str] = (), count_pays: bool = True
) -> DataFrame:
    """Count clicks, orders and payments by category and any extra grouping keys in `per`. Supports streaming."""
    if not count_pays:
        actions = actions.filter(~is_kind("pay"))
    return (
        explode_action_categories(actions)
        .groupBy(*per, "category_id")
        .agg(*kind_counts(*COUNTED_ACTION_KINDS))
    )


def rank_categories(
    metrics: DataFrame, k: int = 10, per: Sequence[str] = ()
) -> DataFrame:
    return top_n(metrics, per, popularity_sort_order("category_id"), k)


def top_categories(
    actions: DataFrame, k: int = 10, count_pays: bool = True
) -> DataFrame:
    """Return the `k` most popular categories. Payments are excluded entirely if `count_pays` is False."""
    return rank_categories(category_metrics(actions, count_pays=count_pays), k)


def category_session_clicks(
    actions: DataFrame, k: int = 10, metrics: DataFrame | None = None
) -> DataFrame:
    """Count clicks per session for each of the top `k` categories. Precomputed `metrics` avoid an extra scan."""
    metrics = category_metrics(actions) if metrics is None else metrics
    top_category_ids = broadcast(rank_categories(metrics, k).select("category_id"))
    return (
        filter_category_clicks(actions)
        .filter(col("session_id").isNotNull())
        .select(_clicked_category(), "session_id")
        .join(top_category_ids, "category_id", "left_semi")
        .groupBy("category_id", "session_id")
        .agg(count("*").alias("click_count"))
    )


def rank_sessions(session_clicks: DataFrame, n: int = 10) -> DataFrame:
    return top_n(
        session_clicks, ["category_id"], [desc("click_count"), "session_id"], n
    )


def top_category_sessions(actions: DataFrame, k: int = 10, n: int = 10) -> DataFrame:
    """Return the top `n` sessions by click count for each of the top `k` categories."""
    return rank_sessions(category_session_clicks(actions, k), n)


def daily_category_counts(actions: DataFrame) -> DataFrame:
    return category_metrics(
        filter_timed_actions(actions), per=[day_of("action_time").alias("day")]
    )


def with_daily_ranks(daily_counts: DataFrame) -> DataFrame:
    """Add each category's daily `rank` and its `previous_rank` from the previous calendar day."""
    ranked = rank_all(daily_counts, ["day"], popularity_sort_order("category_id"))
    ranked = ranked.withColumn("rank", col("rank").cast("int"))
    previous_ranks = ranked.selectExpr(
        "date_add(day, 1) AS day", "category_id", "rank AS previous_rank"
    )
    return ranked.join(previous_ranks, ["day", "category_id"], "left")


def category_funnel(actions: DataFrame) -> DataFrame:
    """Compute the session-level funnel from click to order to payment for each clicked category."""
    keys = ["session_id", "category_id"]
    action_time = col("action_time")
    # Aggregate clicks and payments to one row per session and category; orders keep one row per timestamp.
    events = (
        explode_action_categories(filter_session_actions(actions))
        .groupBy(*keys, when(is_kind("order"), action_time).alias("ordered_at"))
        .agg(
            F.min(when(is_kind("click"), action_time)).alias("first_click"),
            F.max(when(is_kind("pay"), action_time)).alias("last_pay"),
        )
    )
    events = materialize(events)
    click_sessions = events.filter("first_click IS NOT NULL").drop("ordered_at")
    conversion_counts = (
        events.filter("ordered_at IS NOT NULL")
        .select(*keys, "ordered_at")
        .join(click_sessions, keys)
        .filter("ordered_at >= first_click")
        .groupBy(*keys)
        .agg(bool_or(col("last_pay") >= col("ordered_at")).alias("paid"))
        .groupBy("category_id")
        .agg(count("*").alias("order_sessions"), count_if("paid").alias("pay_sessions"))
    )
    return (
        click_sessions.groupBy("category_id")
        .agg(count("*").alias("click_sessions"))
        .join(conversion_counts, "category_id", "left")
        .fillna(0)
        .withColumn("order_rate", try_divide("order_sessions", "click_sessions"))
        .withColumn("pay_rate", try_divide("pay_sessions", "order_sessions"))
    )


def segment_top_categories(
    actions: DataFrame, users: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` most clicked categories for each gender, profession and age group, with their click share."""
    segment_map = create_map(
        *(lit("gender"), segment_label("gender")),
        *(lit("professional"), segment_label("professional")),
        *(lit("age"), age_group(col("age"))),
    )
    segment_keys = ["dimension", "segment"]
    click_counts = (
        filter_category_clicks(actions)
        .groupBy(fill_null_id("user_id"), "click_category_id")
        .count()
        .join(users, "user_id", "left")
        .select(explode(segment_map).alias(*segment_keys), _clicked_category(), "count")
        .groupBy(*segment_keys, "category_id")
        .agg(F.sum("count").alias("click_count"))
    )
    totals = click_counts.groupBy(*segment_keys).agg(
        F.sum("click_count").alias("total")
    )
    return (
        top_n(click_counts, segment_keys, [desc("click_count"), "category_id"], k)
        .join(totals, segment_keys)
        .withColumn("share", col("click_count") / col("total"))
        .drop("total")
    )
