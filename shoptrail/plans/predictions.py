"""Plans that train a model on the logs and run inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import categories
from shoptrail.models import (
    automation,
    churn,
    forecast,
    fraud_scores,
    multi_touch,
    next_page,
    propensity,
    recommendations,
    segments,
)
from shoptrail.plans.common import CUTOFF, report_actions
from shoptrail.sources.actions import normalize_actions
from shoptrail.sources.tables import (
    read_actions,
    read_clicks,
    read_input,
    read_optional_input,
)


def session_order_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each recent session will lead to an order, based on its first minute of activity."""
    users = read_input(spark, data_dir, "user_info")
    return propensity.session_order_propensity(
        read_actions(spark, data_dir), users, CUTOFF
    )


def user_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which known users will be inactive for the next four days, to target win-back campaigns."""
    return churn.user_churn_scores(
        read_actions(spark, data_dir), read_input(spark, data_dir, "user_info"), CUTOFF
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user ten products that they have not clicked yet."""
    return recommendations.product_recommendations(
        read_actions(spark, data_dir), CUTOFF
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's five nearest neighbours by browsing behaviour, for a related-products panel."""
    return recommendations.similar_products(read_actions(spark, data_dir))


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by search, click, order and payment activity."""
    return segments.shopper_segments(read_actions(spark, data_dir))


def next_page_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a visitor's three most likely next pages from the previous two, for prefetching."""
    return next_page.next_page_prediction(read_actions(spark, data_dir), CUTOFF)


def click_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users who clicked ads by similarity to banned users, to detect fraud below the fixed limit."""
    banned = read_input(spark, data_dir, "banned_users")
    return fraud_scores.click_fraud_scores(read_clicks(spark, data_dir), banned)


def area_click_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's hourly ad clicks four days ahead, for campaign pacing."""
    cities = read_input(spark, data_dir, "city_info")
    return forecast.area_click_forecast(read_clicks(spark, data_dir), cities, CUTOFF)


def automated_session_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag crawler and script sessions on the main and mobile sites so that reports can exclude them."""
    mobile_actions = normalize_actions(
        read_optional_input(spark, data_dir, "mobile_visit_action")
    )
    reviews = read_optional_input(spark, data_dir, "session_reviews")
    return automation.automated_sessions(
        read_actions(spark, data_dir).union(mobile_actions), reviews
    )


def top_human_category_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each top category's most active sessions, excluding automated ones that would dominate the ranking."""
    predictions = automated_session_detection(spark, data_dir)
    # With many flagged sessions, some actions are shuffled and stored. Keep `action_time` to avoid skew from crawlers.
    actions = report_actions(spark, data_dir).select(
        "session_id", "action_time", *categories.CATEGORY_ACTION_COLUMNS
    )
    return categories.top_category_sessions(
        automation.drop_automated_sessions(actions, predictions)
    )


def ad_multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multi-touch attribution model and split each order's credit across the preceding ads."""
    return multi_touch.ad_multi_touch_attribution(
        read_clicks(spark, data_dir), read_actions(spark, data_dir)
    )
