"""Batch plans over the stored ad-click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import ads, attribution, estimates, quality
from shoptrail.jobs import publishing
from shoptrail.jobs.daily import GeoCountLoader
from shoptrail.plans.common import output_folder
from shoptrail.sinks.keyvalue import ClientFactory
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.messages import rejected_messages
from shoptrail.sources.streams import MessageFolder
from shoptrail.sources.tables import read_actions, read_clicks, read_input


def parse_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored ad messages into typed click records."""
    return read_clicks(spark, data_dir)


def ad_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid ad messages with their rejection reason, to help fix upstream producers."""
    return rejected_messages(read_input(spark, data_dir, "ads_log"))


def publish_ad_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored clicks in wire format to the `messages` folder for streaming jobs to consume."""
    target = MessageFolder(f"{output_folder(spark, output_dir)}/messages")
    return publishing.publish_ad_clicks(read_input(spark, data_dir, "ads_log"), target)


def serving_records(
    spark: SparkSession,
    data_dir: str,
    connect: ClientFactory | None = None,
    with_user_counters: bool = False,
) -> DataFrame:
    """Rebuild the dashboards' key-value records from the click history; publish them if `connect` is given."""
    clicks = read_clicks(spark, data_dir)
    banned = read_input(spark, data_dir, "banned_users")
    return publishing.rebuild_serving_records(
        clicks, banned, connect, with_user_counters
    )


def daily_user_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per day, ad and user."""
    return ads.daily_user_ad_counts(read_clicks(spark, data_dir))


def daily_geo_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per day, area, city and ad."""
    return ads.daily_geo_ad_counts(read_clicks(spark, data_dir))


def daily_area_ad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per day, area and ad."""
    return ads.daily_area_ad_counts(daily_geo_ad_counts(spark, data_dir))


def rank_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three ads by clicks per day and area."""
    return ads.rank_ads(daily_area_ad_counts(spark, data_dir))


def top_ads_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the top three ads by clicks as one JSON object per day and area."""
    return ads.top_ads_json(rank_ads(spark, data_dir))


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per ten-second event-time bucket."""
    return ads.count_clicks_by_bucket(read_clicks(spark, data_dir))


def merge_daily_geo_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge daily batches into the stored totals, applying late data without a full recompute."""
    return GeoCountLoader(spark, output_folder(spark, output_dir)).merge(
        read_input(spark, data_dir, "ads_log")
    )


def ad_click_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up clicks and distinct users by city, area, day and ad, with subtotals for drill-down."""
    return ads.ad_click_rollup(read_clicks(spark, data_dir))


def ad_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly data quality metrics: malformed, late and early messages, and location mismatches."""
    return quality.ad_feed_health(
        read_input(spark, data_dir, "ads_log"), read_input(spark, data_dir, "city_info")
    )


def ad_click_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly click spikes per ad, and show whether a single user caused each spike."""
    return ads.ad_click_spikes(read_clicks(spark, data_dir))


def ad_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per ad using last-click attribution with a 24-hour lookback window."""
    return attribution.ad_order_attribution(
        read_clicks(spark, data_dir), read_actions(spark, data_dir)
    )


def approx_ad_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a distinct-user sketch per ad and day, and use the sketches to estimate daily and overall reach."""
    sketches = estimates.daily_reach_sketches(read_clicks(spark, data_dir))
    return estimates.ad_reach(
        replace_table(sketches, output_folder(spark, output_dir), "reach_sketches")
    )


def approx_ad_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ads with high audience overlap."""
    return estimates.ad_audience_overlap(read_clicks(spark, data_dir))
