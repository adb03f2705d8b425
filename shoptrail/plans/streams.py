"""Plans that replay the stored logs through a streaming job and return its final output.

If given, `output_dir` is used as the job directory and must not contain a previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics.bans import flag_banned
from shoptrail.plans.common import CHECKOUT_FLOW, output_folder
from shoptrail.sinks.keyvalue import ClientFactory
from shoptrail.sources.tables import read_input
from shoptrail.streaming.bans import BanningJob, BlacklistCounters, BlacklistMonitor
from shoptrail.streaming.bursts import ClickBursts
from shoptrail.streaming.ingest import ClickConversions, DedupClicks, IngestClicks
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.page_hops import PageTransitionStats
from shoptrail.streaming.rankings import AreaTopAds, CleanTopAds, HourlyTopCategories
from shoptrail.streaming.replay import backfill, replay
from shoptrail.streaming.serving import LiveServing
from shoptrail.streaming.totals import (
    AdAudience,
    AreaUsers,
    ClosedDayCounts,
    GeoAdCounts,
)
from shoptrail.streaming.trends import AdTrend, ClickTrend


def _replay(job: StreamJob, data_dir: str) -> DataFrame:
    if not job.needs_arrival_order:
        return backfill(job, data_dir)
    return replay(
        job, *(read_input(job.spark, data_dir, table) for table in job.inputs)
    )


def _replay_from_standing_bans(job: BanningJob, data_dir: str) -> DataFrame:
    job.blacklist.add(read_input(job.spark, data_dir, "banned_users"))
    return _replay(job, data_dir)


def stream_blacklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ban users who click the same ad 100 times in a day; `is_new` flags newly banned users."""
    blacklist = _replay_from_standing_bans(
        BlacklistMonitor(spark, output_folder(spark, output_dir)), data_dir
    )
    flagged = flag_banned(blacklist, read_input(spark, data_dir, "banned_users"))
    return flagged.selectExpr("user_id", "NOT already_banned AS is_new")


def stream_blacklist_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain queryable click counts per day, ad and user, ban at 100 clicks, and stop counting banned users."""
    return _replay_from_standing_bans(
        BlacklistCounters(spark, output_folder(spark, output_dir)), data_dir
    )


def stream_geo_ad_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running click totals per day, area, city and ad."""
    return _replay(GeoAdCounts(spark, output_folder(spark, output_dir)), data_dir)


def stream_area_top_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the three most-clicked ads per day and area as JSON."""
    return _replay(AreaTopAds(spark, output_folder(spark, output_dir)), data_dir)


def stream_click_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Every ten seconds, count the clicks that arrived in the last minute by ten-second event-time bucket."""
    return _replay(ClickTrend(spark, output_folder(spark, output_dir)), data_dir)


def stream_ingest_ad_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the ad stream into a typed click table exactly once, and quarantine malformed messages."""
    return _replay(IngestClicks(spark, output_folder(spark, output_dir)), data_dir)


def stream_clean_top_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top three ads per day and area, retracting a user's clicks when that user is banned."""
    return _replay_from_standing_bans(
        CleanTopAds(spark, output_folder(spark, output_dir)), data_dir
    )


def stream_dedup_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the click stream by dropping redelivered clicks."""
    return _replay(DedupClicks(spark, output_folder(spark, output_dir)), data_dir)


def stream_hourly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count clicks per ad over a one-hour event-time window that slides every ten minutes."""
    return _replay(AdTrend(spark, output_folder(spark, output_dir)), data_dir)


def stream_closed_day_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each day's final ad totals once, two hours after midnight."""
    return _replay(ClosedDayCounts(spark, output_folder(spark, output_dir)), data_dir)


def stream_click_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect per-user bursts of ten or more clicks with gaps of at most 30 seconds."""
    return _replay(ClickBursts(spark, output_folder(spark, output_dir)), data_dir)


def stream_ad_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain click counts per ad by user gender and age group."""
    users = read_input(spark, data_dir, "user_info")
    return _replay(AdAudience(spark, output_folder(spark, output_dir), users), data_dir)


def stream_approx_area_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an approximate distinct count of users who clicked an ad, per day and area."""
    return _replay(AreaUsers(spark, output_folder(spark, output_dir)), data_dir)


def stream_top_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top ten categories per hour from the action stream."""
    return _replay(
        HourlyTopCategories(spark, output_folder(spark, output_dir)), data_dir
    )


def stream_page_hops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily page transition counts and durations for the checkout flow, correcting for late data."""
    return _replay(
        PageTransitionStats(spark, output_folder(spark, output_dir), CHECKOUT_FLOW),
        data_dir,
    )


def stream_click_conversions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the ad and action streams to report orders placed within 30 minutes of an ad click."""
    return _replay(ClickConversions(spark, output_folder(spark, output_dir)), data_dir)


def stream_live_topic_serving(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    connect: ClientFactory | None = None,
) -> DataFrame:
    """Maintain all dashboard key-value records, publishing each change if `connect` is given."""
    job = LiveServing(spark, output_folder(spark, output_dir), connect=connect)
    return _replay_from_standing_bans(job, data_dir)
