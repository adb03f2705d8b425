"""Batch plans for enforcing the daily click limit and detecting evasion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import bans, estimates, fraud
from shoptrail.analytics.ads import daily_user_ad_counts
from shoptrail.plans.common import output_folder
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.tables import read_clicks, read_input
from shoptrail.workspace import materialize


def over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users who clicked one ad at least 100 times in a day."""
    return bans.find_users_reaching_threshold(
        daily_user_ad_counts(read_clicks(spark, data_dir))
    )


def drop_blacklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out clicks from users on the existing blacklist."""
    return bans.drop_blacklisted(
        read_clicks(spark, data_dir), read_input(spark, data_dir, "banned_users")
    )


def blacklist_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute bans from the click history, with evidence, and merge them into the stored `blacklist`."""
    banned = read_input(spark, data_dir, "banned_users")
    evidence = materialize(bans.ban_evidence(read_clicks(spark, data_dir), banned))
    blacklist = Blacklist(
        spark, f"{output_folder(spark, output_dir)}/blacklist", writer="backfill"
    )
    blacklist.add(banned.union(evidence.select("user_id")))
    return evidence


def ban_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and clicks that each candidate ban threshold would flag."""
    return bans.ban_threshold_sweep(read_clicks(spark, data_dir))


def billable_ad_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `billable_clicks`, excluding banned users and duplicates; return a billing report per ad and day."""
    clicks = read_clicks(spark, data_dir)
    counts = materialize(daily_user_ad_counts(clicks))
    blacklist = bans.build_blacklist(
        counts, read_input(spark, data_dir, "banned_users")
    )
    billable = bans.billable_clicks(clicks, blacklist)
    stored_clicks = replace_table(
        billable, output_folder(spark, output_dir), "billable_clicks"
    )
    return bans.billing_report(counts, blacklist, stored_clicks)


def approx_blacklist_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who may have reached the daily limit using approximate counts, with no false negatives."""
    record_count = read_input(spark, data_dir, "ads_log").count()
    return estimates.find_blacklist_candidates(
        read_clicks(spark, data_dir), record_count
    )


def rolling_limit_evaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who reach the limit in a rolling 24-hour window but stay below it per calendar day."""
    return fraud.rolling_limit_evaders(read_clicks(spark, data_dir))


def ad_area_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who click from different areas within a minute, which suggests proxy use."""
    return fraud.ad_area_hopping(
        read_clicks(spark, data_dir), read_input(spark, data_dir, "banned_users")
    )


def click_fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users with repeated synchronized clicks, to detect click farms whose members stay under the limit."""
    return fraud.click_fraud_rings(
        read_clicks(spark, data_dir), read_input(spark, data_dir, "banned_users")
    )
