"""Plans for session, user and search analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import estimates, search, sessions, steps, users
from shoptrail.plans.common import output_folder
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.tables import read_actions, read_input


def session_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each action with the next one in its session to build the base table for path analysis."""
    return steps.session_steps(read_actions(spark, data_dir))


def session_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `sessions` table with each session's user, timing, duration and activity."""
    summary = sessions.session_summary(read_actions(spark, data_dir))
    return replace_table(summary, output_folder(spark, output_dir), "sessions")


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of sessions by action count and duration, with order conversion per bucket."""
    return sessions.session_length_distribution(read_actions(spark, data_dir))


def user_activity_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `user_profiles` table with each account's recency, frequency, purchases and ban status."""
    accounts = read_input(spark, data_dir, "user_info")
    banned_users = read_input(spark, data_dir, "banned_users")
    profiles = users.user_activity_profile(
        read_actions(spark, data_dir), accounts, banned_users
    )
    return replace_table(profiles, output_folder(spark, output_dir), "user_profiles")


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily user retention, with cohorts defined by first-seen date."""
    return users.user_retention(read_actions(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's daily and seven-day active users."""
    return estimates.rolling_active_users(read_actions(spark, data_dir))


def search_keyword_clickthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and the resulting category clicks per keyword."""
    return search.search_keyword_clickthrough(read_actions(spark, data_dir))


def approx_hot_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent search keywords using a fixed-size sketch."""
    return search.hot_keywords(read_actions(spark, data_dir))
