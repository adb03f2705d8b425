"""Plans for product category analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import baskets, categories, saved_reports
from shoptrail.jobs import daily, reports
from shoptrail.plans.common import (
    CONDITIONS,
    attached_database,
    output_folder,
    report_actions,
)
from shoptrail.sinks.results import TASK_ID, ParquetResults
from shoptrail.sources.tables import read_actions, read_input


def top_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count_pays: bool = True,
) -> DataFrame:
    """Rank the period's categories by clicks, orders and payments; append the top ten to a result table."""
    store = ParquetResults(output_folder(spark, output_dir))
    with attached_database(spark, data_dir) as database:
        return reports.run_top_categories(
            spark, database, CONDITIONS, store, count_pays
        ).drop(TASK_ID)


def top_categories_no_pay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the top ten categories without payments, for comparison with rankings that exclude them."""
    return top_categories(spark, data_dir, output_dir, count_pays=False)


def top_category_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the top ten sessions by clicks for each top-ten category, and append them to a result table."""
    store = ParquetResults(output_folder(spark, output_dir))
    with attached_database(spark, data_dir) as database:
        return reports.run_top_category_sessions(
            spark, database, CONDITIONS, store
        ).drop(TASK_ID)


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category occurrences per action type in the reporting period."""
    return categories.category_action_counts(report_actions(spark, data_dir))


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments per category in the reporting period."""
    return categories.category_metrics(report_actions(spark, data_dir))


def category_session_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per session for each top-ten category in the reporting period."""
    return categories.category_session_clicks(report_actions(spark, data_dir))


def category_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily counts per category, and return them with the current and previous day's ranks."""
    raw_actions = read_input(spark, data_dir, "user_visit_action")
    return categories.with_daily_ranks(
        daily.refresh_category_days(raw_actions, output_folder(spark, output_dir))
    )


def top_categories_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten categories for each saved set of conditions; invalid conditions are logged."""
    conditions = saved_reports.parse_valid_conditions(
        read_input(spark, data_dir, "job_conditions")
    )
    return saved_reports.top_categories_by_condition(
        read_input(spark, data_dir, "user_visit_action"), conditions
    )


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session funnel from click to order to payment for each category."""
    return categories.category_funnel(read_actions(spark, data_dir))


def segment_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten categories by clicks for each gender, profession and age group."""
    users = read_input(spark, data_dir, "user_info")
    return categories.segment_top_categories(read_actions(spark, data_dir), users)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all frequent itemsets of categories ordered together, as candidates for bundles."""
    return baskets.frequent_category_sets(
        read_input(spark, data_dir, "user_visit_action")
    )
