"""Plans for page navigation analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import pages, paths, patterns, saved_reports, steps
from shoptrail.jobs import reports
from shoptrail.plans.common import (
    CHECKOUT_FLOW,
    CONDITIONS,
    attached_database,
    report_actions,
)
from shoptrail.sources.tables import read_actions, read_input


def page_flow_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate of each checkout flow transition in the reporting period."""
    with attached_database(spark, data_dir) as database:
        return reports.run_page_flow_conversion(spark, database, CONDITIONS)


def page_avg_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average dwell time per page in the reporting period."""
    with attached_database(spark, data_dir) as database:
        return reports.run_page_avg_dwell(spark, database, CONDITIONS)


def page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions per checkout flow page in the reporting period."""
    return pages.page_visits(report_actions(spark, data_dir), CHECKOUT_FLOW)


def hop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each checkout flow transition in the reporting period."""
    return pages.hop_counts(report_actions(spark, data_dir), CHECKOUT_FLOW)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List page transitions between consecutive actions of each session in the reporting period."""
    return steps.page_transitions(report_actions(spark, data_dir))


def page_dwells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dwell times between consecutive actions of each session in the reporting period."""
    return steps.page_dwells(report_actions(spark, data_dir))


def page_flows_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step conversion rates for each saved page flow and its date range; invalid conditions are logged."""
    conditions = saved_reports.parse_valid_conditions(
        read_input(spark, data_dir, "job_conditions"), needs_flow=True
    )
    return saved_reports.page_flows_by_condition(
        read_input(spark, data_dir, "user_visit_action"), conditions
    )


def page_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and probability of each observed page-to-page transition."""
    return pages.page_transition_matrix(read_actions(spark, data_dir))


def page_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session entries, exits and bounces per page."""
    return pages.page_entry_exit(read_actions(spark, data_dir))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile dwell time per page."""
    return pages.page_dwell_quantiles(read_actions(spark, data_dir))


def page_flow_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each stage of the checkout funnel, allowing other pages between stages."""
    return paths.page_flow_funnel(read_actions(spark, data_dir), CHECKOUT_FLOW)


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 most frequent four-page paths."""
    return paths.top_page_paths(read_actions(spark, data_dir))


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent page sequences across sessions, as candidates for funnels."""
    return patterns.frequent_page_sequences(read_actions(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from the home page over frequently used links, and find unreachable pages."""
    return paths.page_click_depth(read_actions(spark, data_dir))


def page_order_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visitor on each page places an order before exiting."""
    return paths.page_order_probability(read_actions(spark, data_dir))
