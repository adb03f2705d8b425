"""Page reports: page-to-page conversion, dwell time, entries and exits."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    struct,
    try_divide,
)

from shoptrail.analytics.steps import weighted_page_transitions
from shoptrail.sources.actions import filter_session_actions

Flow = Sequence[int | None]
TRANSITION_KEYS = ("from_page", "to_page")


def get_flow_transitions(flow: Flow) -> list[tuple[int, int]]:
    """Return the distinct consecutive page pairs in a flow. A None entry matches no page."""
    return list(dict.fromkeys(pair for pair in pairwise(flow) if None not in pair))


def filter_pages(actions: DataFrame, flow: Flow) -> DataFrame:
    return actions.filter(
        col("page_id").isin([page for page in flow if page is not None])
    )


def filter_flow_transitions(transitions: DataFrame, flow: Flow) -> DataFrame:
    """Keep only the page transitions that are part of the flow."""
    predicates = [
        f"(from_page = {source:d} AND to_page = {target:d})"
        for source, target in get_flow_transitions(flow)
    ]
    return transitions.filter(" OR ".join(predicates) or "false")


def page_visits(actions: DataFrame, flow: Flow) -> DataFrame:
    """Count all actions on each page of the flow, including those without a valid session."""
    return (
        filter_pages(actions, flow)
        .groupBy("page_id")
        .agg(count("*").alias("visit_count"))
    )


def total_dwell_ms() -> Column:
    """Sum the dwell time of weighted transitions, using a decimal to avoid overflow on large logs."""
    return F.sum((col("dwell_ms") * col("moves")).cast("decimal(28, 0)"))


def aggregate_transitions(actions: DataFrame) -> DataFrame:
    """Compute the direct transition count (`hop_count`) and total dwell time (`total_ms`) per page pair."""
    aggs = [F.sum("moves").alias("hop_count"), total_dwell_ms().alias("total_ms")]
    return weighted_page_transitions(actions).groupBy(*TRANSITION_KEYS).agg(*aggs)


def hop_counts(actions: DataFrame, flow: Flow) -> DataFrame:
    """Count each transition in the flow. All pages are considered, so 1, 9, 2 has no transition from 1 to 2."""
    return filter_flow_transitions(aggregate_transitions(actions), flow).drop(
        "total_ms"
    )


def conversion_rates(
    transitions: DataFrame, actions: DataFrame, flow: Flow
) -> DataFrame:
    """Divide the flow's counts from `aggregate_transitions` by the total actions on each source page."""
    # Safe to broadcast: at most one row per page of the flow.
    visits = broadcast(
        page_visits(actions, flow).withColumnRenamed("page_id", "from_page")
    )
    return (
        filter_flow_transitions(transitions, flow)
        .join(visits, "from_page")
        .select(
            *TRANSITION_KEYS,
            concat_ws("-", *TRANSITION_KEYS).alias("hop"),
            "hop_count",
            "visit_count",
        )
        .withColumn("rate", col("hop_count") / col("visit_count"))
    )


def page_flow_conversion(actions: DataFrame, flow: Flow) -> DataFrame:
    """Compute the conversion rate of each observed flow transition, relative to all actions on its source page."""
    return conversion_rates(aggregate_transitions(actions), actions, flow)


def mean_dwell(transitions: DataFrame) -> DataFrame:
    """Compute the mean dwell time per source page from the output of `aggregate_transitions`."""
    return (
        transitions.groupBy(col("from_page").alias("page_id"))
        .agg(
            F.sum("hop_count").alias("dwell_count"), F.sum("total_ms").alias("total_ms")
        )
        .selectExpr(
            "page_id", "dwell_count", "total_ms div dwell_count AS avg_dwell_ms"
        )
    )


def page_avg_dwell(actions: DataFrame) -> DataFrame:
    """Compute each page's mean dwell time (until the session's next action) in milliseconds, rounded down."""
    return mean_dwell(aggregate_transitions(actions))


def page_dwell_quantiles(
    actions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute dwell time percentiles per page as `p<percentile>_ms`; idle sessions skew these less than the mean.

    Dwell times are whole seconds, so the histogram stays bounded as the log grows, and percentiles computed
    from it are exact.
    """
    page_window = Window.partitionBy("page_id")
    histogram = (
        weighted_page_transitions(actions)
        .groupBy(col("from_page").alias("page_id"), "dwell_ms")
        .agg(F.sum("moves").alias("moves"))
        .withColumn("position", F.sum("moves").over(page_window.orderBy("dwell_ms")))
        .withColumn("dwell_count", F.sum("moves").over(page_window))
    )
    quantiles = [
        f"min(dwell_ms) FILTER (WHERE position * 100 >= dwell_count * {p:d}) AS p{p}_ms"
        for p in percentiles
    ]
    return histogram.groupBy("page_id", "dwell_count").agg(*map(expr, quantiles))


def page_transition_matrix(actions: DataFrame) -> DataFrame:
    """Return every observed page transition with its probability given the source page."""
    outgoing_count = F.sum("hop_count").over(Window.partitionBy("from_page"))
    return (
        weighted_page_transitions(actions)
        .groupBy(*TRANSITION_KEYS)
        .agg(
            F.sum("moves").alias("hop_count"),
            count_distinct("session_id").alias("session_count"),
        )
        .withColumn("probability", col("hop_count") / outgoing_count)
    )


def page_entry_exit(actions: DataFrame) -> DataFrame:
    """Count entries, exits and bounces (single-action sessions) per page, with exit and bounce rates."""
    session_actions = filter_session_actions(actions)
    sort_key = struct("action_time", "page_id")
    sessions = session_actions.groupBy("session_id").agg(
        F.min(sort_key)["page_id"].alias("entry"),
        F.max(sort_key)["page_id"].alias("exit"),
        (count("*") == 1).alias("bounced"),
    )
    entry_exit_counts = (
        sessions.unpivot("bounced", ["entry", "exit"], "role", "page_id")
        .groupBy("page_id")
        .agg(
            expr("count_if(role = 'entry') AS entry_count"),
            expr("count_if(role = 'exit') AS exit_count"),
            expr("count_if(role = 'entry' AND bounced) AS bounce_count"),
        )
    )
    return (
        session_actions.groupBy("page_id")
        .agg(count("*").alias("visit_count"))
        .join(entry_exit_counts, "page_id", "left")
        .fillna(0)
        .withColumn("exit_rate", try_divide("exit_count", "visit_count"))
        .withColumn("bounce_rate", try_divide("bounce_count", "entry_count"))
    )
