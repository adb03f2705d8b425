"""Compute reports for all saved conditions in a single pass over the log.

The log is pre-aggregated by log date and conditions are then joined to dates, so adding conditions does not
add scans. `raw` is the untyped log, because date bounds are compared with `action_date` as strings.
`conditions` is the output of `parse_valid_conditions`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, split, struct, transform, when

from shoptrail.analytics.categories import (
    COUNTED_ACTION_KINDS,
    category_metrics,
    rank_categories,
)
from shoptrail.analytics.pages import TRANSITION_KEYS
from shoptrail.analytics.steps import (
    with_next_visit,
    session_visits,
    build_weighted_transitions,
)
from shoptrail.operators.joins import join_lookup, join_ranges
from shoptrail.sources.actions import normalize_actions
from shoptrail.sources.conditions import parse_saved_conditions
from shoptrail.workspace import materialize

log = logging.getLogger(__name__)


def parse_valid_conditions(
    saved_conditions: DataFrame, needs_flow: bool = False
) -> DataFrame:
    """Parse the saved conditions, logging and skipping any that are invalid."""
    error_reason = when(~col("readable"), "is not a JSON object")
    if needs_flow:
        error_reason = error_reason.when(
            col("page_flow").isNull(), "has no targetPageFlow"
        )
    conditions = parse_saved_conditions(saved_conditions).withColumn(
        "problem", error_reason
    )
    for row in conditions.select("condition_id", "problem").dropna().toLocalIterator():
        log.warning("condition %s %s and is skipped", row.condition_id, row.problem)
    return conditions.filter("problem IS NULL").drop("problem", "readable")


def _dated_actions(raw: DataFrame) -> DataFrame:
    """Normalize the log, keeping the raw date in a `logged` struct so null dates join and sort like other values."""
    return normalize_actions(raw.withColumn("logged", struct("action_date")))


def _condition_dates(conditions: DataFrame, df: DataFrame) -> DataFrame:
    """Return `condition_id, bounds, logged` for each date in `df` within each condition's date range."""
    matched = join_ranges(
        conditions, "start_date", "end_date", df.select("logged.action_date")
    )
    bounds = struct("start_date", "end_date").alias("bounds")
    return matched.select("condition_id", bounds, struct("action_date").alias("logged"))


def top_categories_by_condition(
    raw: DataFrame, conditions: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` most popular categories within each condition's date range."""
    daily_metrics = materialize(category_metrics(_dated_actions(raw), per=["logged"]))
    metrics = (
        daily_metrics.join(_condition_dates(conditions, daily_metrics), "logged")
        .groupBy("condition_id", "category_id")
        .agg(
            *(
                F.sum(f"{kind}_count").alias(f"{kind}_count")
                for kind in COUNTED_ACTION_KINDS
            )
        )
    )
    return rank_categories(metrics, k, per=["condition_id"])


def page_flows_by_condition(raw: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute the conversion rate of each transition in each condition's page flow, within its date range.

    Consecutive actions with the same log date are consecutive in every range containing that date, so those
    transitions are aggregated once. Only cross-date transitions need to be recomputed per range.
    """
    actions = _dated_actions(raw)
    daily_visits = materialize(
        actions.groupBy("logged", col("page_id").alias("from_page")).count()
    )
    dates = materialize(_condition_dates(conditions, daily_visits))

    transitions = build_weighted_transitions(
        with_next_visit(session_visits(actions, "logged"), ties=["logged"])
    )
    boundary = struct("session_id", "action_time", "next_action_time", "next_logged")
    is_cross_date = ~col("stays") & (col("logged") != col("next_logged"))
    transitions = materialize(
        transitions.groupBy(
            "logged", *TRANSITION_KEYS, when(is_cross_date, boundary).alias("seam")
        ).agg(F.sum("moves").alias("moves"))
    )
    same_date = (
        transitions.filter("seam IS NULL")
        .join(dates, "logged")
        .select("condition_id", *TRANSITION_KEYS, "moves")
    )
    cross_date = _cross_date_transitions(
        transitions.filter("seam IS NOT NULL").select("*", "seam.*"), dates
    )

    visit_counts = (
        daily_visits.join(dates, "logged")
        .groupBy("condition_id", "from_page")
        .agg(F.sum("count").alias("visit_count"))
    )
    return (
        same_date.unionByName(cross_date)
        .groupBy("condition_id", *TRANSITION_KEYS)
        .agg(F.sum("moves").alias("hop_count"))
        .join(
            _parse_flow_transitions(conditions),
            ["condition_id", *TRANSITION_KEYS],
            "left_semi",
        )
        .join(visit_counts, ["condition_id", "from_page"])
        .withColumn("rate", col("hop_count") / col("visit_count"))
    )


def _cross_date_transitions(boundaries: DataFrame, dates: DataFrame) -> DataFrame:
    """Count transitions across date boundaries for each condition.

    A boundary ends one run of same-date actions in a session and starts another. Within a date range, the end
    of each run transitions to the start of the next run in that range.
    """
    run_endpoints = boundaries.selectExpr(
        "session_id",
        """stack(2, action_time, from_page, logged, true, next_action_time, to_page, next_logged, false)
           AS (action_time, page_id, logged, ends_run)""",
    )
    endpoints_in_range = join_lookup(
        run_endpoints, dates.select("bounds", "logged").distinct(), ["logged"]
    )
    return (
        with_next_visit(
            endpoints_in_range,
            keys=["bounds", "session_id"],
            ties=["logged", "ends_run"],
        )
        .filter("ends_run AND next_page_id IS NOT NULL")
        .groupBy(
            "bounds",
            col("page_id").alias("from_page"),
            col("next_page_id").alias("to_page"),
        )
        .agg(count("*").alias("moves"))
        .join(dates.select("bounds", "condition_id").distinct(), "bounds")
        .drop("bounds")
    )


def _parse_flow_transitions(conditions: DataFrame) -> DataFrame:
    """Parse each page flow into consecutive pairs, keeping those where both entries are canonical decimal ids."""
    page_ids = transform(
        split("page_flow", ","),
        lambda entry: when(
            entry.try_cast("long").cast("string") == entry, entry.try_cast("long")
        ),
    )
    return (
        conditions.select("condition_id", page_ids.alias("pages"))
        .select("*", posexplode("pages").alias("position", "from_page"))
        .selectExpr("condition_id", "from_page", "get(pages, position + 1) AS to_page")
        .dropna()
    )
