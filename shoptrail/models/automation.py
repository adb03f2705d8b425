"""Detect crawler and script sessions as outliers from baseline browsing behavior."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    inline,
    lit,
    log,
    log1p,
    percentile,
    posexplode_outer,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from shoptrail.analytics.pages import TRANSITION_KEYS
from shoptrail.analytics.steps import (
    VISIT_SORT_COLUMNS,
    with_next_visit,
    split_skewed_sessions,
)
from shoptrail.functions.times import seconds_between
from shoptrail.operators.joins import anti_join_keys, join_lookup
from shoptrail.sources.actions import is_kind
from shoptrail.workspace import materialize, release_materialized

THRESHOLD = 5.0
MIN_TRANSITIONS = 10

# Maps each automation signal to its session metric and suspicious direction (1 for high, -1 for low).
_SIGNALS = {
    "too_long": ("log_length", 1),
    "unusual_routes": ("surprisal", 1),
    "too_fast": ("log_pause", -1),
    "too_regular": ("log_pause_spread", -1),
    "only_searches": ("search_share", 1),
    "same_products": ("log_clicks_per_product", 1),
    "scattered_clicks": ("category_variety", 1),
}
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_MIN_DEVIATION = 0.05
# Candidate offsets for calibrating the threshold against reviews, in standard deviations.
_THRESHOLD_OFFSETS = [step / 4 for step in range(-6, 13)]
# Additive columns, summed across a session's partial aggregates.
_TOTAL_COLUMNS = (
    "actions",
    "searches",
    "clicks",
    "products",
    "categories",
    "moves",
    "pauses",
    "squared_pauses",
)


def automated_sessions(
    actions: DataFrame,
    reviews: DataFrame | None = None,
    threshold: float = THRESHOLD,
    min_transitions: int = MIN_TRANSITIONS,
) -> DataFrame:
    """Return one row per session with `action_count`, `score`, the `automated` flag and, if flagged, the `reason`.

    Each metric's baseline is its median and quartiles across sessions, which are robust to outliers. The score is
    the largest robust z-score in a suspicious direction. Metrics other than length are too noisy on short sessions,
    so they require at least `min_transitions` transitions. Sessions scoring at or above `threshold` are flagged.
    Staff `reviews` calibrate the threshold but never override a session's flag, since reviewers can be wrong.
    """
    sessions = _compute_session_metrics(actions)
    top_signal = _strongest_signal(sessions, min_transitions)
    scored = sessions.select("session_id", "action_count", inline(array(top_signal)))
    if reviews is not None:
        threshold = calibrate_threshold(scored, reviews, threshold)
    is_automated = col("score") >= threshold
    reason = when(is_automated, col("reason")).alias("reason")
    return scored.select(
        "session_id", "action_count", "score", is_automated.alias("automated"), reason
    )


def calibrate_threshold(
    scored: DataFrame, reviews: DataFrame, default: float = THRESHOLD
) -> float:
    """Return the `score` threshold that misclassifies the fewest reviewed sessions.

    Sessions are labeled by majority vote, and ties are ignored. Each standard deviation from `default` is penalized
    as one extra error, so a few reviews barely move the threshold, and with no reviews it stays at `default`.
    """
    net_votes = count_if("looks_automated") - count_if(~col("looks_automated"))
    labels = (
        reviews.groupBy("session_id").agg(net_votes.alias("votes")).filter("votes != 0")
    )
    costs = [
        count_if((col("score") >= default + offset) != (col("votes") > 0)) + abs(offset)
        for offset in _THRESHOLD_OFFSETS
    ]
    return (
        default
        + min(
            zip(
                scored.join(labels, "session_id").agg(*costs).first(),
                _THRESHOLD_OFFSETS,
            )
        )[1]
    )


def drop_automated_sessions(actions: DataFrame, session_flags: DataFrame) -> DataFrame:
    """Drop the actions (raw or typed) of sessions flagged by `automated_sessions`."""
    return anti_join_keys(
        actions, session_flags.filter("automated").select("session_id")
    )


def _strongest_signal(sessions: DataFrame, min_transitions: int) -> Column:
    """Return a struct with the `score` and `reason` of each session's highest-scoring signal."""
    is_eligible = col("moves") >= min_transitions
    metrics = [
        col(name) if name == "log_length" else when(is_eligible, col(name))
        for name, _ in _SIGNALS.values()
    ]
    # Rounding limits each metric to a few thousand distinct values, so exact quartiles use as little memory as
    # an approximate quantile sketch and, unlike a sketch, are deterministic.
    baselines = sessions.agg(
        *(percentile(F.round(metric, 2), [0.25, 0.5, 0.75]) for metric in metrics)
    ).first()

    signal_scores = []
    for (reason, (_, direction)), metric, quartiles in zip(
        _SIGNALS.items(), metrics, baselines
    ):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        score = (
            direction
            * (metric - median)
            / max((q3 - q1) / _IQR_PER_STDDEV, _MIN_DEVIATION)
        )
        signal_scores.append(
            struct(
                greatest(score, lit(0.0)).alias("score"), lit(reason).alias("reason")
            )
        )
    return greatest(*signal_scores)


def _compute_session_metrics(actions: DataFrame) -> DataFrame:
    """Compute per-session metrics for length, transition surprisal, pause timing, searches and clicks.

    Sessions are first reduced to partial aggregates (*parts*), each with a page sequence (`route`), its repeat count
    (`laps`) and partial sums of `_TOTAL_COLUMNS`. A regular session has a single part.
    """
    regular, oversized = split_skewed_sessions(
        actions.withColumn("is_search", is_kind("search"))
    )
    parts = materialize(
        _regular_session_parts(regular).unionByName(_oversized_session_parts(oversized))
    )
    surprisals = materialize(_transition_surprisals(parts))

    mean_log_pause = try_divide("pauses", "moves")
    variance = try_divide("squared_pauses", "moves") - mean_log_pause * mean_log_pause
    metrics = materialize(
        _session_totals(parts, surprisals).select(
            "session_id",
            col("actions").alias("action_count"),
            "moves",
            log("actions").alias("log_length"),
            try_divide("surprisal", "moves").alias("surprisal"),
            mean_log_pause.alias("log_pause"),
            log(sqrt(F.abs(variance)) + 0.1).alias("log_pause_spread"),
            (col("searches") / col("actions")).alias("search_share"),
            log((col("clicks") + 1) / (col("products") + 1)).alias(
                "log_clicks_per_product"
            ),
            # Smooth with a pseudocount so sessions with only two or three clicks don't get a high variety score.
            (col("categories") / (col("clicks") + 5)).alias("category_variety"),
        )
    )
    release_materialized(parts, surprisals)
    return metrics


def _regular_session_parts(actions: DataFrame) -> DataFrame:
    """Aggregate each regular session into a single part."""
    product = when(
        col("click_category_id").isNotNull(),
        struct("click_category_id", "click_product_id"),
    )
    sessions = actions.groupBy("session_id").agg(
        count("*").alias("actions"),
        count_if("is_search").alias("searches"),
        count("click_category_id").alias("clicks"),
        collect_set(product).alias("clicked"),
        sort_array(collect_set(struct(*VISIT_SORT_COLUMNS))).alias("visits"),
    )
    return sessions.withColumn(
        "each_pause", _map_adjacent_pairs("visits.action_time", _log_pause_seconds)
    ).select(
        "session_id",
        col("visits.page_id").alias("route"),
        lit(1).alias("laps"),
        "actions",
        "searches",
        "clicks",
        size("clicked").alias("products"),
        size(array_distinct("clicked.click_category_id")).alias("categories"),
        size("each_pause").alias("moves"),
        aggregate("each_pause", lit(0.0), lambda acc, pause: acc + pause).alias(
            "pauses"
        ),
        aggregate("each_pause", lit(0.0), lambda acc, pause: acc + pause * pause).alias(
            "squared_pauses"
        ),
    )


def _oversized_session_parts(actions: DataFrame) -> DataFrame:
    """Aggregate sessions too large for one row: a part per distinct transition, plus a null-route part for counts."""
    pause = _log_pause_seconds("action_time", "next_action_time")
    transitions = (
        with_next_visit(actions.select("session_id", *VISIT_SORT_COLUMNS).distinct())
        .filter("next_action_time IS NOT NULL")
        .groupBy("session_id", array("page_id", "next_page_id").alias("route"))
        .agg(
            count("*").alias("moves"),
            F.sum(pause).alias("pauses"),
            F.sum(pause * pause).alias("squared_pauses"),
        )
        .withColumn("laps", col("moves"))
    )
    is_click = col("click_category_id").isNotNull()
    counts = (
        actions.groupBy("session_id", "click_category_id", "click_product_id")
        .agg(count("*").alias("actions"), count_if("is_search").alias("searches"))
        .groupBy("session_id")
        .agg(
            F.sum("actions").alias("actions"),
            F.sum("searches").alias("searches"),
            F.sum(when(is_click, col("actions")).otherwise(0)).alias("clicks"),
            count_if(is_click).alias("products"),
            count_distinct("click_category_id").alias("categories"),
        )
    )
    return transitions.unionByName(
        counts.withColumn("moves", lit(0)), allowMissingColumns=True
    )


def _transition_surprisals(parts: DataFrame) -> DataFrame:
    """Compute the surprisal of each page transition, -log P(to_page | from_page)."""
    # Count each transition once per session so that a crawler cannot skew the baseline toward its own paths.
    # Deduplicate by sorting, because `array_distinct` is quadratic on arrays of structs.
    sorted_transitions = parts.select(
        sort_array(_map_adjacent_pairs("route", _transition_struct)).alias("hops")
    )
    deduplicated = F.filter(
        "hops", lambda transition, i: ~transition.eqNullSafe(get("hops", i - 1))
    )
    counts = (
        sorted_transitions.select(inline(deduplicated))
        .dropna(subset="to_page")
        .groupBy(*TRANSITION_KEYS)
        .count()
    )
    outgoing_total = F.sum("count").over(Window.partitionBy("from_page"))
    return counts.select(
        *TRANSITION_KEYS, log(outgoing_total / col("count")).alias("surprisal")
    )


def _session_totals(parts: DataFrame, surprisals: DataFrame) -> DataFrame:
    """Sum `_TOTAL_COLUMNS` and transition `surprisal` per session."""
    exploded = parts.select(
        "*",
        posexplode_outer(_map_adjacent_pairs("route", _transition_struct)).alias(
            "position", "hop"
        ),
    )
    is_first = coalesce("position", lit(0)) == 0
    exploded = exploded.select(
        "session_id",
        "hop.*",
        "laps",
        *(when(is_first, col(name)).alias(name) for name in _TOTAL_COLUMNS),
    )
    surprisal = F.sum(col("surprisal") * col("laps")).alias("surprisal")
    totals = (F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    return (
        join_lookup(exploded, surprisals, TRANSITION_KEYS, "left")
        .groupBy("session_id")
        .agg(surprisal, *totals)
    )


def _map_adjacent_pairs(
    array_col: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to each pair of adjacent elements in an array column."""
    n_pairs = greatest(size(array_col) - 1, lit(0))
    return zip_with(
        F.slice(array_col, 1, n_pairs), F.slice(array_col, 2, n_pairs), func
    )


def _transition_struct(page: Column, next_page: Column) -> Column:
    return struct(page.alias("from_page"), next_page.alias("to_page"))


def _log_pause_seconds(time: Column | str, next_time: Column | str) -> Column:
    return log1p(seconds_between(time, next_time))
