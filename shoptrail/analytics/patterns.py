"""Sequential pattern mining over session page visits, with gaps allowed.

Sequences are extended one page at a time, as in PrefixSpan (Pei et al., 2001). Spark's built-in PrefixSpan needs
each session as a single array, and crawler sessions are too large for that. Here, regular sessions are stored as
arrays and searched within their partitions. For skewed sessions, the only match state tracked is the earliest
second at which each sequence is completed.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    try_divide,
    unix_seconds,
)

from shoptrail.analytics.steps import split_skewed_stays
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.sequences import time_slice
from shoptrail.workspace import materialize

_FIRST_ELIGIBLE_VISIT_SQL = """CASE
    WHEN seconds[0] >= earliest THEN seconds[0]
    WHEN until >= earliest THEN filter(seconds, second -> second >= earliest)[0]
END AS second"""


def min_support_count(total: int, min_support: float, min_count: int) -> int:
    """Return the smallest count that meets both thresholds, using exact arithmetic to avoid floating-point error."""
    return max(min_count, math.ceil(Fraction(str(min_support)) * total))


def frequent_page_sequences(
    actions: DataFrame, min_support: float = 0.05, min_sessions: int = 5
) -> DataFrame:
    """Find all sequences of two or more pages that meet both support thresholds, with no maximum length."""
    regular, skewed = split_skewed_stays(actions)
    page_path = sort_array(collect_list(struct("action_time", "page_id")))["page_id"]
    paths = materialize(
        regular.groupBy("session_id").agg(page_path.alias("rest")).select("rest")
    )
    skewed_stays = materialize(skewed)
    # Only a session's last stay has no next page. Numeric surrogate keys are smaller join keys than ids or arrays.
    skewed_sessions = skewed_stays.filter("next_page_id IS NULL").select("session_id")
    skewed_sessions = materialize(
        skewed_sessions.withColumn("session", monotonically_increasing_id())
    )
    total_sessions = paths.count() + skewed_sessions.count()
    support_threshold = min_support_count(total_sessions, min_support, min_sessions)

    def filter_frequent(candidate_counts: DataFrame) -> DataFrame:
        frequent = candidate_counts.filter(col("session_count") >= support_threshold)
        return materialize(
            frequent.withColumn("sequence", monotonically_increasing_id())
        )

    suffix_page = explode(array_distinct("rest")).alias("page_id")
    visited = paths.select(suffix_page).union(
        skewed_stays.select("session_id", "page_id").distinct().select("page_id")
    )
    page_counts = visited.groupBy("page_id").agg(count("*").alias("session_count"))
    patterns = filter_frequent(page_counts.withColumn("pages", array("page_id")))
    frequent_pages = patterns.select("page_id")
    suffixes = _project_suffixes(
        join_lookup(
            paths.select("rest", suffix_page),
            patterns.select("page_id", "sequence"),
            ["page_id"],
        )
    )
    visit_slices = materialize(
        _build_visit_slices(
            skewed_stays.join(patterns, "page_id", "left_semi"), skewed_sessions
        )
    )
    first_slices = visit_slices.filter("after IS NULL")
    later_slices = visit_slices.filter("after IS NOT NULL")
    matches = first_slices.join(patterns, "page_id").withColumn(
        "second", get("seconds", 0)
    )

    patterns_by_length = []
    while True:
        skewed_candidates = _extend_prefixes(matches, first_slices)
        regular_candidates = suffixes.select(
            col("sequence").alias("prefix"), suffix_page
        )
        patterns = filter_frequent(
            join_lookup(regular_candidates, frequent_pages, ["page_id"], "left_semi")
            .unionByName(skewed_candidates.select("prefix", "page_id"))
            .groupBy("prefix", "page_id")
            .agg(count("*").alias("session_count"))
            .join(patterns.selectExpr("sequence AS prefix", "pages"), "prefix")
            .withColumn("pages", array_append("pages", col("page_id")))
        )
        patterns_by_length.append(patterns)
        if patterns.isEmpty():
            break
        matches = _match_extensions(
            skewed_candidates.join(patterns, ["prefix", "page_id"]), later_slices
        )
        extensions = patterns.select("prefix", "page_id", "sequence")
        suffixes = _project_suffixes(
            join_lookup(
                suffixes.withColumnRenamed("sequence", "prefix"), extensions, ["prefix"]
            )
        )

    return reduce(DataFrame.unionByName, patterns_by_length).select(
        array_join(col("pages").cast("array<string>"), "-").alias("page_sequence"),
        size("pages").alias("step_count"),
        "session_count",
        try_divide("session_count", lit(total_sessions)).alias("support"),
    )


def _project_suffixes(paths: DataFrame) -> DataFrame:
    """Trim `rest` to the suffix after the first occurrence of the sequence's last page, dropping rows without it."""
    position = array_position("rest", col("page_id")).cast("int")
    return paths.filter(position > 0).select(
        "sequence", F.slice("rest", position + 1, size("rest")).alias("rest")
    )


def _build_visit_slices(stays: DataFrame, sessions: DataFrame) -> DataFrame:
    """Collect sorted visit `seconds` per session, page and time slice. Each row covers (`after`, `until`]."""
    page_window = Window.partitionBy("session", "page_id")
    return (
        stays.groupBy("session_id", "page_id", time_slice("action_time"))
        .agg(sort_array(collect_list(unix_seconds("action_time"))).alias("seconds"))
        .join(sessions, "session_id")
        .select(
            "session", "page_id", "seconds", element_at("seconds", -1).alias("until")
        )
        .withColumn("after", lag("until").over(page_window.orderBy("until")))
        .withColumn("last_second", F.max("until").over(page_window))
    )


def _extend_prefixes(matches: DataFrame, first_slices: DataFrame) -> DataFrame:
    """Generate candidates by pairing each matched sequence (`prefix`) with every page visited later in its session."""
    return (
        matches.selectExpr(
            "session",
            "sequence AS prefix",
            "page_id AS last_page",
            "second AS completed_at",
        )
        .join(first_slices, "session")
        # Visits within a second are sorted by page id, so only a higher id can follow in the same second.
        .withColumn("earliest", expr("completed_at + int(page_id <= last_page)"))
        .filter("last_second >= earliest")
    )


def _match_extensions(candidates: DataFrame, later_slices: DataFrame) -> DataFrame:
    """Find the earliest visit completing each extension. Only the few beyond the first slice need another join."""
    keys = ["session", "sequence", "page_id"]
    first_pass = materialize(
        candidates.selectExpr(*keys, "earliest", _FIRST_ELIGIBLE_VISIT_SQL)
    )
    later_matches = (
        first_pass.filter("second IS NULL")
        .drop("second")
        .join(later_slices, ["session", "page_id"])
        .filter("after < earliest AND earliest <= until")
        .selectExpr(*keys, _FIRST_ELIGIBLE_VISIT_SQL)
    )
    return first_pass.filter("second IS NOT NULL").drop("earliest").union(later_matches)
