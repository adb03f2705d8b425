"""Sessions as sequences: what follows each action.

A session's actions are ordered by time, then page. Actions that agree in both are interchangeable, so they
travel as one *visit* with a number of `copies` and are only spelled out where a result lists them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, when

from shoptrail.functions.times import millis_between
from shoptrail.operators.sequences import (
    SkewSplit,
    count_duplicates,
    with_leads,
    with_leads_skew_aware,
    with_running_total_and_next,
    repeat_rows,
    split_by_key_size,
)
from shoptrail.sources.actions import filter_session_actions

SESSION = ("session_id",)
VISIT_SORT_COLUMNS = ("action_time", "page_id")


def session_visits(actions: DataFrame, *detail: Column | str) -> DataFrame:
    """`session_id, action_time, page_id, copies`, further split by any `detail` columns."""
    return (
        filter_session_actions(actions)
        .groupBy(*SESSION, *VISIT_SORT_COLUMNS, *detail)
        .agg(count("*").alias("copies"))
    )


def with_next_visit(
    visits: DataFrame, keys: Sequence[str] = SESSION, ties: Sequence[str] = ()
) -> DataFrame:
    """Add `next_action_time`, `next_page_id` and `next_<tie>`; all null on a session's last visit."""
    order = [*VISIT_SORT_COLUMNS, *ties]
    return with_leads(
        visits, keys, order, {f"next_{column}": (column, 1) for column in order}
    )


def split_skewed_sessions(actions: DataFrame) -> SkewSplit:
    """The actions that can be placed in a session, with those of outsized sessions apart."""
    return split_by_key_size(
        filter_session_actions(actions), *SESSION, sized_by=actions
    )


def with_next_visit_split(
    visits: SkewSplit, keys: Sequence[str] = SESSION, ties: Sequence[str] = ()
) -> SkewSplit:
    """Like `link_visits`, without shuffling ordinary sessions again."""
    order = [*VISIT_SORT_COLUMNS, *ties]
    return with_leads_skew_aware(
        visits, keys, order, {f"next_{column}": (column, 1) for column in order}
    )


def split_skewed_visits(actions: DataFrame, *detail: str) -> SkewSplit:
    """The `session_visits`, with those of outsized sessions apart."""
    return count_duplicates(
        split_skewed_sessions(actions), SESSION, [*VISIT_SORT_COLUMNS, *detail]
    )


def build_weighted_transitions(linked: DataFrame) -> DataFrame:
    """Turn linked visits into moves: `from_page, to_page, dwell_ms`, each standing for `moves` equal ones.

    The last copy of a visit moves on to the next visit. The others stay on the page and take no time.
    """
    stays = col("stays")
    return (
        linked.withColumn(
            "stays", explode(expr("IF(copies > 1, array(false, true), array(false))"))
        )
        .filter(stays | col("next_page_id").isNotNull())
        .withColumns(
            {
                "from_page": col("page_id"),
                "to_page": when(stays, col("page_id")).otherwise(col("next_page_id")),
                "dwell_ms": when(stays, 0).otherwise(
                    millis_between("action_time", "next_action_time")
                ),
                "moves": when(stays, col("copies") - 1).otherwise(1),
            }
        )
    )


def weighted_page_transitions(actions: DataFrame) -> DataFrame:
    """Every move from an action to its session's next, in the weighted form that aggregates start from."""
    moves = build_weighted_transitions(
        with_next_visit_split(split_skewed_visits(actions)).together()
    )
    return moves.select(
        "session_id", "action_time", "from_page", "to_page", "dwell_ms", "moves"
    )


def split_skewed_stays(actions: DataFrame) -> SkewSplit:
    """The `page_stays`, with those of outsized sessions apart."""
    ends_run = "page_id IS DISTINCT FROM next_page_id"
    columns = [*SESSION, *VISIT_SORT_COLUMNS, "next_page_id"]
    return with_next_visit_split(split_skewed_visits(actions)).each(
        lambda linked: linked.filter(ends_run).select(*columns)
    )


def page_stays(actions: DataFrame) -> DataFrame:
    """One linked visit, the last, for each run of consecutive actions on one page."""
    return split_skewed_stays(actions).together()


def _explode_transitions(linked: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row per move: the onward move of each linked visit, and a numbered `copy` for each other one."""
    # Asking for `copies` on both sides of the union lets them share one scan and aggregation.
    onward = linked.filter("next_page_id IS NOT NULL AND copies > 0").withColumn(
        "copy", lit(0)
    )
    in_place = repeat_rows(repeated, col("copies") - 1, "copy").withColumns(
        {f"next_{column}": col(column) for column in VISIT_SORT_COLUMNS}
    )
    return onward.unionByName(in_place).withColumns(
        {
            "from_page": col("page_id"),
            "to_page": col("next_page_id"),
            "dwell_ms": millis_between("action_time", "next_action_time"),
        }
    )


def page_transitions(actions: DataFrame) -> DataFrame:
    """`session_id, from_page, to_page` for each action that has a next one; n actions give n - 1 rows."""
    visits = session_visits(actions)
    return _explode_transitions(with_next_visit(visits), visits).select(
        "session_id", "from_page", "to_page"
    )


def page_dwells(actions: DataFrame) -> DataFrame:
    """`session_id, page_id, dwell_ms`: the time from each action to its session's next."""
    visits = session_visits(actions)
    return _explode_transitions(with_next_visit(visits), visits).select(
        "session_id", "page_id", "dwell_ms"
    )


def session_steps(actions: DataFrame) -> DataFrame:
    """Each action that has a next one, with its position in the session, the next page and the dwell."""
    numbered = with_running_total_and_next(
        session_visits(actions), SESSION, VISIT_SORT_COLUMNS, "copies", into="last_step"
    )
    return _explode_transitions(numbered, numbered).selectExpr(
        "session_id",
        "last_step - copy AS step_no",
        "action_time",
        "from_page",
        "to_page",
        "dwell_ms",
    )
