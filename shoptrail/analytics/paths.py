"""Multi-step navigation reports: funnels, top paths, click depth and order probability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from shoptrail.analytics.steps import (
    SESSION,
    VISIT_SORT_COLUMNS,
    with_next_visit,
    page_stays,
    session_visits,
)
from shoptrail.operators.graphs import breadth_first_search
from shoptrail.operators.linear import solve_fixed_point
from shoptrail.operators.ranking import top_n
from shoptrail.operators.sequences import with_leads, time_slice
from shoptrail.sources.actions import is_kind, filter_session_actions
from shoptrail.workspace import materialize


def page_flow_funnel(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Count the sessions that reach each funnel stage in order, allowing other pages in between.

    Each time slice of a session is reduced to a small transition array that maps every possible entry stage
    to its exit stage. Applying these arrays in time order gives the session's final stage.
    """
    pages = lit(list(flow)).cast("array<long>")

    def advance_stage(stage: Column, visit: Column) -> Column:
        return when(get(pages, stage) == visit["page_id"], stage + 1).otherwise(stage)

    entry_stages = lit(list(range(len(flow) + 1)))
    exit_stages = transform(
        entry_stages, lambda stage: aggregate("visits", stage, advance_stage)
    )
    slices = sort_array(collect_list(struct("slice", exit_stages.alias("exits"))))
    session_stages = (
        filter_session_actions(actions.filter(col("page_id").isin(list(flow))))
        .groupBy("session_id", time_slice("action_time").alias("slice"))
        .agg(sort_array(collect_set(struct(*VISIT_SORT_COLUMNS))).alias("visits"))
        .groupBy("session_id")
        .agg(
            aggregate(slices, lit(0), lambda stage, x: get(x["exits"], stage)).alias(
                "reached"
            )
        )
    )
    stage_counts = array(
        *(count_if(col("reached") > position) for position in range(len(flow)))
    )
    return (
        session_stages.agg(stage_counts.alias("counts"))
        .select("counts", posexplode(pages).alias("position", "page_id"))
        .selectExpr(
            "position + 1 AS stage",
            "page_id",
            "counts[position] AS session_count",
            "try_divide(counts[position], get(counts, position - 1)) AS step_rate",
            "try_divide(counts[position], counts[0]) AS overall_rate",
        )
    )


def top_page_paths(actions: DataFrame, length: int = 4, k: int = 100) -> DataFrame:
    """Return the `k` most frequent paths of `length` pages (at least 3), collapsing consecutive repeats of a page."""
    lead_specs = {
        f"page_{offset}": ("next_page_id", offset) for offset in range(1, length - 1)
    }
    page_columns = ["page_id", "next_page_id", *lead_specs]
    paths = (
        with_leads(
            page_stays(actions).dropna(subset="next_page_id"),
            SESSION,
            VISIT_SORT_COLUMNS,
            lead_specs,
        )
        .dropna(subset=page_columns[-1])
        .groupBy(*page_columns)
        .agg(
            count("*").alias("path_count"),
            count_distinct("session_id").alias("session_count"),
        )
        .select(
            concat_ws("-", *page_columns).alias("path"), "path_count", "session_count"
        )
    )
    return top_n(paths, [], [desc("path_count"), "path"], k)


def page_click_depth(
    actions: DataFrame, home_page: int = 1, min_sessions: int = 2, min_percent: int = 1
) -> DataFrame:
    """Return each page's shortest-path depth from the home page and its predecessor, or nulls if unreachable.

    A transition counts as an edge if it occurs in at least `min_sessions` sessions and accounts for at least
    `min_percent` of its source page's total outgoing weight, measured in sessions per transition.
    """
    transitions = materialize(
        page_stays(actions)
        .groupBy(col("page_id").alias("src"), col("next_page_id").alias("dst"))
        .agg(count_distinct("session_id").alias("weight"))
    )
    edges = (
        transitions.dropna(subset="dst")
        .withColumn("leaving", F.sum("weight").over(Window.partitionBy("src")))
        .filter(
            (col("weight") >= min_sessions)
            & (col("weight") * 100 >= col("leaving") * min_percent)
        )
        .select("src", "dst")
    )
    pages = materialize(transitions.select(col("src").alias("node")).distinct())
    depths = breadth_first_search(edges, pages.filter(col("node") == home_page))
    return pages.join(depths, "node", "left").toDF("page_id", "depth", "via_page")


def page_order_probability(actions: DataFrame) -> DataFrame:
    """Estimate the probability that a visitor on each page orders before leaving, using a Markov chain.

    An order has value 1. Any other action takes the value of the next page, or 0 if it ends the session. A
    page's value is the mean over its observed actions, which gives one linear equation per page.
    """
    visits_with_next = with_next_visit(
        session_visits(actions, is_kind("order").alias("ordered")), ties=["ordered"]
    )
    outcomes = materialize(
        visits_with_next.groupBy("page_id", "ordered", "next_page_id").agg(
            count("*").alias("visits"), F.sum("copies").alias("copies")
        )
    )
    page_totals = outcomes.groupBy(col("page_id").alias("node")).agg(
        F.sum("copies").alias("visit_count"),
        expr("sum(IF(ordered, copies, 0)) AS orders"),
    )
    transitions_sql = (
        "stack(2, next_page_id, visits, page_id, copies - visits) AS (source, moves)"
    )
    coefficients = (
        outcomes.filter("NOT ordered")
        .selectExpr("page_id AS node", transitions_sql)
        .filter("source IS NOT NULL AND moves > 0")
        .join(page_totals, "node")
        .groupBy("node", "source")
        .agg((F.sum("moves") / F.max("visit_count")).alias("weight"))
    )
    probabilities = solve_fixed_point(
        page_totals.selectExpr("node", "orders / visit_count AS constant"), coefficients
    )
    return page_totals.join(probabilities, "node").selectExpr(
        "node AS page_id", "visit_count", "least(value, 1) AS order_probability"
    )
