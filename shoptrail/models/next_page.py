"""Predict a visitor's next page from the last two."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from shoptrail.analytics.steps import SESSION, VISIT_SORT_COLUMNS, session_visits
from shoptrail.functions.times import start_of_day
from shoptrail.operators.ranking import top_n
from shoptrail.operators.sequences import with_leads
from shoptrail.workspace import materialize

_CONTEXT_COLUMNS = ["previous_page", "current_page"]

# Action trigrams that start within a visit: at its last duplicate, its second-to-last, or any earlier one.
_TRIGRAM_STACK_SQL = """stack(
    3,
    page_1, past_1, IF(copies_1 > 1, page_1, page_2), IF(copies_1 > 1, past_1, past_2), 1L,
    page_id, past, page_1, past_1, least(copies - 1, 1),
    page_id, past, page_id, past, copies - 2
) AS (current_page, current_past, next_page, next_past, runs)"""


def _count_page_trigrams(actions: DataFrame, cutoff: date) -> DataFrame:
    """Count page trigrams, null-padded at the end of a session, and flag the actions that precede the cutoff."""
    visits = session_visits(actions).withColumn(
        "past", col("action_time") < start_of_day(lit(cutoff))
    )
    leads = {"copies_1": ("copies", 1)}
    for offset in (1, 2):
        leads |= {
            f"page_{offset}": ("page_id", offset),
            f"past_{offset}": ("past", offset),
        }
    return (
        with_leads(visits, SESSION, VISIT_SORT_COLUMNS, leads)
        .selectExpr(
            "page_id AS previous_page", "past AS previous_past", _TRIGRAM_STACK_SQL
        )
        .filter("runs > 0")
        .groupBy(
            *_CONTEXT_COLUMNS, "next_page", "previous_past", "current_past", "next_past"
        )
        .agg(F.sum("runs").alias("runs"))
    )


def next_page_prediction(
    actions: DataFrame, cutoff: date, n: int = 3, smoothing: float = 30.0
) -> DataFrame:
    """Predict the top `n` next pages for each page pair seen on or after `cutoff`, and count the hits.

    The model is a second-order Markov chain trained on actions before `cutoff`. It uses the first-order chain as
    a prior worth `smoothing` observations, and falls back to the most visited pages where both are too sparse.
    """
    trigrams = materialize(_count_page_trigrams(actions, cutoff))
    test_trigrams = trigrams.filter("NOT next_past")
    contexts = test_trigrams.select(*_CONTEXT_COLUMNS).distinct()

    first_order = (
        trigrams.filter("current_past")
        .groupBy(
            col("previous_page").alias("current_page"),
            col("current_page").alias("next_page"),
        )
        .agg(F.sum("runs").alias("runs"))
        .withColumn(
            "runs",
            smoothing
            * col("runs")
            / F.sum("runs").over(Window.partitionBy("current_page")),
        )
    )
    second_order = (
        trigrams.filter("next_past")
        .join(contexts, _CONTEXT_COLUMNS, "left_semi")
        .join(
            first_order.withColumnRenamed("runs", "prior"),
            ["current_page", "next_page"],
        )
        .select(
            *_CONTEXT_COLUMNS, "next_page", (col("runs") + col("prior")).alias("runs")
        )
    )
    # A page never seen after the pair can only rank in the top n if it is in the first-order top n.
    backoff = contexts.join(
        top_n(first_order, ["current_page"], [desc("runs"), "next_page"], n),
        "current_page",
    )
    page_counts = (
        trigrams.filter("previous_past")
        .groupBy("previous_page")
        .agg(F.sum("runs").alias("runs"))
    )
    most_visited = [
        row.previous_page
        for row in page_counts.orderBy(desc("runs"), "previous_page").take(n)
    ]
    fallback = contexts.select("*", posexplode(lit(most_visited).cast("array<long>")))

    candidates = (
        second_order.unionByName(backoff.drop("rank"))
        .unionByName(
            fallback.selectExpr(*_CONTEXT_COLUMNS, "col AS next_page", "-pos AS runs")
        )
        .groupBy(*_CONTEXT_COLUMNS, "next_page")
        .agg(F.max("runs").alias("runs"))
    )
    predictions = (
        top_n(candidates, _CONTEXT_COLUMNS, [desc("runs"), "next_page"], n)
        .groupBy(*_CONTEXT_COLUMNS)
        .agg(
            sort_array(collect_list(struct("rank", "next_page")))["next_page"].alias(
                "pages"
            )
        )
    )
    return (
        test_trigrams.join(predictions, _CONTEXT_COLUMNS, "left")
        .groupBy(*_CONTEXT_COLUMNS, "pages")
        .agg(
            F.sum("runs").alias("case_count"),
            expr("sum(IF(array_contains(pages, next_page), runs, 0)) AS hits"),
        )
        .selectExpr(
            *_CONTEXT_COLUMNS,
            "case_count",
            "coalesce(pages, array()) AS predicted_pages",
            "hits AS hit_count",
        )
    )
