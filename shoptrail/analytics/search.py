"""Search keyword reports. Keywords are trimmed and lowercased before comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, inline

from shoptrail.functions.text import search_term
from shoptrail.operators.sequences import fill_nearest
from shoptrail.sources.actions import filter_session_actions


def search_keyword_clickthrough(actions: DataFrame) -> DataFrame:
    """Count searches and category clicks per keyword, attributing each click to the session's most recent search."""
    session_actions = filter_session_actions(actions).withColumn(
        "keyword", search_term(col("search_keyword"))
    )
    search_counts = (
        session_actions.filter("search_keyword IS NOT NULL")
        .groupBy("keyword")
        .agg(
            count("*").alias("search_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )
    timeline = (
        session_actions.filter(
            "search_keyword IS NOT NULL OR click_category_id IS NOT NULL"
        )
        .groupBy("session_id", "action_time")
        .agg(
            F.min("keyword").alias("keyword"),
            count("click_category_id").alias("clicks"),
        )
    )
    attributed_clicks = (
        fill_nearest(timeline, ["session_id"], "action_time", "keyword")
        .groupBy("keyword")
        .agg(F.sum("clicks").alias("click_count"))
    )
    return search_counts.join(attributed_clicks, "keyword", "left").fillna(0)


def hot_keywords(
    actions: DataFrame, min_share: float = 0.003, sketch_size: int = 10_000
) -> DataFrame:
    """Return the keywords estimated to account for at least `min_share` of all searches.

    Each task keeps a fixed-size Misra-Gries sketch instead of a count per keyword. The estimation error is
    at most 3.5 / `sketch_size` of the total search count.
    """
    max_candidates = min(sketch_size, int(2 / min_share))
    return (
        actions.filter("search_keyword IS NOT NULL")
        .select(search_term(col("search_keyword")).alias("keyword"))
        .selectExpr(
            f"approx_top_k(keyword, {max_candidates}, {sketch_size}) AS hottest",
            "count(*) AS searches",
        )
        .select(inline("hottest").alias("keyword", "search_estimate"), "searches")
        .filter(col("search_estimate") >= col("searches") * min_share)
        .drop("searches")
    )
