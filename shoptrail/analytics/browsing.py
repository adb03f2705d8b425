"""Graph analytics on product-to-product click transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    nullif,
)

from shoptrail.analytics.steps import SESSION, VISIT_SORT_COLUMNS, split_skewed_sessions
from shoptrail.operators.graphs import symmetrize_edges, louvain_communities
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.linear import solve_fixed_point
from shoptrail.operators.sequences import count_duplicates, with_leads_skew_aware
from shoptrail.workspace import materialize


def build_product_click_sequences(
    actions: DataFrame, num_leads: int = 1, order: Sequence[str] = VISIT_SORT_COLUMNS
) -> DataFrame:
    """Return each distinct product click in a session as `src`, with subsequent clicks as `next_1`, `next_2`, etc."""
    product_clicks = actions.filter("click_product_id IS NOT NULL").withColumnRenamed(
        "click_product_id", "src"
    )
    distinct_clicks = count_duplicates(
        split_skewed_sessions(product_clicks), SESSION, [*order, "src"]
    )
    leads = {f"next_{offset}": ("src", offset) for offset in range(1, num_leads + 1)}
    return (
        with_leads_skew_aware(distinct_clicks, SESSION, [*order, "src"], leads)
        .together()
        .drop(*order, "copies")
    )


def product_pagerank(actions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over the click transitions between products, excluding self-loops.

    Teleportation and dangling nodes contribute equally to every product, so they only scale the solution. It is
    enough to solve with a constant term of 1 and normalize by the sum.
    """
    transitions = materialize(
        build_product_click_sequences(actions)
        .groupBy("src", nullif("next_1", "src").alias("dst"))
        .count()
    )
    products = materialize(
        transitions.groupBy("src").agg(
            expr("sum(count) FILTER (WHERE dst IS NOT NULL) AS leaving")
        )
    )
    weights = join_lookup(transitions.dropna(subset="dst"), products, ["src"]).select(
        col("dst").alias("node"),
        col("src").alias("source"),
        (damping * col("count") / col("leaving")).alias("weight"),
    )
    scores = solve_fixed_point(
        products.select(col("src").alias("node"), lit(1.0).alias("constant")), weights
    )
    total = scores.agg(F.sum("value")).first()[0] or 1.0
    return scores.select(
        col("node").alias("product_id"), (col("value") / total).alias("score")
    )


def build_product_edges(actions: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Build undirected edges (`src < dst`) between consecutively clicked products, weighted by session count."""
    return (
        build_product_click_sequences(actions)
        .filter("src != next_1")
        .groupBy(
            least("src", "next_1").alias("src"), greatest("src", "next_1").alias("dst")
        )
        .agg(count_distinct("session_id").alias("weight"))
        .filter(col("weight") >= min_sessions)
    )


def product_communities(actions: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Find groups of substitute products from browsing behaviour alone, using Louvain community detection."""
    edges = materialize(build_product_edges(actions, min_sessions))
    members = louvain_communities(edges).toDF("product_id", "community_id")
    sizes = members.groupBy("community_id").agg(count("*").alias("community_size"))
    weights = (
        symmetrize_edges(edges)
        .groupBy(col("src").alias("product_id"))
        .agg(F.sum("weight").alias("link_weight"))
    )
    return weights.join(join_lookup(members, sizes, ["community_id"]), "product_id")
