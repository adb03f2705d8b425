"""Item-to-item and personalized product recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
)

from shoptrail.analytics.browsing import build_product_click_sequences
from shoptrail.analytics.products import explode_action_products
from shoptrail.functions.times import start_of_day
from shoptrail.operators.graphs import symmetrize_edges
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ranking import rank_all, top_n
from shoptrail.operators.sequences import repeat_rows
from shoptrail.sources.actions import NULL_ID_SENTINEL, is_kind, filter_timed_actions
from shoptrail.workspace import materialize

# Few users need candidates beyond this rank in a popularity list.
_LIST_HEAD = 256


def similar_products(
    actions: DataFrame, n: int = 5, min_sessions: int = 10, max_distance: int = 3
) -> DataFrame:
    """Return the `n` most similar products for each product, among those clicked in at least `min_sessions` sessions.

    Uses cosine similarity: the sessions that click both within `max_distance` clicks of each other, normalized by
    the sessions that click each. Each session counts once, which limits the influence of crawlers. Products with
    too few neighbours are padded with the most popular products, at similarity 0.
    """
    click_sequences = materialize(
        build_product_click_sequences(actions, max_distance, order=["action_time"])
    )
    popularity = click_sequences.groupBy("src").agg(
        count_distinct("session_id").alias("sessions")
    )
    eligible = materialize(popularity.filter(col("sessions") >= min_sessions))
    similarities = (
        click_sequences.withColumn(
            "dst",
            explode(
                array(*(f"next_{offset}" for offset in range(1, max_distance + 1)))
            ),
        )
        .filter("src != dst")
        .groupBy(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .agg(count_distinct("session_id").alias("shared"))
        .join(eligible, "src")
        .join(eligible.toDF("dst", "dst_sessions"), "dst")
        .selectExpr(
            "src", "dst", "shared / sqrt(double(sessions) * dst_sessions) AS similarity"
        )
    )
    most_popular = [
        row.src for row in eligible.orderBy(desc("sessions"), "src").take(n + 1)
    ]
    fallback = eligible.select(
        "src", explode(lit(most_popular).cast("array<long>")).alias("dst")
    )
    candidates = (
        symmetrize_edges(similarities)
        .unionByName(fallback.filter("src != dst").withColumn("similarity", lit(0.0)))
        .groupBy(col("src").alias("product_id"), col("dst").alias("similar_id"))
        .agg(F.max("similarity").alias("similarity"))
    )
    ranked = top_n(candidates, ["product_id"], [desc("similarity"), "similar_id"], n)
    return ranked.select("product_id", "rank", "similar_id", "similarity")


def product_recommendations(
    actions: DataFrame, cutoff: date, n: int = 10, smoothing: float = 10.0
) -> DataFrame:
    """Recommend the top `n` unclicked products for each user who clicked a product before `cutoff`.

    A product's score is the user's interest in its category times the product's share of that category's
    clickers. Interest counts the products the user clicked or ordered in the category, plus `smoothing`
    pseudo-counts distributed by overall category popularity.

    The top `n` are exact without scoring every product: within a category, and across the categories the user
    never interacted with, products rank by popularity alone. Each popularity list therefore only needs to be
    read to a depth of `n` plus the number of its products that the user has already clicked.
    """
    history = filter_timed_actions(actions.filter("user_id IS NOT NULL")).filter(
        col("action_time") < start_of_day(lit(cutoff))
    )
    clicked = materialize(
        history.filter("click_product_id IS NOT NULL")
        .groupBy("user_id", col("click_product_id").alias("product_id"))
        .agg(
            coalesce(F.min("click_category_id"), lit(NULL_ID_SENTINEL)).alias(
                "category"
            )
        )
    )
    catalog = materialize(_compute_product_popularity(clicked))
    ordered = (
        explode_action_products(history.filter(is_kind("order")))
        .select("user_id", col("product_id").try_cast("long"), lit(False).alias("seen"))
        .distinct()
        .join(clicked.select("user_id").distinct(), "user_id", "left_semi")
    )
    interactions = clicked.selectExpr(
        "user_id", "product_id", "true AS seen"
    ).unionByName(ordered)
    interests = materialize(
        join_lookup(
            interactions, catalog.select("product_id", "category"), ["product_id"]
        )
        .groupBy("user_id", "category")
        .agg(count("*").alias("interest"), count_if("seen").alias("seen"))
    )

    # Each product is ranked in two popularity lists: its category's and the global one.
    list_key = explode(array(col("category").cast("string"), lit("all"))).alias("list")
    rankings = materialize(
        rank_all(
            catalog.select("*", list_key),
            ["list"],
            [desc("overall_share"), "product_id"],
        )
    )
    depths = materialize(
        interests.select("user_id", "seen", "interest", list_key)
        .groupBy("user_id", "list")
        .agg((F.sum("seen") + n).alias("depth"), F.sum("interest").alias("interest"))
    )
    top_products = _take_list_prefixes(depths, rankings)
    prior = smoothing * col("overall_share")
    category_candidates = top_products.filter("list != 'all'").withColumn(
        "score", expr("interest * category_share") + prior
    )
    # Categories the user has interacted with are covered by their own lists; exclude them to avoid duplicates.
    global_candidates = top_products.filter("list = 'all'").join(
        interests.hint("shuffle_hash"), ["user_id", "category"], "left_anti"
    )
    candidates = (
        category_candidates.unionByName(global_candidates.withColumn("score", prior))
        .select("user_id", "product_id", "score")
        .join(clicked.hint("shuffle_hash"), ["user_id", "product_id"], "left_anti")
    )
    ranked = top_n(candidates, ["user_id"], [desc("score"), "product_id"], n)
    return ranked.select("user_id", "rank", "product_id", "score")


def _take_list_prefixes(depths: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the first `depth` entries of each `list`. Top ranks are cheap to broadcast, so they are joined separately."""
    requested = repeat_rows(depths, col("depth"), "rank")
    in_head = col("rank") <= _LIST_HEAD
    head, tail = (
        join_lookup(requested.filter(cond), rankings.filter(cond), ["list", "rank"])
        for cond in (in_head, ~in_head)
    )
    return head.unionByName(tail)


def _compute_product_popularity(clicked: DataFrame) -> DataFrame:
    """Return each product's most frequent `category` and its share of clickers in that category and overall."""
    products = (
        clicked.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(
            F.max(struct("count", "category"))["category"].alias("category"),
            F.sum("count").alias("clickers"),
        )
    )
    categories = products.groupBy("category").agg(
        F.sum("clickers").alias("category_clickers")
    )
    return join_lookup(products, categories, ["category"]).select(
        "product_id",
        "category",
        (col("clickers") / col("category_clickers")).alias("category_share"),
        try_divide("clickers", lit(clicked.count())).alias("overall_share"),
    )
