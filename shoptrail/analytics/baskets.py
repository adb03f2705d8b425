"""Market basket analysis. Orders with the same session, timestamp and id list count as one basket."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    explode,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    unhex,
)

from shoptrail.analytics.patterns import min_support_count
from shoptrail.functions.text import is_present, split_ids
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.pairs import count_shared_groups
from shoptrail.sources.actions import NULL_ID_SENTINEL
from shoptrail.workspace import materialize


def build_order_baskets(raw_actions: DataFrame, ids_col: str) -> DataFrame:
    """Return `basket, items` for each non-empty basket in the untyped log, deduplicating orders on raw strings."""
    orders = raw_actions.filter(
        (col("click_category_id") == NULL_ID_SENTINEL)
        & is_present(col("order_category_ids"))
    )
    return (
        orders.select("session_id", "action_time", ids_col)
        .distinct()
        .select(
            unhex(sha2(to_json(struct("*")), 256)).alias("basket"),
            array_distinct(split_ids(col(ids_col))).alias("items"),
        )
        .filter(size("items") > 0)
    )


def products_ordered_together(
    raw_actions: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with their lift."""
    baskets = materialize(build_order_baskets(raw_actions, "order_product_ids"))
    basket_items = baskets.select(
        col("basket").alias("group"), explode("items").alias("member")
    )
    item_counts = materialize(
        basket_items.groupBy("member").count().filter(col("count") >= min_baskets)
    )
    pairs = count_shared_groups(
        join_lookup(basket_items, item_counts, ["member"], "left_semi"), min_baskets
    )
    return (
        pairs.join(item_counts.toDF("a", "count_a"), "a")
        .join(item_counts.toDF("b", "count_b"), "b")
        .selectExpr(
            "a AS product_a",
            "b AS product_b",
            "shared AS pair_count",
            "count_a",
            "count_b",
        )
        .withColumn(
            "lift",
            expr(
                f"double(pair_count) * {baskets.count()} / (double(count_a) * count_b)"
            ),
        )
    )


def frequent_category_sets(
    raw_actions: DataFrame, min_share: float = 0.002, min_baskets: int = 5
) -> DataFrame:
    """Mine frequent itemsets of two or more categories using parallel FP-growth."""
    baskets = materialize(
        build_order_baskets(raw_actions, "order_category_ids").select("items")
    )
    basket_count = baskets.count()
    min_count = min_support_count(basket_count, min_share, min_baskets)
    # Subtract 0.5 so that FP-growth's own rounding cannot raise the minimum support count.
    min_support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    training_baskets = baskets if basket_count >= min_count else baskets.limit(0)
    return (
        FPGrowth(itemsCol="items", minSupport=min_support)
        .fit(training_baskets)
        .freqItemsets.filter(size("items") > 1)
        .select(
            array_join(sort_array("items"), ",").alias("categories"),
            size("items").alias("set_size"),
            col("freq").alias("basket_count"),
            try_divide("freq", lit(basket_count)).alias("support"),
        )
    )
