"""Product reports: top products by area, catalog metrics and unpaid orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    struct,
    when,
)

from shoptrail.analytics.categories import COUNTED_ACTION_KINDS, popularity_sort_order
from shoptrail.functions.times import seconds_between
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ranking import rank_all, top_n
from shoptrail.operators.sequences import fill_nearest
from shoptrail.sources.actions import (
    fill_null_id,
    is_kind,
    kind_counts,
    filter_session_actions,
)


def explode_action_products(actions: DataFrame) -> DataFrame:
    """Explode each action into one row per clicked, ordered or paid product, with `product_id` as a string."""
    product_ids = (
        when(is_kind("click"), array(fill_null_id("click_product_id").cast("string")))
        .when(is_kind("order"), col("order_product_ids"))
        .when(is_kind("pay"), col("pay_product_ids"))
    )
    return actions.withColumn("product_id", explode(product_ids))


def area_top_products(
    actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """Return the `n` most clicked products per area, each with the city that contributes the most clicks."""
    city_clicks = (
        actions.filter("click_product_id IS NOT NULL")
        .groupBy(fill_null_id("city_id"), col("click_product_id").alias("product_id"))
        .agg(count("*").alias("clicks"))
    )
    top_city = F.min(struct(-col("clicks"), "city_id", "city_name", "clicks"))
    area_clicks = (
        join_lookup(city_clicks, cities.dropna(subset="area"), ["city_id"])
        .groupBy("area", "product_id")
        .agg(F.sum("clicks").alias("click_count"), top_city.alias("leader"))
    )
    top_products = top_n(area_clicks, ["area"], [desc("click_count"), "product_id"], n)
    return top_products.join(products, "product_id", "left").selectExpr(
        "area",
        "product_id",
        "product_name",
        "click_count",
        "rank",
        "leader.city_name AS top_city",
        "leader.clicks / click_count AS top_city_share",
    )


def product_metrics(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Count clicks, orders and payments for every catalog product, and rank products within each seller type."""
    counts = (
        explode_action_products(actions)
        .groupBy(col("product_id").alias("id_text"))
        .agg(*kind_counts(*COUNTED_ACTION_KINDS))
    )
    metrics = (
        products.select(
            "product_id",
            "extend_info",
            col("product_id").cast("string").alias("id_text"),
        )
        .join(counts, "id_text", "left")
        .drop("id_text")
        .fillna(0)
    )
    ranked = rank_all(metrics, ["extend_info"], popularity_sort_order("product_id"))
    return ranked.withColumn("rank", col("rank").cast("int"))


def order_payment_matching(actions: DataFrame) -> DataFrame:
    """Match each ordered product to the session's first payment for it at or after the order, if any."""
    keys = ["session_id", "product_id"]
    timeline = (
        explode_action_products(
            filter_session_actions(
                actions.filter(col("action_kind").isin("order", "pay"))
            )
        )
        .groupBy(*keys, "action_time")
        .agg(
            bool_or(is_kind("order")).alias("ordered"),
            F.min(when(is_kind("pay"), col("action_time"))).alias("paid_at"),
        )
    )
    return (
        fill_nearest(timeline, keys, "action_time", "paid_at", from_later=True)
        .filter("ordered")
        .select(
            "session_id",
            col("action_time").alias("ordered_at"),
            "product_id",
            "paid_at",
        )
        .withColumn("seconds_to_pay", seconds_between("ordered_at", "paid_at"))
    )
