"""Plans for product analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import baskets, browsing, products
from shoptrail.sources.tables import read_actions, read_input


def area_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three products by clicks per area, with the top contributing city for each."""
    cities = read_input(spark, data_dir, "city_info")
    catalog = read_input(spark, data_dir, "product_info")
    return products.area_top_products(read_actions(spark, data_dir), cities, catalog)


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments per catalog product, and rank products within each seller type."""
    return products.product_metrics(
        read_actions(spark, data_dir), read_input(spark, data_dir, "product_info")
    )


def order_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ordered product to its payment, to find unpaid orders and measure time to payment."""
    return products.order_payment_matching(read_actions(spark, data_dir))


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are ordered together and compute their lift."""
    return baskets.products_ordered_together(
        read_input(spark, data_dir, "user_visit_action")
    )


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank on the product-to-product browsing graph."""
    return browsing.product_pagerank(read_actions(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of substitute products in the browsing graph."""
    return browsing.product_communities(read_actions(spark, data_dir))
