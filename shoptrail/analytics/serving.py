"""Format results as the `store_key, field, value` records that dashboards read."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from shoptrail.analytics.ads import (
    GEO_AD,
    USER_AD,
    daily_area_ad_counts,
    rank_ads,
    sum_clicks,
    top_ads_json,
)

# Store keys that dashboards expect for each result.
BLACKLIST_KEY = "blacklist"
USER_COUNTERS_KEY = "date:ads:user:click"
CITY_TOTALS_KEY = "date:area:city:ads"
TOP_ADS_KEY_PREFIX = "top3_ads_per_day:"


def _records(df: DataFrame, store_key: Column, field: str, value: Column) -> DataFrame:
    return df.select(
        store_key.alias("store_key"),
        col(field).alias("field"),
        value.cast("string").alias("value"),
    )


def field_sql(keys: Sequence[str]) -> str:
    return f"concat_ws('_', {', '.join(keys)})"


def field_column(keys: Sequence[str]) -> Column:
    return expr(field_sql(keys)).alias("field")


def field_records(totals: DataFrame, store_key: str) -> DataFrame:
    """Convert `click_count` totals per `field` into records under `store_key`."""
    return _records(totals, lit(store_key), "field", col("click_count"))


def _count_records(counts: DataFrame, store_key: str, keys: Sequence[str]) -> DataFrame:
    # Underscores in key values can make two groups collide on the same field; their counts are summed.
    return field_records(sum_clicks(counts, field_column(keys)), store_key)


def blacklist_records(blacklist: DataFrame) -> DataFrame:
    """Return one record per banned user. A null value marks the record as a set member."""
    return _records(blacklist, lit(BLACKLIST_KEY), "user_id", lit(None))


def user_counter_records(user_ad_counts: DataFrame) -> DataFrame:
    return _count_records(user_ad_counts, USER_COUNTERS_KEY, USER_AD)


def city_total_records(geo_counts: DataFrame) -> DataFrame:
    return _count_records(geo_counts, CITY_TOTALS_KEY, GEO_AD)


def top_ad_records(top_ads: DataFrame) -> DataFrame:
    return _records(
        top_ads, concat(lit(TOP_ADS_KEY_PREFIX), "day"), "area", col("top_ads_json")
    )


def dashboard_records(
    geo_counts: DataFrame, blacklist: DataFrame, user_ad_counts: DataFrame | None = None
) -> DataFrame:
    """Union the records for city totals, top ads, the blacklist and, if provided, user counters."""
    top_ads = top_ads_json(rank_ads(daily_area_ad_counts(geo_counts)))
    record_dfs = [
        city_total_records(geo_counts),
        top_ad_records(top_ads),
        blacklist_records(blacklist),
    ]
    if user_ad_counts is not None:
        record_dfs.append(user_counter_records(user_ad_counts))
    return reduce(DataFrame.unionByName, record_dfs)
