"""The action log: one row per search, click, order or payment on the site."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    nullif,
    when,
)

from shoptrail.functions.text import blank_to_null, is_present, split_ids
from shoptrail.functions.times import parse_date, parse_time

NULL_ID_SENTINEL = -1
ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def is_blank(text: str | None) -> bool:
    """Return whether `text` is None or contains only characters up to U+0020."""
    return text is None or all(character <= " " for character in text)


def filter_date_range(
    raw_df: DataFrame, start_date: str | None = None, end_date: str | None = None
) -> DataFrame:
    """Filter raw actions to an inclusive `action_date` range, using string comparison.

    Blank bounds are ignored. The filter uses the raw column, so it is pushed down to the scan.
    """
    if not is_blank(start_date):
        raw_df = raw_df.filter(col("action_date") >= start_date)
    if not is_blank(end_date):
        raw_df = raw_df.filter(col("action_date") <= end_date)
    return raw_df


@cache
def _typed_columns() -> dict[str, Column]:
    nullable_id_cols = ("user_id", "click_category_id", "click_product_id", "city_id")
    return {
        "action_date": parse_date(col("action_date")),
        "action_time": parse_time(col("action_time")),
        **{name: nullif(name, lit(NULL_ID_SENTINEL)) for name in nullable_id_cols},
        **{name: blank_to_null(col(name)) for name in ("session_id", "search_keyword")},
        **{name: split_ids(col(name)) for name in ID_LIST_COLUMNS},
        "action_kind": when(col("click_category_id") != NULL_ID_SENTINEL, "click")
        .when(is_present(col("order_category_ids")), "order")
        .when(is_present(col("pay_category_ids")), "pay")
        .when(is_present(col("search_keyword")), "search")
        .otherwise("other"),
    }


def normalize_actions(raw_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming action log to typed columns, preserving every row.

    Dates and timestamps are parsed, id lists become arrays, and missing values (-1, blank strings, unparseable
    timestamps) become null. `action_kind` is the first match among click, order, pay and search, defaulting
    to other, so a click takes precedence over an order list on the same row.
    """
    return raw_df.withColumns(_typed_columns())


def fill_null_id(id_column: str) -> Column:
    """Replace null ids with the -1 sentinel so that a missing id can be used as a regular key."""
    return coalesce(id_column, lit(NULL_ID_SENTINEL)).alias(id_column)


def is_kind(kind: str) -> Column:
    return col("action_kind") == kind


def kind_counts(*kinds: str) -> list[Column]:
    """Return a `<kind>_count` aggregate for each given action kind."""
    return [count_if(is_kind(kind)).alias(f"{kind}_count") for kind in kinds]


def filter_category_clicks(actions: DataFrame) -> DataFrame:
    """Filter normalized actions to category clicks."""
    return actions.filter(col("click_category_id").isNotNull())


def filter_timed_actions(actions: DataFrame) -> DataFrame:
    """Filter normalized actions to those with a valid timestamp."""
    # The explode stops the filter from being pushed below the projection, which would parse each timestamp twice.
    parsed_df = actions.withColumn("action_time", explode(array("action_time")))
    return parsed_df.filter(col("action_time").isNotNull())


def filter_session_actions(actions: DataFrame) -> DataFrame:
    """Filter normalized actions to those with a session id and a valid timestamp."""
    return filter_timed_actions(actions).filter(col("session_id").isNotNull())
