"""Data quality: action log validation, ad feed health metrics and column profiling."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    row_number,
    substring,
    when,
    xxhash64,
)

from shoptrail.functions.text import is_malformed_id_list, is_present
from shoptrail.functions.times import HOUR, millis_between, parse_time, period_start
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.sequences import repeat_rows, split_by_key_size
from shoptrail.sources.actions import NULL_ID_SENTINEL, ID_LIST_COLUMNS
from shoptrail.sources.messages import parse_ad_records
from shoptrail.workspace import materialize

_LOOKUP_RULES = {
    "unknown_user": "user_id",
    "unknown_product": "click_product_id",
    "unknown_city": "city_id",
}
_DUPLICATE_RULE = "repeated_row"


def _format_rules() -> dict[str, Column]:
    action_time = col("action_time")
    is_invalid_time = parse_time(action_time).isNull()
    has_click = col("click_category_id") != NULL_ID_SENTINEL
    has_order = is_present(col("order_category_ids"))
    has_payment = is_present(col("pay_category_ids"))
    return {
        "missing_session": ~is_present(col("session_id")),
        "bad_time": is_invalid_time,
        "date_mismatch": ~col("action_date").eqNullSafe(action_time.substr(1, 10))
        & ~is_invalid_time,
        "mixed_kinds": (has_click & (has_order | has_payment))
        | (has_order & has_payment),
        "bad_id_list": greatest(
            *(is_malformed_id_list(col(name)) for name in ID_LIST_COLUMNS)
        ),
    }


def _number_duplicates(raw: DataFrame) -> DataFrame:
    """Add a 1-based `copy` number within each group of exact duplicate rows.

    Duplicates share a session and hour, so a single shuffle on that key co-locates them. It also keeps similar
    rows adjacent, which improves compression. Skewed keys are aggregated first and distributed across tasks.
    """
    session_hour = xxhash64(
        "session_id", substring("action_time", 1, len("yyyy-MM-dd HH"))
    )
    regular, skewed = split_by_key_size(
        raw.withColumn("session_hour", session_hour), "session_hour"
    )
    duplicate_window = Window.partitionBy("session_hour", *raw.columns).orderBy(
        "session_hour"
    )
    numbered = regular.select(
        *raw.columns, row_number().over(duplicate_window).alias("copy")
    )
    skewed_counts = skewed.groupBy(*raw.columns).agg(count("*").alias("copies"))
    return numbered.unionByName(
        repeat_rows(skewed_counts, col("copies"), "copy").drop("copies")
    )


def check_actions(
    raw: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Validate the raw log, returning every row unchanged with an added `failed_rules` array.

    Only distinct ids are checked against the lookup tables. The few unknown ids are joined back, so the wide
    rows are shuffled only once, for duplicate detection.
    """
    lookups = {
        "unknown_user": users.select("user_id"),
        "unknown_product": products.select("product_id"),
        "unknown_city": cities.select("city_id"),
    }
    known_ids = reduce(
        DataFrame.union, (ids.select(lit(rule), "*") for rule, ids in lookups.items())
    )
    unknown_ids = materialize(
        raw.select(*(col(column).alias(rule) for rule, column in _LOOKUP_RULES.items()))
        .unpivot([], list(_LOOKUP_RULES), "rule", "id")
        .filter(col("id") != NULL_ID_SENTINEL)
        .distinct()
        .join(known_ids.toDF("rule", "id"), ["rule", "id"], "left_anti")
    )

    df = _number_duplicates(raw)
    for rule, column in _LOOKUP_RULES.items():
        ids = unknown_ids.filter(col("rule") == rule).select(
            col("id").alias(column), lit(True).alias(rule)
        )
        df = join_lookup(df, ids, [column], "left")
    rules = {
        **_format_rules(),
        **{rule: col(rule) for rule in _LOOKUP_RULES},
        _DUPLICATE_RULE: col("copy") > 1,
    }
    failed_rules = array_compact(
        array(*(when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    return df.select(*raw.columns, failed_rules.alias("failed_rules"))


def count_rule_failures(checked_actions: DataFrame) -> DataFrame:
    """Count failing rows per rule in the output of `check_actions`, including rules with no failures."""
    rules = [*_format_rules(), *_LOOKUP_RULES, _DUPLICATE_RULE]
    failure_counts = [
        count_if(array_contains("failed_rules", rule)).alias(rule) for rule in rules
    ]
    return (
        checked_actions.agg(count("*").alias("total_rows"), *failure_counts)
        .unpivot("total_rows", rules, "rule_name", "failed_rows")
        .select("rule_name", "failed_rows", "total_rows")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count and exact distinct count for each column of the given tables."""

    def count_values(name: str, table: DataFrame) -> DataFrame:
        values = array(*(col(column).cast("string") for column in table.columns))
        counts = (
            table.select(posexplode(values).alias("position", "value"))
            .groupBy("position", "value")
            .count()
        )
        # Add zero counts so the columns of an empty table still appear in the report.
        zero_counts = table.sparkSession.range(0, len(table.columns), 1, 1).selectExpr(
            "int(id)", "string(null)", "0L"
        )
        column_name = get(lit(table.columns), "position").alias("column_name")
        return counts.union(zero_counts).select(
            lit(name).alias("table_name"), column_name, "value", "count"
        )

    return (
        reduce(
            DataFrame.union,
            (count_values(name, table) for name, table in tables.items()),
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            count("value").alias("distinct_count"),
        )
    )


def ad_feed_health(
    records: DataFrame, cities: DataFrame, late_after_ms: int = 60_000
) -> DataFrame:
    """Count ad messages that are malformed, late, early or from an unknown location, per arrival hour."""
    delay_ms = millis_between("clicked_at", "arrived_at")
    known_locations = cities.select(
        "area", col("city_name").alias("city"), lit(True).alias("listed")
    ).distinct()
    return (
        parse_ad_records(records)
        .groupBy(period_start("arrived_at", HOUR).alias("arrival_hour"), "area", "city")
        .agg(
            count("*").alias("records"),
            count("clicked_at").alias("clicks"),
            count_if(delay_ms > late_after_ms).alias("late"),
            count_if(delay_ms < 0).alias("early"),
            F.max(delay_ms).alias("delay"),
        )
        .join(known_locations, ["area", "city"], "left")
        .groupBy("arrival_hour")
        .agg(
            F.sum("records").alias("record_count"),
            expr("sum(records - clicks) AS reject_count"),
            F.sum("late").alias("late_count"),
            F.sum("early").alias("early_count"),
            expr("sum(IF(listed, 0, clicks)) AS unknown_place_count"),
            F.max("delay").alias("max_delay_ms"),
        )
    )
