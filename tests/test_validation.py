"""Tests that validation detects duplicates in one shuffle, including for malformed rows and skewed data."""

import pytest
from pyspark.sql.functions import broadcast, spark_partition_id

from shoptrail.analytics.quality import check_actions
from shoptrail.operators import joins
from shoptrail.plans.warehouse import validate_actions
from tests.support import make_action, bag, make_df, measured, write_tables

TIME = "2025-03-04 10:00:00"


def make_lookup_dfs(spark):
    users_df = make_df(spark, "user_info", [{"user_id": 1}])
    return users_df, make_df(spark, "product_info", []), make_df(spark, "city_info", [])


def test_validation_shuffles_each_action_once(spark, tmp_path):
    rows = [make_action(f"s{i // 12}", TIME, i) for i in range(6_000)]
    data_dir = write_tables(tmp_path / "in", user_visit_action=rows + rows[:60])
    with measured(spark) as metrics:
        failures = bag(
            validate_actions(spark, data_dir, tmp_path / "out").filter(
                "failed_rows > 0"
            )
        )
    assert failures == bag([("repeated_row", 60, 6_060)])
    assert metrics["rows_shuffled"] < 1.2 * len(rows)


@pytest.mark.parametrize(
    ("rows_per_salt", "broadcast_bytes"), [(100, 2**20), (2, 2**20), (2, 0)]
)
def test_malformed_rows_fail_same_rules_in_normal_and_skewed_hours(
    spark, monkeypatch, rows_per_salt, broadcast_bytes
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    # Synthetic dirty data as (row, number of copies, rules that every copy fails).
    cases = [
        (make_action("s", TIME, 1, user_id=1), 3, ()),
        (make_action("s", TIME, 1, user_id=1, search_keyword=""), 1, ()),
        (make_action("t", TIME, 2, user_id=None), 2, ()),
        (make_action("u", TIME, 3, user_id=2), 3, ("unknown_user",)),
        (make_action(None, TIME, 4), 2, ("missing_session",)),
        (make_action(TIME, None, 4), 1, ("bad_time",)),
        (make_action(" ", "noon", 5), 2, ("missing_session", "bad_time")),
        ({}, 3, ("missing_session", "bad_time")),
    ]
    raw_df = make_df(
        spark,
        "user_visit_action",
        [row for row, n_copies, _ in cases for _ in range(n_copies)],
    )
    assert bag(check_actions(raw_df, *make_lookup_dfs(spark))) == bag(
        (
            *map(row.get, raw_df.columns),
            (*rules, "repeated_row") if copy_index else rules,
        )
        for row, n_copies, rules in cases
        for copy_index in range(n_copies)
    )


def test_skewed_duplicates_are_distributed_across_partitions(spark):
    raw_df = (
        spark.range(300_000)
        .crossJoin(
            broadcast(make_df(spark, "user_visit_action", [make_action("s", TIME)]))
        )
        .drop("id")
    )
    with measured(spark) as metrics:
        checked_df = check_actions(raw_df, *make_lookup_dfs(spark)).select(
            spark_partition_id().alias("task"), "failed_rules"
        )
        counts = checked_df.groupBy("task", "failed_rules").count().collect()
    assert [count for _, rules, count in counts if not rules] == [1]
    assert (
        sum(count for *_, count in counts) == 300_000
        and max(count for *_, count in counts) < 100_000
    )
    assert metrics["rows_shuffled"] < 1_000
