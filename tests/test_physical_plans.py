"""Test that physical plans prune scans, avoid recomputation and spread hot keys across tasks."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from shoptrail.analytics import (
    attribution,
    fraud,
    pages,
    products,
    search,
    sessions,
    steps,
)
from shoptrail.models import multi_touch, propensity
from shoptrail.operators import joins
from shoptrail.operators.pairs import linked_components, find_minhash_candidates
from shoptrail.plans.catalog import all_plans
from shoptrail.sources.actions import normalize_actions
from shoptrail.sources.messages import parse_ad_clicks
from tests.support import make_action, bag, make_df, measured, settings, make_actions_df

N_ROWS = 120_000


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_scan_uses_date_filter_pushdown_and_column_pruning(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(all_plans()["hop_counts"](spark, odd_dir))
    assert (
        "GreaterThanOrEqual(action_date,2025-03-04), LessThanOrEqual(action_date,2025-03-15)"
        in plan
    )
    assert (
        "ReadSchema: struct<action_date:string,session_id:string,page_id:bigint,action_time:string>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "category_metrics",
        "page_dwells",
        "page_transition_matrix",
        "page_flow_funnel",
        "top_page_paths",
        "session_steps",
        "order_payment_matching",
        "top_ads_json",
        "ad_click_rollup",
        "ad_area_hopping",
    ],
)
def test_log_is_scanned_once_without_python_udfs_or_cross_joins(spark, odd_dir, name):
    plan = get_final_plan(all_plans()[name](spark, odd_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*(?:action_|message)", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_top_n_applies_partial_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .* 3, Partial",
        get_final_plan(all_plans()["rank_ads"](spark, odd_dir)),
    )


def get_shuffle_partition_sizes(node):
    """Return the partition sizes in bytes for each shuffle in an executed plan."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return get_shuffle_partition_sizes(node.executedPlan())
    if name.endswith("QueryStage"):
        has_stats = name == "ShuffleQueryStage" and node.mapStats().isDefined()
        return (
            [list(node.mapStats().get().bytesByPartitionId())] if has_stats else []
        ) + get_shuffle_partition_sizes(node.plan())
    return [
        sizes
        for n in range(node.children().size())
        for sizes in get_shuffle_partition_sizes(node.children().apply(n))
    ]


@pytest.fixture(params=["one busy key", "one row repeated"])
def skewed_logs(request, spark):
    """Return parsed actions and clicks where half the rows belong to a single session and user."""
    value_expr = "id" if request.param == "one busy key" else "id % 2 * id"
    base_df = spark.range(N_ROWS).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id div 16) AS owner",
        f"{value_expr} AS n",
        f"1741000000 + 5 * ({value_expr}) AS second",
    )
    raw_actions_df = base_df.selectExpr(
        "'2025-03-04' AS action_date",
        "owner AS user_id",
        "md5(string(owner)) AS session_id",
        "pmod(xxhash64(n), 300) AS page_id",
        "from_unixtime(second) AS action_time",
        "string(n % 997) AS search_keyword",
        "IF(n % 3 = 1, n % 50, -1) AS click_category_id",
        *(f"n % 7 AS {name}" for name in ("click_product_id", "city_id")),
        *(
            f"'1' AS {kind}_{item}_ids"
            for kind in ("order", "pay")
            for item in ("category", "product")
        ),
    )
    messages_df = base_df.selectExpr(
        "id AS record_id",
        "timestamp_seconds(second) AS arrived_at",
        "concat_ws(' ', second * 1000, n % 5, 'a', owner, n % 99) AS message",
    )
    return normalize_actions(raw_actions_df), parse_ad_clicks(messages_df)


def test_hot_key_does_not_skew_shuffle_partitions(spark, monkeypatch, skewed_logs):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    actions_df, clicks_df = skewed_logs
    results = {
        "dwell": pages.page_avg_dwell(actions_df),
        "steps": steps.session_steps(actions_df),
        "summary": sessions.session_summary(actions_df),
        "search": search.search_keyword_clickthrough(actions_df),
        "payments": products.order_payment_matching(actions_df),
        "hopping": fraud.ad_area_hopping(clicks_df, make_df(spark, "banned_users", [])),
        "attribution": attribution.ad_order_attribution(clicks_df, actions_df),
        "lookup": joins.join_lookup(
            clicks_df,
            spark.range(9).selectExpr("string(id) AS user_id"),
            ["user_id"],
            "left",
        ),
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for name, result_df in results.items():
            checksum_df = result_df.agg(F.sum(F.hash(*result_df.columns)))
            checksum_df.collect()
            shuffles = get_shuffle_partition_sizes(
                checksum_df._jdf.queryExecution().executedPlan()
            )
            # With no skew, each partition would hold 1/8 of the largest shuffle.
            assert max(map(max, shuffles)) < 0.22 * max(map(sum, shuffles)), name


def score_from_all_columns(train, rows, label, penalty, standardize):
    return rows.withColumn("score", F.hash("*"))


def test_guest_sessions_do_not_skew_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    monkeypatch.setattr(propensity, "predict_probability", score_from_all_columns)
    guest_df = make_df(
        spark, "user_visit_action", [make_action("s", "2025-03-14 10:00:00")]
    )
    guests_df = guest_df.withColumn(
        "session_id",
        expr("explode(transform(sequence(1, 20000), n -> md5(string(n))))"),
    )
    users_df = make_df(spark, "user_info", [{"user_id": 1, "age": 30}])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores_df = propensity.session_order_propensity(
            normalize_actions(guests_df), users_df, date(2025, 3, 13)
        )
        assert len(scores_df.collect()) == 20_000
    shuffles = get_shuffle_partition_sizes(
        scores_df._jdf.queryExecution().executedPlan()
    )
    assert max(map(max, shuffles)) < 0.22 * max(map(sum, shuffles))


def test_linked_components_shuffle_scales_linearly_with_high_degree_members(spark):
    def count_shuffled_rows(n_groups):
        # Five bots share every group. Each group also has a regular user, who belongs to four large groups too.
        bots_df = spark.range(n_groups).selectExpr(
            "id AS group", "explode(sequence(-5L, -1L)) AS member"
        )
        users_df = spark.range(n_groups).selectExpr(
            "explode(array(id, -1, -2, -3, -4)) AS group", "id AS member"
        )
        with measured(spark) as metrics:
            assert bag(linked_components(bots_df.union(users_df), 5)) == bag(
                (bot, -5) for bot in range(-5, 0)
            )
        return metrics["rows_shuffled"]

    assert count_shuffled_rows(1_600) < 5 * count_shuffled_rows(400)


def test_minhash_yields_few_candidates_for_low_similarity_sets(spark):
    # Each of the 600 sets has 200 unique values and two common to all, except that sets 0 and 1 are identical.
    hashes_expr = "transform(sequence(1, 200), n -> xxhash64(n, greatest(id, 1)))"
    sets_df = spark.range(600).selectExpr(
        "id AS member", f"concat({hashes_expr}, array(1L, 2L)) AS hashes"
    )
    candidates = find_minhash_candidates(sets_df, bands=64).collect()
    assert (0, 1) in candidates and len(candidates) < 0.02 * 600**2 / 2


def test_attribution_avoids_join_explosion_for_hot_user(spark):
    # Joining this user's orders to their clicks, all within one day, would produce 5 billion pairs.
    clicks_df = spark.sql(
        "SELECT '7' user_id, 'a' ad_id, timestamp_millis(id * 320) clicked_at FROM range(250000)"
    )
    order_df = make_actions_df(
        spark,
        [make_action("s", "2025-03-14 10:00:00", user_id=7, order_category_ids="1")],
    )
    times = expr(
        "sequence(timestamp_seconds(0), timestamp_seconds(79998), interval 2 second)"
    )
    orders_df = order_df.withColumn("action_time", explode(times))
    (ad,) = multi_touch.ad_multi_touch_attribution(
        clicks_df, orders_df, tolerance=0.05
    ).collect()
    assert ad[:3] == ("a", 250_000, 40_000)
