"""Tests that shuffle volume, per-task data and broadcast size stay small relative to the job's input."""

from collections import Counter
from itertools import combinations, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, nullif

from shoptrail.analytics import ads, browsing, categories, pages, patterns, steps
from shoptrail.jobs import warehouse
from shoptrail.models import automation, multi_touch, recommendations
from shoptrail.operators import graphs, joins
from shoptrail.plans import predictions
from shoptrail.sources.actions import normalize_actions
from shoptrail.sources.tables import read_actions
from shoptrail.streaming.bans import BlacklistCounters
from shoptrail.streaming.page_hops import PageTransitionStats
from shoptrail.streaming.replay import replay
from shoptrail.streaming.serving import LiveServing
from shoptrail.workspace import materialize, choose_aggregation_partitions
from tests.support import (
    make_action,
    parse_timestamp,
    bag,
    click,
    make_df,
    measured,
    write_tables,
)

N_ROWS = 12_000


def make_product_clicks_df(spark, session="id div 12", n_pages=10):
    """Build a normalized actions DataFrame of synthetic product clicks, five seconds apart."""
    raw_df = spark.range(N_ROWS).selectExpr(
        "'2025-03-04' AS action_date",
        f"{session} AS user_id",
        f"string({session}) AS session_id",
        f"pmod(xxhash64(id), {n_pages}) AS page_id",
        "from_unixtime(1741046400 + 5 * id) AS action_time",
        "pmod(xxhash64(id, 1), 50) AS click_category_id",
        "pmod(xxhash64(id, 1), 500) AS click_product_id",
        "1L AS city_id",
        "string(NULL) AS search_keyword",
        *(
            f"string(NULL) AS {kind}_{entity}_ids"
            for kind in ("order", "pay")
            for entity in ("category", "product")
        ),
    )
    return normalize_actions(raw_df)


def test_unskewed_sessions_are_sorted_with_one_shuffle(spark):
    with measured(spark) as metrics:
        assert (
            sum(
                row.hop_count
                for row in pages.aggregate_transitions(
                    make_product_clicks_df(spark)
                ).collect()
            )
            == N_ROWS - N_ROWS // 12
        )
    assert metrics["rows_shuffled"] < 1.3 * N_ROWS


def test_skew_handling_does_not_change_next_visit(spark, monkeypatch, odd_dir):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 8)
    actions = read_actions(spark, odd_dir)
    unskewed, skewed = map(
        bag, steps.with_next_visit_split(steps.split_skewed_visits(actions))
    )
    assert (
        unskewed
        and skewed
        and unskewed + skewed
        == bag(steps.with_next_visit(steps.session_visits(actions)))
    )


def run_ad_attribution(spark):
    """Run multi-touch attribution for 1,000 synthetic users and return the sorted rows.

    Each user has one order and twelve clicks across five ads, from 30 hours before the order to 3 hours after it.
    """
    orders = (
        make_product_clicks_df(spark)
        .filter("second(action_time) = 0")
        .withColumn("action_kind", lit("order"))
    )
    clicks = orders.selectExpr("*", "explode(sequence(-1, 10)) AS n").selectExpr(
        "string(user_id)",
        "string(pmod(n, 5)) AS ad_id",
        "action_time - n * INTERVAL 3 HOURS AS clicked_at",
    )
    return sorted(
        multi_touch.ad_multi_touch_attribution(clicks, orders, tolerance=9).collect()
    )


def test_low_touch_counts_skip_running_totals_without_changing_attribution(
    spark, monkeypatch
):
    with measured(spark) as metrics:
        pairwise_rows = run_ad_attribution(spark)
    assert metrics["rows_shuffled"] < 4 * N_ROWS
    assert sum(row.credited_orders for row in pairwise_rows) == pytest.approx(
        N_ROWS // 12
    )
    monkeypatch.setattr(multi_touch, "_FEW_TOUCHES", 4)
    for actual, expected in zip(run_ad_attribution(spark), pairwise_rows, strict=True):
        assert actual[1:] == pytest.approx(expected[1:], rel=1e-9)


def test_page_sequences_are_counted_without_shuffling_each_match(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    actions = make_product_clicks_df(
        spark, session="greatest(id, 200) div 3", n_pages=3
    )
    with measured(spark) as metrics:
        actual = dict(
            patterns.frequent_page_sequences(actions)
            .select("page_sequence", "session_count")
            .collect()
        )
    rows = sorted(actions.select("session_id", "action_time", "page_id").collect())
    sessions = groupby(rows, lambda row: row.session_id)
    page_paths = [
        [str(page) for page, _ in groupby(row.page_id for row in session)]
        for _, session in sessions
    ]
    counts = Counter(
        "-".join(subseq)
        for path in page_paths
        for n in (2, 3)
        for subseq in set(combinations(path, n))
    )
    assert actual == {
        sequence: count
        for sequence, count in counts.items()
        if 20 * count >= len(page_paths)
    }
    assert actual and metrics["rows_shuffled"] < 2 * N_ROWS


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommendations_avoid_full_candidate_table(spark, monkeypatch):
    cutoff = parse_timestamp("2025-03-13").date()
    recommendations_df = recommendations.product_recommendations(
        make_product_clicks_df(spark), cutoff
    )
    assert "Aggregate" not in get_executed_plan(recommendations_df)
    assert (
        len({(row.user_id, row.product_id) for row in recommendations_df.collect()})
        == 10 * N_ROWS // 12
    )
    monkeypatch.setattr(recommendations, "_LIST_HEAD", 2)
    assert bag(
        recommendations.product_recommendations(make_product_clicks_df(spark), cutoff)
    ) == bag(recommendations_df)


def run_three_click_batches(job):
    """Replay three single-click batches for the same user and ad, and return the job's result rows."""
    records = [
        click(parse_timestamp(f"2025-03-04 10:0{minute}:00")) for minute in range(3)
    ]
    return replay(job, make_df(job.spark, "ads_log", records), batches=3).collect()


def test_serving_bans_users_from_persisted_counters_without_state_store(
    spark, tmp_path
):
    records = run_three_click_batches(LiveServing(spark, tmp_path, threshold=2))
    assert {
        ("blacklist", "u", None),
        ("date:ads:user:click", "2025-03-04_1_u", "2"),
    } <= set(records)
    assert (tmp_path / "checkpoints/clicks").exists() and not (
        tmp_path / "checkpoints/clicks/state"
    ).exists()


def test_large_file_is_sorted_in_bounded_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "ROWS_PER_SORT", 100, raising=False)
    rows = [make_action("s", "2025-03-04 10:00:00", page) for page in range(2_000)]
    warehouse.create_database(spark, "bounded_runs", str(tmp_path / "database"))
    warehouse.load_warehouse(
        spark, write_tables(tmp_path / "in", user_visit_action=rows), "bounded_runs"
    )
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("database/user_visit_action/*.parquet")
    ]
    assert sum(row_counts) == 2_000 and max(row_counts) < 200


def test_community_detection_sweep_does_not_broadcast(spark):
    edges = materialize(
        graphs.symmetrize_edges(
            spark.range(50).selectExpr("id AS src", "(id + 1) % 50 AS dst", "1L weight")
        )
    )
    labels = materialize(
        spark.range(50).selectExpr("id AS node", "2L AS strength", "id AS label")
    )
    assert "Broadcast" not in get_executed_plan(
        graphs._move_nodes(edges, labels, total_weight=100, sweep=0)
    )


def test_bot_detection_shuffles_at_most_once_each_for_path_and_interest_features(spark):
    with measured(spark) as metrics:
        assert bag(
            automation.automated_sessions(make_product_clicks_df(spark)).select(
                "action_count"
            )
        ) == {(12,): N_ROWS // 12}
    assert metrics["rows_shuffled"] < 3 * N_ROWS


def test_path_and_interest_features_share_one_shuffle(spark):
    with measured(spark) as metrics:
        assert bag(
            automation.automated_sessions(make_product_clicks_df(spark)).select(
                "action_count"
            )
        ) == {(12,): N_ROWS // 12}
    assert metrics["rows_shuffled"] < 1.5 * N_ROWS


def test_skew_handling_does_not_change_session_metrics(spark, monkeypatch, odd_dir):
    actions = read_actions(spark, odd_dir).withColumn(
        "page_id", nullif("page_id", lit(3))
    )
    unsalted_rows = sorted(automation._compute_session_metrics(actions).collect())
    assert any(row.surprisal for row in unsalted_rows)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    for actual, expected in zip(
        sorted(automation._compute_session_metrics(actions).collect()),
        unsalted_rows,
        strict=True,
    ):
        assert actual.asDict() == pytest.approx(expected.asDict())


def test_unflagged_sessions_skip_shuffle_when_flagged_set_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    actions = make_product_clicks_df(spark, session="nullif(id div 12, 500)")
    session_flags = spark.range(100).selectExpr(
        "string(id) AS session_id", "id < 20 AS automated"
    )
    human_actions = actions.filter("user_id IS NULL OR user_id >= 20")
    with measured(spark) as metrics:
        top_sessions = bag(
            categories.top_category_sessions(
                automation.drop_automated_sessions(actions, session_flags)
            )
        )
    assert (
        top_sessions == bag(categories.top_category_sessions(human_actions))
        and metrics["rows_shuffled"] < 0.7 * N_ROWS
    )
    # With so few hash buckets, most sessions collide with a flagged session.
    monkeypatch.setattr(joins, "HASH_MARKS", 16)
    assert bag(automation.drop_automated_sessions(actions, session_flags)) == bag(
        human_actions
    )


def test_human_session_ranking_prunes_keyword_and_product_columns(
    spark, monkeypatch, odd_dir
):
    session_flags = read_actions(spark, odd_dir).selectExpr(
        "session_id", "crc32(session_id) % 3 = 0 AS automated"
    )
    monkeypatch.setattr(
        predictions, "automated_session_detection", lambda *_: session_flags.distinct()
    )
    expected = bag(predictions.top_human_category_sessions(spark, odd_dir))
    materialized_cols = set()
    monkeypatch.setattr(
        joins,
        "materialize",
        lambda df: materialized_cols.update(df.columns) or materialize(df),
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HASH_MARKS", 16)
    assert (
        expected
        and bag(predictions.top_human_category_sessions(spark, odd_dir)) == expected
    )
    assert "click_category_id" in materialized_cols
    assert not materialized_cols & {
        "search_keyword",
        "click_product_id",
        "order_product_ids",
        "pay_product_ids",
    }


def test_product_click_sequences_use_one_shuffle(spark):
    with measured(spark) as metrics:
        assert (
            browsing.build_product_click_sequences(make_product_clicks_df(spark))
            .filter("next_1 IS NULL")
            .count()
            == N_ROWS // 12
        )
    assert metrics["rows_shuffled"] < 1.3 * N_ROWS


def test_aggregation_partitions_default_to_core_count_and_scale_for_large_inputs(spark):
    cores = max(spark.sparkContext.defaultParallelism, 2)
    assert choose_aggregation_partitions(spark.range(400_000 * cores)) == cores
    assert choose_aggregation_partitions(spark.range(10_000_000 * cores)) > 2 * cores


def test_rollup_does_not_expand_clicks_per_grouping_level(spark):
    dim_exprs = ["date'2025-03-04' AS day", "'N' AS area", "'a' AS city"]
    clicks = spark.range(N_ROWS).selectExpr(
        "string(id div 12) AS user_id", "string(id % 12) AS ad_id", *dim_exprs
    )
    with measured(spark) as metrics:
        totals = bag(ads.ad_click_rollup(clicks).select("click_count", "user_count"))
    assert totals == {(N_ROWS // 12, N_ROWS // 12): 4 * 12, (N_ROWS, N_ROWS // 12): 1}
    assert metrics["rows_shuffled"] < 3.5 * N_ROWS


def test_counters_are_not_duplicated_in_state_store(spark, tmp_path):
    assert run_three_click_batches(BlacklistCounters(spark, tmp_path, 2)) == [
        (parse_timestamp("2025-03-04").date(), "1", "u", 2, True)
    ]
    assert not (tmp_path / "checkpoints/clicks/state").exists()


def test_page_transitions_shuffle_each_action_twice(spark, tmp_path):
    job = PageTransitionStats(spark, tmp_path, [0, 0])
    with measured(spark) as metrics:
        job.update(make_product_clicks_df(spark, n_pages=1), 0)
    assert sum(row.hop_count for row in job.result().collect()) == N_ROWS - N_ROWS // 12
    assert metrics["rows_shuffled"] < 3 * N_ROWS
