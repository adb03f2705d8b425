"""Tests that models outperform simple baselines on held-out data and avoid data leakage."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, concat, crc32, lit

from shoptrail.models.automation import (
    automated_sessions,
    calibrate_threshold,
    drop_automated_sessions,
)
from shoptrail.models.churn import user_churn_scores
from shoptrail.models.forecast import area_click_forecast
from shoptrail.models.fraud_scores import click_fraud_scores
from shoptrail.models.multi_touch import ad_multi_touch_attribution
from shoptrail.models.next_page import next_page_prediction
from shoptrail.models.propensity import session_order_propensity
from shoptrail.models.recommendations import product_recommendations
from shoptrail.models.segments import shopper_segments
from shoptrail.plans.common import CUTOFF
from shoptrail.sources.actions import normalize_actions
from shoptrail.sources.tables import read_actions, read_clicks, read_input
from tests import quality
from tests.support import (
    make_action,
    parse_timestamp,
    bag,
    click,
    make_df,
    fetch_sql_rows,
    make_actions_df,
    make_clicks_df,
)

BEFORE = parse_timestamp("2025-03-05 10:00:00")
AFTER = parse_timestamp("2025-03-14 10:00:00")


EXPECTED_QUALITY = {
    quality.community_modularity: lambda modularity: modularity > 0.7,
    quality.propensity_area_and_bias: lambda metrics: metrics.area > 0.65
    and abs(metrics.bias) < 0.04,
    quality.churn_areas_and_bias: lambda metrics: metrics.of_score
    > max(0.7, metrics.of_absence)
    and abs(metrics.bias) < 0.08,
    quality.recommendation_lift: lambda lift: lift > 1.5,
    quality.similar_products_category_share: lambda share: share > 0.5,
    quality.segment_fit: lambda metrics: metrics.nearest_own > 0.98
    and metrics.variance_left < 0.25,
    quality.next_page_hit_rate: lambda rate: rate > 0.6,
    quality.fraud_areas: lambda metrics: metrics.of_score
    > max(0.8, metrics.of_click_count),
    quality.forecast_error_ratio: lambda ratio: ratio < 0.8,
    quality.flagged_session_share: lambda share: share < 0.005,
    quality.incremental_order_share: lambda share: 0 < share < 0.5,
}


@pytest.mark.parametrize("tables", ["shop_dir"])
@pytest.mark.parametrize("job", EXPECTED_QUALITY)
def test_model_meets_quality_thresholds_on_shop_logs(outcome, job):
    assert EXPECTED_QUALITY[job](outcome())


@pytest.mark.parametrize("tables", ["odd_dir"])
@pytest.mark.parametrize("job", EXPECTED_QUALITY)
def test_result_is_well_formed_on_edge_case_data(outcome):
    outcome()


def test_propensity_ignores_actions_after_observation_window(spark):
    def make_session(session_id, start, page, has_order):
        order = make_action(
            session_id,
            start + timedelta(seconds=61),
            9,
            user_id=5,
            order_category_ids="1",
        )
        return [
            make_action(session_id, start, page, user_id=5),
            *([order] if has_order else []),
        ]

    history = [
        row
        for n in range(40)
        for row in make_session(f"old{n}", BEFORE, n % 2, has_order=n % 2)
    ]

    def score_sessions(has_order):
        actions = make_actions_df(
            spark,
            history
            + make_session("a", AFTER, 0, has_order)
            + make_session("b", AFTER, 1, has_order),
        )
        rows = sorted(
            session_order_propensity(
                actions, make_df(spark, "user_info", []), CUTOFF
            ).collect()
        )
        assert [row[:2] for row in rows] == [("a", has_order), ("b", has_order)]
        return [row.score for row in rows]

    scores_with_orders = score_sessions(True)
    assert scores_with_orders[0] < scores_with_orders[1]
    assert score_sessions(False) == pytest.approx(scores_with_orders, abs=1e-9)


def test_fraud_score_is_independent_of_own_label_and_user_id(spark, odd_dir):
    def score_bot(prefix, banned_users):
        clicks = read_clicks(spark, odd_dir).withColumn(
            "user_id", concat(lit(prefix), "user_id")
        )
        labels = make_df(
            spark, "banned_users", [{"user_id": prefix + user} for user in banned_users]
        )
        return (
            click_fraud_scores(clicks, labels)
            .filter(col("user_id") == prefix + "bot_99")
            .first()
            .score
        )

    other_users = ["bot_100", "bot_flood", "bot_banned", "evader"]
    assert score_bot("", other_users) == pytest.approx(
        score_bot("renamed", [*other_users, "bot_99"]), abs=1e-9
    )


def test_recommendations_exclude_clicked_products_and_users_without_clicks(spark):
    def make_view(user, product, time=BEFORE):
        return make_action(
            "s",
            time,
            user_id=user,
            click_category_id=product // 10,
            click_product_id=product,
        )

    rows = [make_view(1, product) for product in (10, 11, 20, 21)] + [
        make_view(2, 10),
        make_view(3, 20),
        make_view(3, 99, AFTER),
    ]
    rows.append(
        make_action(
            "s", BEFORE, user_id=4, order_category_ids="1", order_product_ids="10"
        )
    )
    recommendations_df = product_recommendations(
        make_actions_df(spark, rows), CUTOFF, smoothing=1.0
    ).drop("score")
    assert bag(recommendations_df) == bag(
        [(2, 1, 11), (2, 2, 20), (2, 3, 21), (3, 1, 21), (3, 2, 10), (3, 3, 11)]
    )


def test_unseen_context_falls_back_to_pages_seen_in_training(spark):
    rows = [make_action("old", BEFORE, page) for page in (1, 2, 2)] + [
        make_action("new", AFTER, 8)
    ] * 3
    assert bag(next_page_prediction(make_actions_df(spark, rows), CUTOFF)) == bag(
        [(8, 8, 1, [2, 1], 0)]
    )


def test_identical_users_form_one_segment(spark):
    rows = [
        make_action("s", BEFORE, user_id=user, click_category_id=1) for user in range(7)
    ] * 3
    assert bag(shopper_segments(make_actions_df(spark, rows))) == bag(
        (user, 0, 3, 0, 0, 0) for user in range(7)
    )


def test_forecast_does_not_leak_future_data(spark, shop_dir):
    clicks = read_clicks(spark, shop_dir)
    cities = read_input(spark, shop_dir, "city_info")
    train_only_forecast = area_click_forecast(
        clicks.filter(col("day") < CUTOFF), cities, CUTOFF
    )
    assert bag(train_only_forecast.drop("actual_clicks")) == bag(
        area_click_forecast(clicks, cities, CUTOFF).drop("actual_clicks")
    )


def test_crawler_and_scripted_sessions_are_flagged_and_dropped(spark, shop_dir):
    scripted_actions = [
        make_action("script", BEFORE + timedelta(seconds=step), 1 + step % 3)
        for step in range(40)
    ]
    actions = read_actions(spark, shop_dir).unionByName(
        make_actions_df(spark, scripted_actions)
    )
    session_flags = automated_sessions(actions)
    [(crawler_id,)] = fetch_sql_rows(
        shop_dir, "SELECT mode(session_id) FROM session_actions"
    )
    flagged_ids = {
        row.session_id for row in session_flags.filter("automated").collect()
    }
    assert {crawler_id, "script"} <= flagged_ids and len(
        flagged_ids
    ) < 0.005 * session_flags.count()
    flagged_action_count = actions.filter(col("session_id").isin(flagged_ids)).count()
    assert (
        drop_automated_sessions(actions, session_flags).count()
        == actions.count() - flagged_action_count
    )


def test_session_flags_agree_with_held_out_reviews(spark, shop_dir):
    mobile_actions = normalize_actions(
        read_input(spark, shop_dir, "mobile_visit_action")
    )
    reviews = read_input(spark, shop_dir, "session_reviews")
    is_held_out = crc32("session_id") % 2 == 0
    session_flags = automated_sessions(
        read_actions(spark, shop_dir).union(mobile_actions),
        reviews.filter(~is_held_out),
    )
    confusion_matrix = bag(
        session_flags.join(reviews.filter(is_held_out), "session_id").select(
            "automated", "looks_automated"
        )
    )
    assert confusion_matrix[True, True] > 5 * (
        confusion_matrix[True, False] + confusion_matrix[False, True]
    )


def test_threshold_calibration_uses_majority_vote_of_reviews(spark):
    scores = spark.createDataFrame(
        [("a", 4.3), ("b", 4.6), ("c", 4.1)], "session_id string, score double"
    )

    def calibrate(**session_votes):
        rows = [
            {"session_id": session_id, "looks_automated": vote}
            for session_id, votes in session_votes.items()
            for vote in votes
        ]
        return calibrate_threshold(scores, make_df(spark, "session_reviews", rows))

    assert calibrate() == calibrate(a=[True, False], b=[None], unknown=[True]) == 5.0
    assert calibrate(a=[True, True, False], b=[True], c=[False]) == 4.25


def test_churn_label_marks_users_inactive_for_four_days_from_cutoff(spark):
    return_times = {
        1: "12 23:59:59",
        2: "13 00:00:00",
        3: "16 23:59:59",
        4: "17 00:00:00",
        5: "14 25:00:00",
    }
    rows = [
        make_action("s", f"2025-03-{time}", user_id=user)
        for user, time in return_times.items()
    ]
    rows += [
        make_action(None, BEFORE, user_id=user) for user in (-1, *return_times)
    ] + [make_action("s", AFTER, user_id=6)]
    labels = user_churn_scores(
        make_actions_df(spark, rows), make_df(spark, "user_info", []), CUTOFF
    ).drop("score")
    other_expected_rows = [
        (2, BEFORE, False),
        (3, BEFORE, False),
        (4, BEFORE, True),
        (5, BEFORE, True),
    ]
    assert bag(labels) == bag(
        [(1, parse_timestamp("2025-03-12 23:59:59"), True), *other_expected_rows]
    )


def test_churn_scores_do_not_leak_future_data(spark, shop_dir):
    def score_users(actions):
        scores = user_churn_scores(
            actions, read_input(spark, shop_dir, "user_info"), CUTOFF
        )
        return dict(scores.select("user_id", "score").collect())

    raw_df = read_input(spark, shop_dir, "user_visit_action")
    train_only_scores = score_users(
        normalize_actions(raw_df.filter(col("action_time") < str(CUTOFF)))
    )
    assert train_only_scores == pytest.approx(
        score_users(normalize_actions(raw_df)), abs=1e-9
    )


def test_attribution_credits_causal_ad_over_last_touch(spark):
    rng = random.Random(8)
    clicks = []
    orders = [make_action("s", AFTER, user_id=9999, order_category_ids="1")]
    for user in range(600):
        clicks.append(click(BEFORE + timedelta(minutes=10), str(user), "bystander"))
        if user % 2:
            clicks.append(click(BEFORE, str(user), "persuasive"))
            if rng.random() < 0.8:
                orders.append(
                    make_action(
                        "s",
                        BEFORE + timedelta(minutes=20),
                        user_id=user,
                        order_category_ids="1",
                    )
                )
    attribution = ad_multi_touch_attribution(
        make_clicks_df(spark, clicks), make_actions_df(spark, orders)
    )
    last_touch_ad, causal_ad = sorted(attribution.collect())
    assisted_count = len(orders) - 1
    assert last_touch_ad.assisted_orders == causal_ad.assisted_orders == assisted_count
    assert last_touch_ad.credited_orders + causal_ad.credited_orders == pytest.approx(
        assisted_count
    )
    assert causal_ad.credited_orders > 4 * last_touch_ad.credited_orders
    assert 0 < causal_ad.incremental_orders < causal_ad.credited_orders


def run_ad_attribution(spark, clicks, order_times):
    """Return attribution rows by ad ID for one user's (time, ad) clicks and orders. Times are in March 2025."""
    clicks_df = make_clicks_df(
        spark,
        [click(parse_timestamp(f"2025-03-{time}"), "7", ad) for time, ad in clicks],
    )
    orders = [
        make_action("s", f"2025-03-{time}", user_id=7, order_category_ids="1")
        for time in order_times
    ]
    return {
        row.ad_id: row
        for row in ad_multi_touch_attribution(
            clicks_df, make_actions_df(spark, orders)
        ).collect()
    }


def test_click_between_two_close_orders_is_credited_for_second_order(spark):
    ad = run_ad_attribution(
        spark, [("04 10:02:00", "A")] * 2, ["04 10:00:00", "04 10:05:00"]
    )["A"]
    assert (ad.touch_count, ad.assisted_orders, ad.credited_orders) == (1, 1, 1.0)
    # With a single touch, the effect equals the incremental orders, which solves to 1 - base rate / exposure.
    decay_rate = math.log(2) / 7200
    exposure = decay_rate * math.exp(-180 * decay_rate) / (1 - 2**-12)
    assert ad.incremental_orders == pytest.approx(1 - 2 / 86_400 / exposure, abs=1e-4)


def test_lookback_window_and_time_decay_apply_per_click(spark):
    clicks = [
        ("04 10:00:00", "A"),
        ("04 10:50:00", "A"),
        ("04 10:49:59.999", "old"),
        ("05 10:50:00.001", "late"),
    ]
    ads = run_ad_attribution(
        spark,
        [*clicks, ("05 10:50:00", "now"), ("05 08:50:00", "now")],
        ["05 10:50:00"],
    )
    assert {ad_id: ad.assisted_orders for ad_id, ad in ads.items()} == {
        "A": 1,
        "old": 0,
        "late": 0,
        "now": 1,
    }
    rates = {"A": ads["A"].effect * 2**-12, "now": ads["now"].effect * (1 + 0.5)}
    assert ads["A"].credited_orders == pytest.approx(rates["A"] / sum(rates.values()))
