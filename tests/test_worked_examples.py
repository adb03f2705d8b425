"""Small edge cases with hand-computed results, to catch bugs shared by a plan and its reference SQL."""

import json
from datetime import date, timedelta

import pytest

from shoptrail.plans.catalog import all_plans
from tests.support import make_action, parse_timestamp, bag, click, write_tables

TODAY = date(2025, 3, 14)
TOMORROW = date(2025, 3, 15)
HOUR, DAY = 3600, 86_400
EXAMPLES = {}


def register_example(plan_name, expected, **tables):
    EXAMPLES[plan_name] = expected, tables


def at_second(offset):
    return parse_timestamp("2025-03-14 00:00:00") + timedelta(seconds=offset)


def make_action_at(session, offset, page=1, **columns):
    return make_action(session, at_second(offset), page, **columns)


def make_page_visits(session_prefix, n_sessions, *pages):
    return [
        make_action_at(f"{session_prefix}{n}", step, page)
        for n in range(n_sessions)
        for step, page in enumerate(pages)
    ]


def make_basket_actions(column, *baskets):
    return [
        make_action_at(f"s{n}", 0, **{"order_category_ids": "1", column: ids})
        for n, ids in enumerate(baskets)
    ]


def conditions(*param_sets):
    return [
        {"condition_id": condition_id, "params": json.dumps(params)}
        for condition_id, params in enumerate(param_sets)
    ]


# Session a clicks and pays in the same second, b orders before clicking, and c pays before ordering.
register_example(
    "category_funnel",
    [("7", 3, 2, 1, 2 / 3, 0.5), ("8", 1, 0, 0, 0.0, None)],
    user_visit_action=[
        *(make_action_at(session, 5, click_category_id=7) for session in "abc"),
        *(
            make_action_at(session, offset, order_category_ids="7, 8")
            for session, offset in [("a", 5), ("b", 4), ("c", 9)]
        ),
        *(
            make_action_at(session, offset, pay_category_ids="7")
            for session, offset in [("a", 5), ("b", 9), ("c", 8)]
        ),
        make_action_at("a", 0, click_category_id=8),
    ],
)
register_example(
    "segment_top_categories",
    [
        *(
            (*segment, "10", 1, 1, 0.5)
            for segment in [("gender", "f"), ("professional", "unknown")]
        ),
        *(
            (*segment, "9", 1, 2, 0.5)
            for segment in [("gender", "f"), ("professional", "unknown")]
        ),
        ("age", "110", "9", 1, 1, 1.0),
        ("age", "unknown", "10", 1, 1, 1.0),
    ],
    user_visit_action=[
        make_action_at("s", 0, user_id=1, click_category_id=9),
        make_action_at("s", 0, user_id=2, click_category_id=10),
    ],
    user_info=[
        {"user_id": 1, "age": 119, "gender": " F "},
        {"user_id": 2, "age": 120, "gender": "f", "professional": " "},
    ],
)
register_example(
    "frequent_category_sets",
    [("10,9", 2, 5, 5 / 6)],
    user_visit_action=make_basket_actions(
        "order_category_ids", *["9,10,3"] * 4, "10,9,9, 3", "3", ","
    )
    * 2,
)
register_example(
    "frequent_page_sequences",
    [
        ("1-2", 2, 6, 1.0),
        ("1-1", 2, 5, 5 / 6),
        ("2-1", 2, 5, 5 / 6),
        ("1-2-1", 3, 5, 5 / 6),
    ],
    user_visit_action=make_page_visits("a", 4, 1, 2, 2, 3, 1)
    + make_page_visits("b", 1, 1, 2, 2, 1)
    + make_page_visits("c", 1, 1, 1, 2),
)
# A duplicate row counts as a second action, so only session c is a bounce.
register_example(
    "page_entry_exit",
    [(1, 4, 3, 2, 1, 0.5, 1 / 3), (2, 1, 0, 1, 0, 1.0, None)],
    user_visit_action=[
        make_action_at("a", 0, 2),
        make_action_at("a", 0, 1),
        make_action_at("b", 0),
        make_action_at("b", 0),
        make_action_at("c", 0),
        make_action_at(" ", 0),
    ],
)
register_example(
    "approx_dwell_quantiles",
    [(1, 200, 0, 7_000, 1_000 * DAY)],
    user_visit_action=[
        make_action_at(f"s{n}", offset, page)
        for n, dwell_seconds in enumerate([0] * 110 + [7] * 80 + [DAY] * 10)
        for offset, page in [(0, 1), (dwell_seconds, 2)]
    ],
)
# Page 3 gets exactly 1% of the transitions from page 1; page 4 gets just under 1% of those from page 2.
register_example(
    "page_click_depth",
    [(1, 0, None), (2, 1, 1), (3, 1, 1), (4, None, None), (5, 2, 2), (6, None, None)],
    user_visit_action=[
        *make_page_visits("a", 198, 1, 2, 5),
        *make_page_visits("b", 2, 1, 3, 5),
        *make_page_visits("c", 2, 2, 4),
        *make_page_visits("d", 1, 2, 6, 2, 6),
    ],
)
register_example(
    "page_flows_by_condition",
    [(0, 1, 2, 1, 3, 1 / 3), (0, 2, 1, 1, 1, 1.0), (1, 1, 2, 1, 2, 0.5)],
    user_visit_action=[
        make_action_at("s", 0, 1),
        make_action_at("s", 1, 2),
        make_action_at("s", DAY, 1),
        make_action_at(None, 0, 1),
    ],
    job_conditions=conditions(
        {"targetPageFlow": "1,2,1,2"},
        {"targetPageFlow": "1,2,1", "endDate": "2025-03-14"},
        {"targetPageFlow": "1, 2"},
        {},
    ),
)
register_example(
    "top_categories_by_condition",
    [
        (0, "9", 1, 2, 0, 1),
        (0, "10", 1, 0, 0, 2),
        (1, "10", 1, 0, 0, 1),
        (1, "9", 1, 0, 0, 2),
    ],
    user_visit_action=[
        *(make_action_at("s", 0, click_category_id=n) for n in (9, 10)),
        make_action_at("s", DAY, order_category_ids="9,9"),
    ],
    job_conditions=conditions(
        {"startDate": " "},
        {"endDate": "2025-03-14"},
        {"startDate": "2025-03-15", "endDate": "2025-03-14"},
        [],
    ),
)
register_example(
    "session_length_distribution",
    [
        ("actions", 2, 2, 2 / 3, 1),
        ("actions", 4, 1, 1 / 3, 0),
        *(("seconds", n, 1, 1 / 3, n // 8) for n in (0, 4, 8)),
    ],
    user_visit_action=[
        *[make_action_at("a", 0)] * 4,
        make_action_at("b", 0),
        make_action_at("b", 7),
        make_action_at("c", 0),
        make_action_at("c", 8, order_category_ids="1"),
    ],
)
register_example(
    "user_activity_profile",
    [
        (1, at_second(-1), at_second(0), 2, 1, 2, 0, 1, "10", True),
        (2, None, None, 0, 0, 0, 0, 0, None, False),
    ],
    user_visit_action=[
        make_action_at("s", -1, user_id=1, click_category_id=9, order_category_ids="9"),
        make_action_at("s", 0, user_id=1, click_category_id=10),
        make_action_at("", 0, user_id=1, pay_category_ids="9"),
        make_action("t", "2025-02-30 00:00:00", user_id=2),
    ],
    user_info=[{"user_id": 1, "age": 1}, {"user_id": 2, "age": 1}],
    banned_users=[{"user_id": "1"}, {"user_id": "02"}],
)
register_example(
    "user_retention",
    [
        (TODAY, 0, 2, 2, 1.0),
        (TODAY, 1, 1, 2, 0.5),
        (TODAY, 3, 1, 2, 0.5),
        (TOMORROW, 0, 1, 1, 1.0),
    ],
    user_visit_action=[
        make_action_at("s", offset, user_id=user)
        for user, offset in [
            (1, DAY - 1),
            (1, DAY),
            (2, 0),
            (2, 3 * DAY),
            (3, DAY),
            (-1, 0),
        ]
    ],
)
register_example(
    "area_top_products",
    [
        ("N", 11, "hat", 2, 1, "z", 0.5),
        ("N", 8, None, 1, 2, "a", 1.0),
        ("N", 9, None, 1, 3, "a", 1.0),
    ],
    user_visit_action=[
        make_action_at("s", 0, click_product_id=product, city_id=city)
        for product, city in [
            (11, 1),
            (11, 2),
            (10, 2),
            (9, 2),
            (8, 2),
            (10, 3),
            (10, 4),
        ]
    ],
    city_info=[
        {"city_id": n, "city_name": "-zab"[n], "area": "N" if n < 3 else None}
        for n in (1, 2, 3)
    ],
    product_info=[{"product_id": 11, "product_name": "hat"}],
)
register_example(
    "product_metrics",
    [
        (10, "house", 0, 2, 0, 1),
        (9, "house", 0, 0, 1, 2),
        (8, None, 1, 0, 0, 1),
        (7, None, 0, 0, 0, 2),
    ],
    user_visit_action=[
        make_action_at(
            "s",
            0,
            click_category_id=1,
            click_product_id=8,
            order_category_ids="1",
            order_product_ids="7",
        ),
        make_action_at(
            "s",
            0,
            click_product_id=7,
            order_category_ids="1",
            order_product_ids="10,10, 9,09",
        ),
        make_action_at("s", 0, pay_category_ids="1", pay_product_ids="9,99"),
    ],
    product_info=[
        {"product_id": n, "extend_info": "house" if n > 8 else None}
        for n in (7, 8, 9, 10)
    ],
)
register_example(
    "products_ordered_together",
    [("10", "9", 3, 3, 4, 3 * 5 / 12)],
    user_visit_action=make_basket_actions(
        "order_product_ids", "9,10,1", "9,10,1", "10,9,9, 1", "9", "2", " "
    )
    * 2,
)
register_example(
    "ad_feed_health",
    [(at_second(0), 3, 0, 1, 1, 1, 60_001), (at_second(HOUR), 1, 1, 0, 0, 0, None)],
    ads_log=[
        click(at_second(0), arrived=at_second(60.0009)),
        click(at_second(0), arrived=at_second(60.001)),
        click(at_second(HOUR), area="n", arrived=at_second(HOUR - 0.0001)),
        {"arrived_at": at_second(HOUR)},
    ],
    city_info=[{"city_id": n, "city_name": "a", "area": "N"} for n in (1, 2)],
)
# The 120 clicks in the first hour stay in the baseline window for exactly 24 hours.
register_example(
    "ad_click_spikes",
    [
        *((ad, at_second(0), 120, 0.0, 1.0) for ad in "abc"),
        ("a", at_second(DAY), 25, 5.0, 0.8),
        ("c", at_second(25 * HOUR), 20, 0.0, 1.0),
    ],
    ads_log=[
        *[click(at_second(0), ad=ad) for ad in "abc"] * 120,
        *[click(at_second(DAY), user, "a") for user in "uuuuv"] * 5,
        *[click(at_second(DAY), ad="b")] * 24,
        *[click(at_second(25 * HOUR), ad="c")] * 20,
        *[click(at_second(0), ad="d")] * 19,
    ],
)
register_example(
    "ban_threshold_sweep",
    [
        (10, 2, 60, 60 / 78),
        (25, 1, 26, 26 / 78),
        *((threshold, 0, 0, 0.0) for threshold in (50, 100, 200, 500)),
    ],
    ads_log=[
        click(at_second(offset), user)
        for user, offset, n_clicks in [
            ("a", 0, 25),
            ("a", -1, 1),
            ("b", 0, 24),
            ("b", -1, 10),
            ("c", 0, 9),
            ("c", -1, 9),
        ]
        for _ in range(n_clicks)
    ],
)
register_example(
    "billable_ad_clicks",
    [(TODAY, "1", 201, 101, 2, 98), (TOMORROW, "2", 1, 1, 0, 0)],
    ads_log=[
        *[click(at_second(0), "bot")] * 100,
        click(at_second(DAY), "bot", "2"),
        click(at_second(0), "old"),
        *[click(at_second(0), "fan")] * 99,
        click(at_second(0), "other"),
    ],
    banned_users=[{"user_id": "old"}],
)
register_example(
    "approx_blacklist_screen",
    [(TODAY, "1", "bot", 100)],
    ads_log=[click(at_second(0), "bot")] * 100
    + [click(at_second(offset), "fan") for offset in (-1, 0)] * 79,
)
register_example(
    "rolling_limit_evaders",
    [("inside", "1", 100, 99, at_second(DAY + 0.999))],
    ads_log=[
        *[click(at_second(1), user) for user in ("inside", "outside", "same_day")] * 99,
        click(at_second(DAY + 0.999), "inside"),
        click(at_second(DAY + 1), "outside"),
        click(at_second(2), "same_day"),
    ],
)
# Users 9 and 11 never co-occur but are connected through 10. User 12 co-occurs with the ring in only four time buckets.
register_example(
    "click_fraud_rings",
    [(user, "10", 3, 1) for user in ("9", "10", "11")],
    ads_log=[
        *(click(at_second(offset), "10") for offset in range(10)),
        *(click(at_second(offset + 0.999), "9") for offset in range(5)),
        *(click(at_second(offset), "11") for offset in range(5, 10)),
        *(click(at_second(offset), "12") for offset in (0, 1, 2, 3, 3.5)),
        click(at_second(4), "12", city="b"),
    ],
    banned_users=[{"user_id": "11"}, {"user_id": "12"}],
)
register_example(
    "stream_ad_audience",
    [("1", "m", "0", 2), ("1", "unknown", "unknown", 2)],
    ads_log=[click(at_second(0), user) for user in ("7", "7", "07", "8")],
    user_info=[
        {"user_id": 7, "age": 1, "gender": " M"},
        {"user_id": 8, "age": 0, "gender": ""},
    ],
)


@pytest.fixture(scope="module")
def examples_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("examples")


def make_example_runner(plan_name):
    return lambda spark, folder: bag(
        all_plans()[plan_name](
            spark, write_tables(folder / plan_name, **EXAMPLES[plan_name][1])
        )
    )


@pytest.mark.parametrize("tables", ["examples_dir"])
@pytest.mark.parametrize(
    ("name", "job"),
    [pytest.param(name, make_example_runner(name), id=name) for name in EXAMPLES],
)
def test_plan_matches_hand_computed_result(outcome, name):
    assert outcome() == bag(EXAMPLES[name][0])
