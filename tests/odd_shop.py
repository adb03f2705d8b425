"""Generate a small shop dataset with many edge cases. All values, including corrupt ones, are synthetic test data."""

import json
import random
from datetime import timedelta

from tests.support import make_action, parse_timestamp, click, to_epoch_millis

START_TIME = parse_timestamp("2025-03-03 00:00:00")
CITIES = [
    (1, "a", "N"),
    (2, "b", "N"),
    (3, "a", "S"),
    (4, "x_y", "N"),
    (5, "y", "N_x"),
    (6, "c", None),
    (-1, "a", "N"),
]

VALID_ID_LISTS = ["1,2", "2,1,3", "07,7", "3,4,5"]
ID_LISTS = [
    *VALID_ID_LISTS,
    "1,1,2,",
    ",3",
    " 1,2",
    "1,,2",
    "1, ,2",
    ",",
    " ",
    "\t",
    "",
    "x,10",
    "1,2\n",
    "٣",
]
KEYWORDS = ["tea", " Tea\t", "TEA", "É", "é", "é", "a\nb", " ", "　", "\x01pot", None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-03-05 24:00:00",
    "2025-03-05 10:00:60",
    "2025-03-05T10:00:00",
    "2025-03-05 10:00",
    "2025-3-5 10:00:00",
    "2025-03-05 10:00:00\n",
    " 2025-03-05 10:00:00",
    "0000-00-00 00:00:00",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2025/03/05",
    "2025-03-05 ",
    "2025-03-0x",
    "2025-02-30",
    "2025-03-16",
    "2025-03-07",
]
SHORT_MESSAGES = [None, "", "   ", "1 a b c", "1 a b c  ", "1\ta\tb\tc\td"]
INVALID_CLICK_MESSAGES = [
    *SHORT_MESSAGES,
    " 1 a b c d",
    "x a b c d",
    "-1 a b c d",
    "٣ a b c d",
]
CONDITIONS = [
    {
        "startDate": "2025-03-04",
        "endDate": "2025-03-15",
        "targetPageFlow": "1,2,3,4,5,6,7",
    },
    {"startDate": "2025-03-04", "endDate": "2025-03-15", "targetPageFlow": "2,2,1,2,2"},
    {"startDate": "\t", "endDate": None, "targetPageFlow": "1,2,3"},
    {"endDate": "2025-03-06", "targetPageFlow": "1, 2,3,4,05,6,7,"},
    {"startDate": "2025-03-07", "targetPageFlow": "3,4,1,1"},
    {"startDate": "2025-03-07", "endDate": "2025-03-07", "targetPageFlow": "1,2,3,4,1"},
    {"startDate": "2025-03-12", "endDate": "2025-03-05", "targetPageFlow": "1,2"},
    {"startDate": 2025, "targetPageFlow": 4},
    {"startDate": "2025-03-13"},
    {},
]
REVIEWS = [
    ("crawler", True),
    ("script", True),
    ("s1", True),
    ("s1", False),
    ("s2", None),
    (None, True),
    ("gone", True),
]
MALFORMED_CONDITIONS = [
    None,
    "",
    "null",
    "[]",
    '[{"targetPageFlow": "1,2"}]',
    '{"a": 1} x',
    "{'a': 1}",
    "{},{}",
    '{"st',
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    users = [
        {"user_id": user, "age": age, "gender": gender, "professional": profession}
        for user, age, gender, profession in zip(
            [*range(1, 9), -1],
            [0, 1, 9, 10, 39, 119, 120, -1, 33],
            ["f", " F ", "m", "", None, "\tm", "x", "Unknown", "f"],
            ["cook", "Cook ", None, " ", "nurse", "cook", "", "nurse", "É"],
        )
    ]
    sellers = ["house", "HOUSE", None, ""]
    params = [*map(json.dumps, CONDITIONS), *MALFORMED_CONDITIONS]
    return {
        "user_visit_action": _generate_actions(rng),
        "ads_log": _generate_ad_records(rng),
        "user_info": users,
        "product_info": [
            {
                "product_id": n,
                "product_name": f"p{n % 5}",
                "extend_info": sellers[n % 4],
            }
            for n in [-1, *range(2, 30)]
        ],
        "city_info": [
            {"city_id": city_id, "city_name": name, "area": area}
            for city_id, name, area in CITIES
        ],
        "banned_users": [
            {"user_id": user} for user in ("3", "bot_banned", "ring_b", "absent")
        ],
        "job_conditions": [
            {"condition_id": i, "params": text} for i, text in enumerate(params)
        ],
        "mobile_visit_action": _generate_mobile_actions(rng),
        "session_reviews": [
            {"review_id": i, "session_id": session, "looks_automated": looks_automated}
            for i, (session, looks_automated) in enumerate(REVIEWS)
        ],
    }


def _generate_mobile_actions(rng):
    """Generate actions for mobile-only sessions, a session shared with the main site, and a bot session."""
    rows = [
        make_action(
            "script", START_TIME + timedelta(days=2, seconds=step), 1 + step % 2
        )
        for step in range(40)
    ]
    for session in [*(f"m{i}" for i in range(20)), "s1", None, " "]:
        time, user = START_TIME + timedelta(days=rng.randrange(14)), rng.randint(1, 14)
        rows += [
            _generate_action(
                rng, session, time + timedelta(seconds=page**3), page, user
            )
            for page in range(1, 8)
        ]
    return rows


def _generate_actions(rng):
    rows = []
    sessions = [(f"s{i}", rng.randint(1, 14)) for i in range(160)]
    for session, length in [
        *sessions,
        ("S1", 5),
        (" s1", 5),
        (None, 9),
        ("", 4),
        (" \t", 4),
        ("crawler", 700),
    ]:
        time = START_TIME + timedelta(
            days=rng.randrange(14), seconds=rng.choice([0, 590, 40_000, 86_390])
        )
        page = rng.choice([1, 1, 1, 2, 9])
        user = rng.randint(1, 12)
        for _ in range(length):
            rows += [_generate_action(rng, session, time, page, user)] * rng.choice(
                [1] * 12 + [2, 4]
            )
            time += timedelta(seconds=rng.choice([0, 0, 1, 5, 30, 60, 61, 600, 1800]))
            page = (
                page + 1
                if page < 7 and rng.random() < 0.55
                else rng.choice([page, *range(1, 25)])
            )
    for i in range(5):
        product_ids = ",".join(map(str, rng.sample(range(1, 90), 50)))
        rows.append(
            make_action(
                f"bulk{i}",
                START_TIME,
                order_category_ids="1",
                order_product_ids=product_ids,
            )
        )
    # Avoid 0001-01-01, which Python cannot convert back from a timestamp.
    rows += [
        make_action("far", "0001-01-03 00:00:00", 1),
        make_action("far", "9999-12-31 23:59:59", 2),
    ]
    rng.shuffle(rows)
    return rows


def _generate_action(rng, session, time, page, user):
    row = make_action(
        session,
        time,
        page,
        user_id=rng.choice([user] * 5 + [-1, 2]),
        city_id=rng.randint(-1, 8),
    )
    if rng.random() < 0.5:
        row |= {
            "click_category_id": rng.randint(1, 13),
            "click_product_id": rng.choice([-1, *range(1, 14)]),
        }
    elif rng.random() < 0.05:
        row["click_product_id"] = 3
    for kind in ("order", "pay"):
        if rng.random() < 0.35:
            row |= {
                f"{kind}_category_ids": rng.choice(ID_LISTS),
                f"{kind}_product_ids": rng.choice([None, *ID_LISTS]),
            }
    if rng.random() < 0.3:
        row["search_keyword"] = rng.choice(KEYWORDS)
    if rng.random() < 0.04:
        row["action_time"] = rng.choice(INVALID_TIMESTAMPS)
    if rng.random() < 0.15:
        row["action_date"] = rng.choice(EDGE_CASE_DATES)
    return row


def _generate_ad_records(rng):
    def make_series(user, start, count, interval_secs, ad="1"):
        return [
            (
                parse_timestamp(start) + timedelta(seconds=interval_secs * i),
                user,
                ad,
                "N",
                "a",
            )
            for i in range(count)
        ]

    locations = [(area, name) for _, name, area in CITIES if area] + [
        ("", "a"),
        ("n", "a"),
        ("N", ""),
    ]
    boundary_offsets_ms = [0, 9_999, 30_000, 60_000, 60_001, 86_399_999]
    clicks = [
        (
            START_TIME
            + timedelta(
                days=rng.randrange(14), milliseconds=rng.choice(boundary_offsets_ms)
            ),
            rng.choice([*map(str, range(1, 13)), "07", "", "null", "1_2"]),
            rng.choice(["1", "2", "3", "9", "10", '"4"', "1_1", "a\\b\tc", "é\n"]),
            *rng.choice(locations),
        )
        for _ in range(900)
    ]
    clicks += rng.sample(clicks, 60)
    clicks += make_series("bot_99", "2025-03-04 10:00:00", 99, 1) + make_series(
        "bot_100", "2025-03-05 10:00:00", 100, 30
    )
    clicks += make_series("bot_flood", "2025-03-06 10:00:00", 160, 0.25) + make_series(
        "bot_flood", "2025-03-04 09:00:00", 12, 1, "2"
    )
    clicks += make_series(
        "bot_flood", "2025-03-14 09:00:00", 105, 1, "2"
    ) + make_series("bot_banned", "2025-03-08 01:00:00", 101, 0)
    clicks += make_series("evader", "2025-03-09 23:59:00", 120, 1) + make_series(
        "slow", "2025-03-11 12:00:00", 100, 86_400 / 99
    )
    for pair, n_shared in [("ab", 5), ("bc", 6), ("cd", 5), ("de", 4), ("xy", 5)]:
        clicks += [
            row
            for user in pair
            for row in make_series(
                f"ring_{user}", "2025-03-10 08:00:00", n_shared, 100, pair
            )
        ]

    delays = [0] * 20 + [0.0005, -0.0005, -400, 60, 60.001, 7_200, 100_000, 170_000]
    records = [
        click(*fields, arrived=fields[0] + timedelta(seconds=rng.choice(delays)))
        for fields in clicks
    ]
    start_ms = to_epoch_millis(START_TIME)
    edge_cases = [
        "0 N a u 1",
        "007 N a u 1  ",
        f"{start_ms} N a u 1 extra",
        f"{start_ms}     x",
        "9" * 13 + " N a u 1",
    ]
    for text in [*INVALID_CLICK_MESSAGES, "1" * 14 + " a b c d", *edge_cases]:
        records.append(
            {
                "arrived_at": START_TIME + timedelta(hours=rng.randrange(400)),
                "message": text,
            }
        )
    rng.shuffle(records)
    return records
