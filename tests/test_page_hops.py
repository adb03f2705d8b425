"""Test that the page transition job reads and sorts each batch once and handles late or dirty data."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest

from shoptrail.operators import joins
from shoptrail.streaming.page_hops import PageTransitionStats
from shoptrail.streaming.replay import backfill
from tests.support import (
    make_action,
    parse_timestamp,
    bag,
    measured,
    settings,
    make_actions_df,
    write_tables,
)

START_TIME = parse_timestamp("2025-03-14 23:40:00")


def test_batch_is_read_and_shuffled_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    rows = [
        make_action(f"s{max(n, 120) // 12}", START_TIME + timedelta(seconds=n))
        for n in range(6_000)
    ]
    data_dir = write_tables(tmp_path / "in", user_visit_action=rows)
    with measured(spark) as metrics:
        stats_df = backfill(
            PageTransitionStats(spark, tmp_path / "job", [1, 1]), data_dir
        )
    assert sum(row.hop_count for row in stats_df.collect()) == len(rows) - len(
        {row["session_id"] for row in rows}
    )
    assert metrics["rows_read"] < 1.1 * len(rows) and metrics[
        "rows_shuffled"
    ] < 1.3 * len(rows)


@pytest.mark.parametrize(
    "rows_per_salt", [1_000, 40], ids=["ordinary sessions", "an outsized session"]
)
def test_handles_late_duplicate_and_incomplete_actions(
    spark, tmp_path, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    # Synthetic actions with many tied timestamps and duplicates; some are missing a session, time or page.
    choice, flow = Random(1).choice, [1, 1, 2, 2, 1]
    times = [None, *(START_TIME + timedelta(seconds=170 * n) for n in range(15))]
    log = [
        (choice([*"ssssstu ", None]), choice(times), choice([None, 1, 1, 2, 2, 3]))
        for _ in range(180)
    ]

    job = PageTransitionStats(spark, tmp_path, flow)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for batch_id, batch in enumerate([log[:100], [], log[100:175], log[175:]]):
            job.update(
                make_actions_df(spark, [make_action(*row) for row in batch]), batch_id
            )

    valid_actions = sorted(
        (session, time, page or 0)
        for session, time, page in log
        if time and session not in (" ", None)
    )
    dwell_times = defaultdict(list)
    for (session, time, page), (next_session, next_time, next_page) in pairwise(
        valid_actions
    ):
        if session == next_session and (page, next_page) in pairwise(flow):
            dwell_times[time.date(), page, next_page].append(
                (next_time - time) // timedelta(milliseconds=1)
            )
    assert dwell_times and bag(job.result()) == bag(
        (*key, len(ms), sum(ms) // len(ms)) for key, ms in dwell_times.items()
    )
