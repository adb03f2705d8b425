"""ClickBursts sorts each batch once, rereads only long runs, and merges runs correctly on late or dirty input."""

from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest

from shoptrail.operators import joins
from shoptrail.sinks.incremental import TotalsTable
from shoptrail.streaming.bursts import ClickBursts
from shoptrail.streaming.replay import backfill
from tests.support import (
    parse_timestamp,
    bag,
    click,
    measured,
    settings,
    make_clicks_df,
    write_tables,
)


def at_second(offset):
    return parse_timestamp("2025-03-14 23:50:00") + timedelta(seconds=offset)


def test_detects_bursts_without_rereading_short_runs(spark, tmp_path):
    records = [click(at_second(n), f"u{n % 100}") for n in range(20_000)] + [
        click(at_second(n), "bot") for n in range(10)
    ]
    data_dir = write_tables(tmp_path / "in", ads_log=records)
    with measured(spark) as metrics:
        bursts = backfill(ClickBursts(spark, tmp_path / "job"), data_dir)
    assert bag(bursts) == bag([("bot", at_second(0), at_second(9), 10, 1)])
    assert metrics["rows_read"] < 1.1 * len(records) and metrics[
        "rows_shuffled"
    ] < 2.1 * len(records)


@pytest.mark.parametrize(
    "rows_per_salt", [1_000, 40], ids=["ordinary users", "an outsized user"]
)
def test_bursts_match_reference_with_late_duplicate_and_malformed_clicks(
    spark, tmp_path, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    # Synthetic clicks with timestamp ties, duplicates, gaps of exactly 30 seconds and an empty user ID,
    # plus malformed messages.
    choice = Random(1).choice
    clicks = [
        (at_second(15 * choice(range(120))), choice([*"uuuv", ""]), choice("123"))
        for _ in range(150)
    ]
    clicks += clicks[:20]
    malformed = [
        {"arrived_at": at_second(0), "message": message}
        for message in (None, "", "bad line")
    ]

    job = ClickBursts(spark, tmp_path, min_clicks=3)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for batch_id, batch in enumerate(
            [clicks[10:90], [], clicks[90:] + clicks[:10]]
        ):
            job.update(
                make_clicks_df(spark, [click(*row) for row in batch] + malformed),
                batch_id,
            )

    runs = defaultdict(list)
    for time, user, ad in sorted(clicks):
        if not runs[user] or time - runs[user][-1][-1][0] > timedelta(seconds=30):
            runs[user].append([])
        runs[user][-1].append((time, ad))
    bursts = [(user, run) for user in runs for run in runs[user] if len(run) >= 3]
    expected = bag(
        (user, run[0][0], run[-1][0], len(run), len({ad for _, ad in run}))
        for user, run in bursts
    )
    assert expected and bag(job.result()) == expected


def test_bursts_missing_run_clicks_column_are_replaced_when_extended(spark, tmp_path):
    job = ClickBursts(spark, tmp_path, min_clicks=3)
    key_schema = "day date, user_id string, started_at timestamp, ended_at timestamp, ad_id string"
    row = (at_second(9).date(), "u", at_second(0), at_second(9), "1", 3, 1)
    legacy_df = spark.createDataFrame(
        [row], f"{key_schema}, click_count long, ad_count long"
    )
    TotalsTable(
        spark, job.path("runs"), key_schema, "click_count long", index="user_id"
    ).commit(legacy_df, 0)
    job.bursts.commit(legacy_df, 0)
    job.update(make_clicks_df(spark, [click(at_second(20), ad="2")]), 1)
    assert bag(job.result()) == bag([("u", at_second(0), at_second(20), 4, 2)])
    assert bag(job.runs.read().select("ad_id", "click_count", "run_clicks")) == bag(
        [("1", 3, 4), ("2", 1, 4)]
    )
