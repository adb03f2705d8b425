"""Micro-batch tests for streaming jobs: late data, restarts and mid-batch failures."""

from datetime import date, timedelta
from queue import Queue

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.session import STREAM_SETTINGS
from shoptrail.sinks.console import preview
from shoptrail.sinks.incremental import COMPACTION_INTERVAL
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.sources.streams import MessageFolder, read_table_stream
from shoptrail.streaming.bans import BlacklistCounters, BlacklistMonitor
from shoptrail.streaming.bursts import ClickBursts
from shoptrail.streaming.ingest import ClickConversions, DedupClicks, IngestClicks
from shoptrail.streaming.job import AVAILABLE_NOW_TRIGGER, running
from shoptrail.streaming.page_hops import PageTransitionStats
from shoptrail.streaming.rankings import AreaTopAds, CleanTopAds, HourlyTopCategories
from shoptrail.streaming.replay import backfill, replay
from shoptrail.streaming.serving import LiveServing
from shoptrail.streaming.totals import (
    AdAudience,
    AreaUsers,
    ClosedDayCounts,
    GeoAdCounts,
)
from shoptrail.streaming.trends import AdTrend, ClickTrend
from tests.support import (
    make_action,
    make_arrow_table,
    parse_timestamp,
    bag,
    click,
    failing_write,
    make_df,
    message,
    make_recording_store,
    settings,
)

MIDNIGHT = parse_timestamp("2025-03-14 00:00:00")
TODAY = date(2025, 3, 14)
TOMORROW = date(2025, 3, 15)
HOUR, DAY = 3600, 86_400


def at_second(offset):
    return MIDNIGHT + timedelta(seconds=offset)


FIRST_BATCH = [
    click(at_second(1), "u1", "1"),
    click(at_second(9.999), "u1", "1", city="b", arrived=at_second(10)),
    click(at_second(10), "u1", "1"),
    click(at_second(11), "u2", "1"),
    click(at_second(12), "u2", "2"),
    click(at_second(13), "u3", "3", city="b"),
]
SECOND_BATCH = [
    click(at_second(25), "u1", "2"),
    click(at_second(DAY), "u2", "1", "S", "c"),
    click(at_second(2), "u3", "3 extra", city="b", arrived=at_second(DAY)),
    {"arrived_at": at_second(DAY), "message": "bad line"},
]


class CrashRecoveryHarness:
    """Sends micro-batches to a job, creating a new job instance on every restart.

    Each attempt injects a failure one directory write later than the last, to test recovery from every step of a batch.
    """

    def __init__(self, spark, folder, job_type, **options):
        self.spark = spark
        self.folder = folder
        self.batches = 0
        self.job = lambda: job_type(spark, str(folder / "job"), **options)

    def send(self, *rows_per_input):
        streams = []
        for table, rows in zip(self.job().inputs, rows_per_input, strict=True):
            (self.folder / table).mkdir(exist_ok=True)
            batch_path = self.folder / table / f"{self.batches}.parquet"
            pq.write_table(
                make_arrow_table(table, rows, first_id=100 * self.batches), batch_path
            )
            streams.append(
                read_table_stream(self.spark, str(self.folder / table), table)
            )
        self.batches += 1
        for fail_on_write in [1] + [2] * 9:
            try:
                with failing_write(fail_on_write):
                    self.job().run(*streams, trigger=AVAILABLE_NOW_TRIGGER)
                return bag(self.job().result())
            except StreamingQueryException as error:
                assert "failure made up for the test" in str(error)
        raise AssertionError("the job makes no progress")


@pytest.fixture
def feed(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield lambda job_type, **options: CrashRecoveryHarness(
            spark, tmp_path, job_type, **options
        )


def test_blacklist_adds_each_user_once_and_preserves_existing_bans(spark, feed):
    harness = feed(BlacklistMonitor, threshold=2)
    harness.job().blacklist.add(make_df(spark, "banned_users", [{"user_id": "old"}]))
    assert harness.send(FIRST_BATCH) == bag([["old"], ["u1"]])
    assert harness.send([*SECOND_BATCH, click(at_second(30), "u1", "1")]) == bag(
        [["old"], ["u1"], ["u3"]]
    )
    assert bag(harness.job().rejects().select("message", "reason")) == bag(
        [("bad line", "too_few_fields")]
    )


def test_counters_stop_after_interval_that_triggers_ban(feed):
    harness = feed(BlacklistCounters, threshold=2)
    harness.send(FIRST_BATCH[:2])
    assert harness.send(FIRST_BATCH[2:] + SECOND_BATCH) == bag(
        [
            (TODAY, "1", "u1", 3, True),
            (TODAY, "1", "u2", 1, False),
            (TODAY, "2", "u2", 1, False),
            (TODAY, "3", "u3", 2, True),
            (TOMORROW, "1", "u2", 1, False),
        ]
    )


def test_counters_apply_manual_ban_added_between_batches(spark, feed):
    harness = feed(BlacklistCounters)
    harness.send([click(at_second(1))])
    harness.job().blacklist.add(make_df(spark, "banned_users", [{"user_id": "u"}]))
    assert harness.send([click(at_second(2))]) == bag([(TODAY, "1", "u", 1, True)])


def test_late_click_is_counted_by_event_date(feed):
    harness = feed(GeoAdCounts)
    harness.send(FIRST_BATCH)
    expected_today = [("a", "1", 3), ("a", "2", 2), ("b", "1", 1), ("b", "3", 2)]
    assert harness.send(SECOND_BATCH) == bag(
        [(TOMORROW, "S", "c", "1", 1), *((TODAY, "N", *row) for row in expected_today)]
    )


def test_unranked_ad_can_enter_top_n(feed):
    harness = feed(AreaTopAds, n=2)
    assert harness.send(FIRST_BATCH) == bag([(TODAY, "N", '{"1":4,"2":1}')])
    assert harness.send(SECOND_BATCH[1:]) == bag(
        [(TODAY, "N", '{"1":4,"3":2}'), (TOMORROW, "S", '{"1":1}')]
    )


def test_watermark_expires_old_days_and_ignores_future_timestamps(feed):
    harness = feed(AreaTopAds, lateness="1 day")
    harness.send(
        [click(at_second(1)), click(at_second(900 * DAY), arrived=at_second(2))]
    )
    harness.send([click(at_second(3)), click(at_second(3 * DAY))])
    assert harness.send([click(at_second(4), arrived=at_second(3 * DAY))]) == bag(
        [(TODAY, "N", '{"1":2}'), (date(2025, 3, 17), "N", '{"1":1}')]
    )


def test_chart_shows_last_minute_of_arrivals_oldest_bucket_first(feed):
    charts = []
    harness = feed(
        ClickTrend,
        show=lambda chart_df: charts.append([tuple(row) for row in chart_df.collect()]),
    )
    harness.send(FIRST_BATCH)
    windows = harness.send([click(at_second(-500), arrived=at_second(60))])
    assert charts == [
        [(at_second(20), at_second(0), 2), (at_second(20), at_second(10), 4)],
        [
            (at_second(70), at_second(-500), 1),
            (at_second(70), at_second(0), 1),
            (at_second(70), at_second(10), 4),
        ],
    ]
    assert sum(count for _, _, count in windows) == 7 * 6


def test_late_click_updates_its_hourly_windows(feed):
    harness = feed(AdTrend)
    harness.send([click(at_second(600))])
    counts = [(1, 1), (2, 1), (2, 0), (2, 0), (2, 0), (2, 0), (1, 0)]
    expected = [
        (at_second(600 * slide), "1", *pair) for slide, pair in enumerate(counts, 1)
    ]
    assert harness.send([click(at_second(599.999), arrived=at_second(DAY))]) == bag(
        expected
    )


def test_ban_retracts_earlier_clicks_and_can_empty_ranking(feed):
    harness = feed(CleanTopAds, threshold=3, n=1)
    first_batch = [click(at_second(n), "bot") for n in (1, 2)] + [
        click(at_second(3), "fan", "2"),
        click(at_second(DAY), "bot", "9"),
    ]
    assert harness.send(first_batch) == bag(
        [(TODAY, "N", "1", 2, 1), (TOMORROW, "N", "9", 1, 1)]
    )
    assert harness.send([click(at_second(4), "bot", area="S")]) == bag(
        [(TODAY, "N", "2", 1, 1)]
    )
    assert bag(harness.job().blacklist.users()) == bag([["bot"]])


def test_deduplicates_clicks_across_restarts(feed):
    harness = feed(DedupClicks)
    harness.send([click(at_second(1))] * 3)
    late_batch = [
        click(at_second(1), ad="1 extra", arrived=at_second(9 * DAY)),
        click(at_second(0), arrived=at_second(9 * DAY)),
    ]
    assert harness.send(late_batch) == bag(
        (at_second(n), "N", "a", "u", "1") for n in (0, 1)
    )


def test_counts_distinct_users_across_batches(feed):
    harness = feed(AreaUsers)
    harness.send([click(at_second(1), ""), click(at_second(2), "u")])
    assert harness.send([click(at_second(3), "u")]) == bag([(TODAY, "N", 3, 2)])


def test_day_is_published_once_at_deadline_and_evicted_from_state(feed):
    harness = feed(ClosedDayCounts)
    deadline = DAY + 2 * HOUR
    assert harness.send(
        [click(at_second(1)), click(at_second(2), arrived=at_second(deadline - 0.001))]
    ) == bag([])
    expected = bag([(TODAY, "N", "1", 2)])
    assert (
        harness.send(
            [
                click(at_second(3), arrived=at_second(deadline)),
                click(at_second(deadline)),
            ]
        )
        == expected
    )
    assert harness.send([click(at_second(4))]) == expected
    assert bag(harness.job().late_clicks.read().select("clicked_at")) == bag(
        [[at_second(3)], [at_second(4)]]
    )
    assert bag(harness.job().open_days.read()) == bag([(TOMORROW, "N", "1", 1)])


def test_late_click_merges_two_bursts_across_midnight(feed):
    harness = feed(ClickBursts, min_clicks=3)
    first_batch = [click(at_second(n)) for n in (-61, -40, -31, 29, 40, 70.001)]
    assert harness.send(first_batch) == bag(
        [("u", at_second(-61), at_second(-31), 3, 1)]
    )
    assert harness.send([click(at_second(-1), ad="2")]) == bag(
        [("u", at_second(-61), at_second(40), 6, 2)]
    )
    assert harness.send([click(at_second(5), ad="2")]) == bag(
        [("u", at_second(-61), at_second(40), 7, 2)]
    )


def test_late_actions_retract_and_add_page_transitions_across_days(feed):
    harness = feed(PageTransitionStats, flow=[1, 2, 2])
    first_batch = [
        make_action("s", at_second(0), 1),
        make_action("s", at_second(3 * DAY), 2),
    ]
    first_batch += [
        make_action("t", at_second(0), 1),
        make_action("t", at_second(9), 2),
    ]
    assert harness.send(first_batch) == bag([(TODAY, 1, 2, 2, (3 * DAY + 9) * 500)])
    late_batch = [
        make_action("s", at_second(DAY), 9),
        make_action("t", at_second(4), 1),
        make_action("t", at_second(9), 2),
    ]
    assert harness.send(late_batch) == bag(
        [(TODAY, 1, 2, 1, 5000), (TODAY, 2, 2, 1, 0)]
    )


def test_late_action_updates_ranking_for_its_event_hour(feed):
    harness = feed(HourlyTopCategories, k=1)
    tied_clicks = [
        make_action("s", at_second(1), click_category_id=category)
        for category in (9, 10)
    ]
    assert harness.send(tied_clicks) == bag([(MIDNIGHT, "10", 1, 0, 0, 1)])
    assert harness.send(
        [make_action("s", at_second(HOUR - 1), pay_category_ids="9")]
    ) == bag([(MIDNIGHT, "9", 1, 0, 1, 1)])


def test_joins_clicks_and_orders_regardless_of_arrival_order(feed):
    def make_order(offset):
        return make_action("s", at_second(offset), user_id=7, order_category_ids="1")

    harness = feed(ClickConversions)
    assert harness.send(
        [click(at_second(0), "7"), click(at_second(0), "07")], [make_order(9 * DAY)]
    ) == bag([])
    matches = harness.send(
        [click(at_second(9 * DAY), "7")],
        [make_order(-1), make_order(1800), make_order(1801), make_order(9 * DAY)],
    )
    assert matches == bag(
        [
            (0, "1", "7", at_second(0), at_second(1800)),
            (100, "1", "7", at_second(9 * DAY), at_second(9 * DAY)),
        ]
    )


def test_store_contents_match_serving_records(feed, tmp_path):
    connect, read_store = make_recording_store(tmp_path / "store")
    harness = feed(LiveServing, threshold=2, connect=connect)
    harness.send([click(at_second(1), area="N_x", city="y")])
    serving_records = harness.send(
        [click(at_second(2), area="N", city="x_y"), click(at_second(9), ad="2")]
    )
    assert bag(read_store()) == serving_records
    assert serving_records == bag(
        [
            ("blacklist", "u", None),
            ("date:ads:user:click", "2025-03-14_1_u", "2"),
            ("date:area:city:ads", "2025-03-14_N_x_y_1", "2"),
            ("date:area:city:ads", "2025-03-14_N_a_2", "1"),
            ("top3_ads_per_day:2025-03-14", "N_x", '{"1":1}'),
            ("top3_ads_per_day:2025-03-14", "N", '{"1":1,"2":1}'),
        ]
    )


@pytest.mark.parametrize(
    ("job_type", "options", "records"),
    [
        (BlacklistMonitor, {"threshold": 2}, [("blacklist", "u", None)]),
        (GeoAdCounts, {}, [("date:area:city:ads", "2025-03-14_N_a_1", "2")]),
        (AreaTopAds, {}, [("top3_ads_per_day:2025-03-14", "N", '{"1":2}')]),
    ],
)
def test_job_writes_its_result_to_serving_store(
    feed, tmp_path, job_type, options, records
):
    connect, read_store = make_recording_store(tmp_path / "store")
    harness = feed(job_type, connect=connect, **options)
    for offset in (1, 2):
        harness.send([click(at_second(offset))])
    assert read_store() == records


def test_ban_added_to_store_filters_next_batch(feed, tmp_path):
    connect, read_store = make_recording_store(tmp_path / "store")
    harness = feed(BlacklistCounters, connect=connect)
    harness.send([click(at_second(1))])
    connect().sadd("blacklist", "u")
    assert harness.send([click(at_second(2))]) == bag([(TODAY, "1", "u", 1, True)])
    assert bag(read_store()) == bag(
        [("blacklist", "u", None), ("date:ads:user:click", "2025-03-14_1_u", "1")]
    )


def test_audience_counts_accumulate_across_failures(spark, feed):
    harness = feed(
        AdAudience,
        users=make_df(spark, "user_info", [{"user_id": 7, "age": 29, "gender": "f"}]),
    )
    first_result = harness.send([click(at_second(1), "7"), click(at_second(2), "07")])
    assert {(gender, count) for _, gender, _, count in first_result} == {
        ("f", 1),
        ("unknown", 1),
    }
    assert harness.send([click(at_second(3), "7")]) == bag(
        (*row[:3], 1 + (row[1] == "f")) for row in first_result
    )


def test_job_recovers_from_failure_at_each_compaction_step(feed):
    harness = feed(GeoAdCounts)
    for batch_id in range(COMPACTION_INTERVAL):
        (harness.folder / "ads_log").mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table("ads_log", SECOND_BATCH[::3]),
            harness.folder / "ads_log" / f"early-{batch_id}.parquet",
        )
    stream_reader = harness.spark.readStream.schema(SCHEMAS["ads_log"]).option(
        "maxFilesPerTrigger", 1
    )
    harness.job().run(
        stream_reader.parquet(str(harness.folder / "ads_log")),
        trigger=AVAILABLE_NOW_TRIGGER,
    )
    assert harness.send(SECOND_BATCH[::3]) == bag(
        [(TODAY, "N", "a", "2", COMPACTION_INTERVAL + 1)]
    )
    assert (
        len({path.split("/")[-2] for path in harness.job().result().inputFiles()}) == 2
    )
    assert harness.job().rejects().count() == COMPACTION_INTERVAL + 1


def test_job_runs_single_query_with_rocksdb_state_on_unconfigured_session(
    spark, tmp_path
):
    unconfigured_spark = spark.newSession()
    for key in STREAM_SETTINGS:
        unconfigured_spark.conf.unset(key)
    replay(
        BlacklistMonitor(unconfigured_spark, tmp_path),
        make_df(unconfigured_spark, "ads_log", FIRST_BATCH),
        batches=1,
    )
    assert [path.name for path in (tmp_path / "checkpoints").iterdir()] == ["clicks"]
    assert any(tmp_path.rglob("*.changelog"))
    assert not any(unconfigured_spark.conf.get(key, None) for key in STREAM_SETTINGS)


def test_chart_is_shown_while_stream_is_idle(spark, tmp_path):
    (tmp_path / "in").mkdir()
    charts = Queue()
    job = ClickTrend(
        spark,
        tmp_path,
        slide_seconds=1,
        show=lambda chart_df: charts.put(chart_df.collect()),
    )
    with running(job.start(MessageFolder(str(tmp_path / "in")).stream(spark))):
        assert charts.get(timeout=60) == charts.get(timeout=60) == []


def test_backfill_rejects_job_that_requires_arrival_order(spark, tmp_path, odd_dir):
    with pytest.raises(ValueError, match="order of arrival"):
        backfill(BlacklistCounters(spark, tmp_path), odd_dir)


def test_replay_runs_multiple_batches_and_rejects_reused_directory(spark, tmp_path):
    job = GeoAdCounts(spark, tmp_path)
    ads_log_df = make_df(spark, "ads_log", FIRST_BATCH + SECOND_BATCH)
    assert sum(row.click_count for row in replay(job, ads_log_df).collect()) == 9
    assert job.totals.batch_ids() == [0, 1, 2]
    with pytest.raises(ValueError, match="earlier run"):
        replay(job, ads_log_df)


def test_results_are_readable_while_job_streams_from_message_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    messages_df = MessageFolder(str(tmp_path / "in"), "text").stream(spark)
    queries = IngestClicks(spark, tmp_path).start(
        messages_df, trigger={"processingTime": "1 second"}
    )
    queries.append(preview(messages_df))
    try:
        for file_number in (1, 2):
            (tmp_path / "next").write_text(
                f"{message(at_second(file_number))}\nbad line\n"
            )
            (tmp_path / "next").rename(tmp_path / "in" / f"{file_number}.txt")
            for query in queries:
                query.processAllAvailable()
            reader = IngestClicks(spark, tmp_path)
            assert reader.result().count() == reader.rejects().count() == file_number
    finally:
        for query in queries:
            query.stop()
