"""Results are independent of batch boundaries, and rows read scale with batch size rather than history size."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from shoptrail.plans.common import CHECKOUT_FLOW
from shoptrail.sources.streams import read_table_stream
from shoptrail.sources.tables import read_input
from shoptrail.streaming.bans import BanningJob, BlacklistCounters
from shoptrail.streaming.bursts import ClickBursts
from shoptrail.streaming.ingest import ClickConversions, DedupClicks, IngestClicks
from shoptrail.streaming.job import AVAILABLE_NOW_TRIGGER
from shoptrail.streaming.page_hops import PageTransitionStats
from shoptrail.streaming.rankings import AreaTopAds, CleanTopAds, HourlyTopCategories
from shoptrail.streaming.replay import replay
from shoptrail.streaming.serving import LiveServing
from shoptrail.streaming.totals import GeoAdCounts
from shoptrail.streaming.trends import AdTrend, ClickTrend
from shoptrail.workspace import scratch_folder
from tests.support import (
    make_action,
    make_arrow_table,
    parse_timestamp,
    bag,
    click,
    measured,
    settings,
)

NOON = parse_timestamp("2025-03-14 12:00:00")


def page_hops(spark, folder):
    return PageTransitionStats(spark, folder, CHECKOUT_FLOW)


# The plans for these jobs process a small input table in a single micro-batch.
JOBS = {
    "stream_geo_ad_counts": GeoAdCounts,
    "stream_area_top_ads": AreaTopAds,
    "stream_click_trend": ClickTrend,
    "stream_ingest_ad_clicks": IngestClicks,
    "stream_clean_top_ads": CleanTopAds,
    "stream_dedup_clicks": DedupClicks,
    "stream_hourly_trend": AdTrend,
    "stream_click_bursts": ClickBursts,
    "stream_top_categories": HourlyTopCategories,
    "stream_page_hops": page_hops,
    "stream_click_conversions": ClickConversions,
}


def make_three_batch_runner(make_job):
    def run(spark, data_dir):
        job = make_job(spark, scratch_folder(spark, "job"))
        if isinstance(job, BanningJob):
            job.blacklist.add(read_input(spark, data_dir, "banned_users"))
        return bag(
            replay(
                job,
                *(read_input(spark, data_dir, table) for table in job.inputs),
                batches=3,
            )
        )

    return run


def measure_incremental_rows_read(spark, folder, make_job, history_size):
    """Return the number of rows read by a single-record incremental batch.

    Process a history with one record per key, then restart the job with one more record for an existing key.
    """
    (table,) = make_job(spark, folder / "job").inputs
    (folder / "in").mkdir(parents=True)
    for batch_id, indices in enumerate([range(history_size), [7]]):
        event_times = {i: NOON + timedelta(seconds=i) for i in indices}
        clicks = [
            click(time, f"u{i}", i % 20, city=f"c{i}")
            for i, time in event_times.items()
        ]
        actions = [make_action(f"s{i}", time) for i, time in event_times.items()]
        arrow_table = make_arrow_table(table, clicks if table == "ads_log" else actions)
        pq.write_table(arrow_table, folder / "in" / f"{batch_id}.parquet")
        with measured(spark) as metrics:
            stream = read_table_stream(spark, str(folder / "in"), table)
            make_job(spark, folder / "job").run(stream, trigger=AVAILABLE_NOW_TRIGGER)
    return metrics["rows_read"]


@pytest.mark.parametrize(
    "make_job", [BlacklistCounters, LiveServing, CleanTopAds, ClickBursts, page_hops]
)
def test_incremental_rows_read_stay_bounded_with_10x_history(spark, tmp_path, make_job):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        reads_1x, reads_10x = (
            measure_incremental_rows_read(spark, tmp_path / str(size), make_job, size)
            for size in (3_000, 30_000)
        )
    assert 0 < reads_10x < reads_1x + 600 < 3_000


@pytest.mark.parametrize("job_type", [GeoAdCounts, IngestClicks, BlacklistCounters])
def test_job_reads_each_record_once(spark, tmp_path, job_type):
    records = [click(NOON, f"u{i}") for i in range(999)] + [
        {"arrived_at": NOON, "message": "bad line"}
    ]
    (tmp_path / "in").mkdir()
    pq.write_table(make_arrow_table("ads_log", records), tmp_path / "in" / "0.parquet")
    job = job_type(spark, tmp_path / "job")
    with measured(spark) as metrics:
        job.run(
            read_table_stream(spark, str(tmp_path / "in"), "ads_log"),
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    # Each block of a cached batch also counts as one row read.
    assert 1_000 <= metrics["rows_read"] < 1_200 and job.rejects().count() == 1
