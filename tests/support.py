"""Shared test data builders and comparison helpers."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from time import time_ns
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.plans.catalog import with_shared_views
from shoptrail.sources.actions import normalize_actions
from shoptrail.sources.messages import parse_ad_clicks
from shoptrail.sources.schemas import SCHEMAS
from shoptrail.workspace import Folder

EPOCH = datetime(1970, 1, 1)
COMBINED_LOGS_SQL = "FROM main.user_visit_action UNION ALL FROM mobile_visit_action"


def parse_timestamp(text):
    return datetime.fromisoformat(text)


def to_epoch_millis(time):
    return (time - EPOCH) // timedelta(milliseconds=1)


def make_action(session, time, page=1, **columns):
    """Build a raw action row with `action_date` derived from `time`. It has no kind unless set through `columns`."""
    defaults = dict.fromkeys(
        ["user_id", "click_category_id", "click_product_id", "city_id"], -1
    )
    time = None if time is None else str(time)
    base_fields = {
        "session_id": session,
        "action_time": time,
        "action_date": time and time[:10],
        "page_id": page,
    }
    return defaults | base_fields | columns


def message(time, user="u", ad="1", area="N", city="a"):
    return f"{to_epoch_millis(time)} {area} {city} {user} {ad}"


def click(time, user="u", ad="1", area="N", city="a", arrived=None):
    """Build an ad log record. The arrival time, `arrived`, defaults to the click time."""
    return {
        "arrived_at": arrived or time,
        "message": message(time, user, ad, area, city),
    }


def make_arrow_table(table, rows, first_id=0):
    if table == "ads_log":
        rows = [
            {"record_id": record_id} | row
            for record_id, row in enumerate(rows, first_id)
        ]
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(SCHEMAS[table], timestamp_utc=False)
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(
        make_arrow_table(table, rows).to_pylist(), SCHEMAS[table]
    )


def make_actions_df(spark, rows):
    return normalize_actions(make_df(spark, "user_visit_action", rows))


def make_clicks_df(spark, rows):
    return parse_ad_clicks(make_df(spark, "ads_log", rows))


def write_tables(folder, **tables):
    """Write every table to `folder` as Parquet. Tables that are not provided are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), f"{folder}/{table}.parquet"
        )
    return str(folder)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against a data directory and return the column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def replace_action_log(statement, log_sql):
    """Wrap `statement` so that it reads the result of `log_sql` instead of the main site's action log."""
    return f"WITH user_visit_action AS ({log_sql}) FROM ({statement})"


def fetch_sql_rows(data_dir, query, log_sql=None):
    """Run a DuckDB query with the shared views and return its rows. `log_sql` optionally overrides the action log."""
    statement = with_shared_views(query)
    return run_sql(
        data_dir, replace_action_log(statement, log_sql) if log_sql else statement
    )[1]


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return tuple(value) if isinstance(value, list) else value


def bag(rows):
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def measured(spark):
    """Yield a counter populated on exit with the block's `rows_read` (from files) and `rows_shuffled` metrics."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    # In a long-running session, Spark immediately evicts skipped stages from the status store.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    for stage in map(jvm_context.statusStore().lastStageAttempt, stage_ids):
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )


def make_recording_store(folder):
    """Create a fake key-value store. Return a `connect` factory whose clients log writes, and a reader function."""
    Path(folder).mkdir()

    class FakeClient:
        def hset(self, name, *, mapping):
            Path(f"{folder}/{time_ns()}-{uuid4()}").write_text(
                json.dumps([name, mapping])
            )

        def sadd(self, name, *members):
            self.hset(name, mapping=dict.fromkeys(members))

        def scard(self, name):
            return len(list(self.sscan_iter(name)))

        def sscan_iter(self, name, *, count=None):
            return (
                field for store_key, field, _ in read_entries() if store_key == name
            )

        def close(self):
            pass

    def read_entries():
        entries = {}
        for log_file in sorted(Path(folder).iterdir()):
            name, mapping = json.loads(log_file.read_text())
            entries |= {(name, field): value for field, value in mapping.items()}
        return [(*key, value) for key, value in entries.items()]

    return FakeClient, read_entries


@contextmanager
def failing_write(number):
    """Make the `number`-th `Folder.write` call (1-based) fail after writing its data but before committing."""
    original_write = Folder.write
    call_counter = count(1)

    def write_or_fail(folder, name, rows, *args):
        if next(call_counter) == number:
            rows.write.parquet(f"{folder.path}/{name}", mode="overwrite")
            raise OSError("failure made up for the test")
        original_write(folder, name, rows, *args)

    with patch.object(Folder, "write", write_or_fail):
        yield
