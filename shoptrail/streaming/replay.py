"""Replay stored logs through a streaming job to backfill its tables or test it on historical data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx, size

from shoptrail.sources.streams import read_table_stream, stream_stored_table
from shoptrail.streaming.job import AVAILABLE_NOW_TRIGGER, StreamJob, running
from shoptrail.workspace import Folder, scratch_folder

MIN_BATCHES = 3
MAX_ROWS_PER_BATCH = 10**10
MAX_BYTES_PER_BATCH = 2**37

# Arrival-order sort key for each table. The action log only records arrival at day granularity.
_ARRIVAL_EXPRESSIONS = {
    "ads_log": "unix_seconds(arrived_at)",
    "user_visit_action": "unix_date(try_cast(action_date AS date))",
}


def backfill(job: StreamJob, data_dir: str) -> DataFrame:
    """Stream logs directly from `data_dir` through a job that has not run before, and return its result.

    Files are read in arbitrary order, so jobs that set `needs_arrival_order` are not supported.
    """
    if job.needs_arrival_order:
        raise ValueError(f"{type(job).__name__} has to be replayed in order of arrival")
    _require_no_checkpoints(job)
    streams = [
        stream_stored_table(job.spark, data_dir, table, MAX_BYTES_PER_BATCH)
        for table in job.inputs
    ]
    job.run(*streams, trigger=AVAILABLE_NOW_TRIGGER)
    return job.result()


def replay(job: StreamJob, *logs: DataFrame, batches: int | None = None) -> DataFrame:
    """Deliver the logs to a job that has not run before, in order of arrival, and return its result.

    The rows are copied, unchanged, into `batches` stretches of about equal size, and each is one batch.
    """
    _require_no_checkpoints(job)
    if batches is None:
        batches = max(
            MIN_BATCHES,
            math.ceil(max(log_df.count() for log_df in logs) / MAX_ROWS_PER_BATCH),
        )
    staging_dirs = [
        Folder(job.spark, scratch_folder(job.spark, "replay")) for _ in logs
    ]
    streams = []
    for table, log_df, staging_dir in zip(job.inputs, logs, staging_dirs, strict=True):
        _assign_replay_batches(
            log_df, _ARRIVAL_EXPRESSIONS[table], batches
        ).write.parquet(f"{staging_dir.path}/waiting", partitionBy="stretch")
        staging_dir.make("delivered")
        streams.append(
            read_table_stream(job.spark, f"{staging_dir.path}/delivered", table)
        )

    with running(job.start(*streams, trigger=None)) as queries:
        for batch_index in range(batches):
            for staging_dir in staging_dirs:
                if staging_dir.has(f"waiting/stretch={batch_index}"):
                    staging_dir.move(
                        f"waiting/stretch={batch_index}", f"delivered/{batch_index}"
                    )
            # Wait twice: the first call may return based on a file listing that started before the move.
            for query in 2 * queries:
                query.processAllAvailable()
    return job.result()


def _require_no_checkpoints(job: StreamJob) -> None:
    if Folder(job.spark, job.folder).has("checkpoints"):
        raise ValueError(
            f"{job.folder} holds an earlier run, to which a replay would add every row again"
        )


def _assign_replay_batches(
    log_df: DataFrame, arrival_expr: str, batches: int
) -> DataFrame:
    percentiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = log_df.agg(
        percentile_approx(expr(arrival_expr), percentiles, 100 * batches)
    ).first()[0] or [0]
    exceeded_bounds = F.filter(
        lit(upper_bounds[:-1]).cast("array<long>"), lambda bound: bound < col("stretch")
    )
    return log_df.withColumn("stretch", expr(arrival_expr)).withColumn(
        "stretch", size(exceeded_bounds)
    )
