"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from threading import Lock
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.session import STREAM_SETTINGS, get_unset_settings
from shoptrail.sinks.incremental import AppendTable
from shoptrail.sources.messages import parse_ad_clicks, rejected_messages
from shoptrail.workspace import cached, session_settings, hash_repartition

FIVE_SECOND_TRIGGER = MappingProxyType({"processingTime": "5 seconds"})
AVAILABLE_NOW_TRIGGER = MappingProxyType({"availableNow": True})

_start_lock = Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoints and tables in one directory.

    When restarted on the same directory, a job resumes from its checkpoints without losing or double-counting records.
    Any process can instantiate the job on that directory and call `result` while it is running.
    """

    inputs: tuple[str, ...]
    """Names of the input tables, in the order their streams are passed to `start`."""

    needs_arrival_order = False
    """Whether the result depends on batches being processed in record arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def start(
        self, *streams: DataFrame, trigger: Mapping | None = FIVE_SECOND_TRIGGER
    ) -> list[StreamingQuery]:
        """Start the job's queries. `trigger` holds optional keyword arguments for `DataStreamWriter.trigger`.

        The queries use the RocksDB state store unless the session is configured otherwise.
        """
        writers = self.writers(*streams)
        # Each query copies the session config on start, so the original settings can be restored afterwards.
        with _start_lock, session_settings(
            self.spark, get_unset_settings(self.spark, STREAM_SETTINGS)
        ):
            return [
                (writer.trigger(**trigger) if trigger else writer).start(
                    checkpointLocation=self.checkpoint(name)
                )
                for name, writer in writers.items()
            ]

    def checkpoint(self, name: str) -> str:
        return self.path(f"checkpoints/{name}")

    def run(self, *streams: DataFrame, trigger: Mapping = FIVE_SECOND_TRIGGER) -> None:
        """Run until all queries terminate. If one fails, stop the others and raise its error."""
        with running(self.start(*streams, trigger=trigger)) as queries:
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""


@contextmanager
def running(queries: list[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the queries and stop them on exit, even if the block raises."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def share_source_scan(stream: DataFrame) -> DataFrame:
    """Return the same rows with a plan that lets multiple query branches share one source scan.

    The branches reuse one shuffle exchange. The generator after it blocks predicate pushdown, which would
    otherwise make the exchange differ between branches.
    """
    return hash_repartition(stream).select(inline(array(struct("*"))))


def multiplex(**streams: DataFrame) -> DataFrame:
    """Union named streams so that one query processes them all from the same offsets. See `demultiplex`."""
    tagged_streams = [
        df.select(struct("*").alias(name)) for name, df in streams.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_streams
    )


def demultiplex(batch_df: DataFrame, name: str) -> DataFrame:
    """Extract the named stream's rows from a multiplexed batch."""
    return batch_df.filter(col(name).isNotNull()).select(f"{name}.*")


class ClickJob(StreamJob):
    """Base class for jobs that read the ad-click topic once, in a single query. Invalid messages are quarantined."""

    inputs = ("ads_log",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        value_schema = (
            "arrived_at timestamp, message string, field_count int, reason string"
        )
        self._rejects = AppendTable(
            spark, self.path("rejects"), "record_id long", value_schema
        )

    @abstractmethod
    def update(self, clicks: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's changes. Must be idempotent for a given `batch_id`."""

    def writers(self, records: DataFrame) -> dict[str, DataStreamWriter]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self._rejects.commit(rejected_messages(batch_df), batch_id)
                self.update(parse_ad_clicks(batch_df), batch_id)

        return {"clicks": records.writeStream.foreachBatch(process_batch)}

    def rejects(self) -> DataFrame:
        """Return the messages rejected so far, with their rejection reasons."""
        return self._rejects.read()


class DerivedStreamJob(ClickJob):
    """Base class for jobs that process streams derived from clicks, such as stateful aggregations."""

    @abstractmethod
    def derive(
        self, clicks: DataFrame, *other_streams: DataFrame
    ) -> dict[str, DataFrame]:
        """Return the derived streams, keyed by `update` parameter name. Aggregations emit only updated rows."""

    def writers(
        self, records: DataFrame, *other_streams: DataFrame
    ) -> dict[str, DataStreamWriter]:
        records = share_source_scan(records)
        derived_streams = self.derive(parse_ad_clicks(records), *other_streams)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                if self._rejects.has_batch(batch_id):
                    # Force evaluation on replay: Spark only commits its state store when the batch is executed.
                    batch_df.count()
                self._rejects.commit(demultiplex(batch_df, "rejects"), batch_id)
                self.update(
                    **{name: demultiplex(batch_df, name) for name in derived_streams},
                    batch_id=batch_id,
                )

        multiplexed = multiplex(**derived_streams, rejects=rejected_messages(records))
        return {
            "clicks": multiplexed.writeStream.outputMode("update").foreachBatch(
                process_batch
            )
        }
