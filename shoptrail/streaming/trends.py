"""Streaming jobs that aggregate clicks over sliding windows."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from shoptrail.analytics.ads import (
    ad_trend,
    count_clicks_by_arrival_slot,
    click_trend,
    sum_clicks,
)
from shoptrail.functions.times import HOUR, MINUTE
from shoptrail.sinks.console import print_lines
from shoptrail.sinks.incremental import TotalsTable, UpsertTable
from shoptrail.streaming.job import FIVE_SECOND_TRIGGER, ClickJob, DerivedStreamJob


def print_chart(chart: DataFrame) -> None:
    string_df = chart.select([col(column).cast("string") for column in chart.columns])
    print_lines(string_df, "window to {window_end}: {bucket_start} {click_count:>9}")


class ClickTrend(ClickJob):
    """Chart the clicks in the latest arrival-time window, bucketed by event time.

    Only one count is stored per arrival slot (one slide interval) and bucket; windows are aggregated on read.
    After each batch, `show` receives the current window's chart, oldest bucket first. With a processing-time
    trigger, it is also called for each idle slide interval, so the chart empties when traffic stops.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = 60,
        slide_seconds: int = 10,
        bucket_seconds: int = 10,
        show: Callable[[DataFrame], object] = print_chart,
    ):
        if window_seconds % slide_seconds:
            raise ValueError("the window must be a whole number of slides")
        super().__init__(spark, folder)
        self.window_seconds = window_seconds
        self.slide_seconds = slide_seconds
        self.bucket_seconds = bucket_seconds
        self.show = show
        key_schema = "slot timestamp, bucket_start timestamp"
        self.slots = TotalsTable(
            spark, self.path("slots"), key_schema, "click_count long"
        )
        self._shown_at = time.monotonic()

    def start(
        self, *streams: DataFrame, trigger: Mapping | None = FIVE_SECOND_TRIGGER
    ) -> list[StreamingQuery]:
        queries = super().start(*streams, trigger=trigger)
        if trigger and "processingTime" in trigger:
            heartbeat_writer = (
                self.spark.readStream.format("rate")
                .load()
                .writeStream.foreachBatch(self._show_if_idle)
            )
            heartbeat_writer = heartbeat_writer.trigger(
                processingTime=f"{self.slide_seconds} seconds"
            )
            queries.append(
                heartbeat_writer.start(checkpointLocation=self.checkpoint("clock"))
            )
        return queries

    def _show_if_idle(self, heartbeat_df: DataFrame, batch_id: int) -> None:
        if time.monotonic() - self._shown_at >= self.slide_seconds:
            self.show(
                self.chart(int(time.time()) // self.slide_seconds * self.slide_seconds)
            )

    def update(self, clicks: DataFrame, batch_id: int) -> None:
        self.slots.commit(
            count_clicks_by_arrival_slot(
                clicks, self.slide_seconds, self.bucket_seconds
            ),
            batch_id,
        )
        latest_slot = (
            self.slots.changes(batch_id).agg(unix_seconds(F.max("slot"))).first()[0]
        )
        if latest_slot is not None:
            self.show(self.chart(latest_slot + self.slide_seconds))
            self._shown_at = time.monotonic()

    def chart(self, end_seconds: int) -> DataFrame:
        """Return click counts per bucket for the window ending at the given epoch second, oldest first."""
        start, end = (
            timestamp_seconds(lit(end_seconds - offset))
            for offset in (self.window_seconds, 0)
        )
        slots = self.slots.read().filter((col("slot") >= start) & (col("slot") < end))
        return sum_clicks(slots, end.alias("window_end"), "bucket_start").orderBy(
            "bucket_start"
        )

    def result(self) -> DataFrame:
        return click_trend(self.slots.read(), self.window_seconds, self.slide_seconds)


class AdTrend(DerivedStreamJob):
    """Count clicks per ad over sliding event-time windows. Late clicks update the windows they belong to."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = HOUR,
        slide_seconds: int = 10 * MINUTE,
    ):
        super().__init__(spark, folder)
        self.window_seconds = window_seconds
        self.slide_seconds = slide_seconds
        value_schema = "click_count long, latest_count long"
        self.trend = UpsertTable(
            spark,
            self.path("trend"),
            "window_end timestamp, ad_id string",
            value_schema,
        )

    def derive(self, clicks: DataFrame) -> dict[str, DataFrame]:
        return {"windows": ad_trend(clicks, self.window_seconds, self.slide_seconds)}

    def update(self, windows: DataFrame, batch_id: int) -> None:
        self.trend.commit(windows, batch_id)

    def result(self) -> DataFrame:
        return self.trend.read()
