"""Detect bursts of rapid clicks in the ad-click stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, signum, when

from shoptrail.analytics.ads import sum_clicks
from shoptrail.functions.times import DAY, day_of, period_index, add_seconds
from shoptrail.operators.sequences import split_by_key_size
from shoptrail.sinks.incremental import TotalsTable
from shoptrail.sinks.pruning import any_of, within
from shoptrail.streaming.job import ClickJob
from shoptrail.workspace import cached

_BURST_SCHEMA = "user_id string, started_at timestamp, ended_at timestamp"
_SEGMENT_COLUMNS = ("user_id", "ad_id", "started_at", "ended_at", "click_count")


class ClickBursts(ClickJob):
    """Maintain a table of bursts: per-user runs of at least `min_clicks` clicks with no gap above `gap_seconds`.

    Spark's session windows require a watermark, which would drop late clicks. Instead, this job stores every run,
    including short ones, and each batch retracts the affected runs and adds the merged result. A run has one row
    per ad, each carrying the total across ads in `run_clicks` so that scans for bursts can skip short runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 30,
        min_clicks: int = 10,
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        self.min_clicks = min_clicks
        run_key_schema = f"day date, {_BURST_SCHEMA}, ad_id string, run_clicks long"
        self.runs = TotalsTable(
            spark,
            self.path("runs"),
            run_key_schema,
            "click_count long",
            index="user_id",
        )
        self.bursts = TotalsTable(
            spark, self.path("bursts"), _BURST_SCHEMA, "click_count long, ad_count long"
        )

    def update(self, clicks: DataFrame, batch_id: int) -> None:
        clicks = clicks.select("user_id", "ad_id", "day", "clicked_at")
        clicked_at = col("clicked_at")
        segments = clicks.withColumns(
            {"started_at": clicked_at, "ended_at": clicked_at, "click_count": lit(1)}
        )
        with cached(clicks), cached(self._runs_near(segments, batch_id)) as nearby_runs:
            merged_runs = self._merge(
                segments.select(*_SEGMENT_COLUMNS).union(
                    nearby_runs.select(*_SEGMENT_COLUMNS)
                )
            )
            self.runs.commit(
                merged_runs.unionByName(
                    nearby_runs.withColumn("click_count", -col("click_count"))
                ),
                batch_id,
            )

        # `run_clicks` is null for runs written by an earlier version of the job.
        is_burst_candidate = col("run_clicks").isNull() | (
            col("run_clicks") >= self.min_clicks
        )
        sign = signum("click_count").cast("long")
        burst_deltas = (
            self.runs.changes(batch_id)
            .filter(is_burst_candidate)
            .groupBy(*self.bursts.keys, sign)
            .agg(
                F.sum("click_count").alias("click_count"), F.sum(sign).alias("ad_count")
            )
            .filter(F.abs("click_count") >= self.min_clicks)
        )
        self.bursts.commit(burst_deltas, batch_id)

    def _runs_near(self, segments: DataFrame, batch_id: int) -> DataFrame:
        """Return stored runs within `gap_seconds` of the time range covered by the same user's new segments."""

        def build_overlap_predicate(first_day: int, last_day: int) -> str:
            earliest = first_day * DAY - self.gap_seconds
            latest = (last_day + 1) * DAY + self.gap_seconds
            return f"ended_at >= timestamp_seconds({earliest}) AND started_at <= timestamp_seconds({latest})"

        def filter_nearby_runs(runs: DataFrame) -> DataFrame:
            hash_ranges, day_ranges = self.runs.ranges_of(segments)
            runs = runs.filter(within("key_hash", hash_ranges)).filter(
                any_of([build_overlap_predicate(*bounds) for bounds in day_ranges])
            )
            user_spans = (
                segments.groupBy("user_id")
                .agg(*_time_span_aggregates("started_at", "ended_at"))
                .toDF("owner", "first", "last")
            )
            earliest = add_seconds("first", -self.gap_seconds)
            latest = add_seconds("last", self.gap_seconds)
            overlaps = (col("ended_at") >= earliest) & (col("started_at") <= latest)
            return runs.join(
                user_spans, (col("user_id") == col("owner")) & overlaps, "left_semi"
            )

        return self.runs.read(before=batch_id, select_keys=filter_nearby_runs)

    def _merge(self, segments: DataFrame) -> DataFrame:
        """Merge segments (single clicks or stored runs) into one row per run and ad."""
        regular_segments, skewed_segments = split_by_key_size(segments, "user_id")
        runs = _with_burst_totals(
            _merge_segments_per_ad(self._with_run_start(regular_segments))
        )
        return self._into_files(runs).unionByName(self._merge_outsized(skewed_segments))

    def _into_files(self, runs: DataFrame) -> DataFrame:
        """Cluster each day's bursts into few Parquet pages. Rebalancing merges small files and splits large ones."""
        salt = when(col("run_clicks") < self.min_clicks, F.hash("user_id"))
        return (
            runs.withColumn("scatter", salt)
            .hint("rebalance", "day", "scatter")
            .drop("scatter")
        )

    def _merge_outsized(self, segments: DataFrame) -> DataFrame:
        """Merge skewed users' segments, pre-aggregating so window functions see one row per user and time bucket."""
        # Buckets are `gap_seconds` wide, so segments that start in the same bucket always belong to the same run.
        segments = segments.withColumn(
            "cell", period_index("started_at", self.gap_seconds)
        )
        bucket_keys = ["user_id", "cell"]
        click_count = F.sum("click_count").alias("click_count")
        buckets = segments.groupBy(*bucket_keys).agg(
            *_time_span_aggregates("started_at", "ended_at"), click_count
        )
        runs = _with_burst_totals(self._with_run_start(buckets)).drop("click_count")
        return sum_clicks(
            sum_clicks(segments, *bucket_keys, "ad_id").join(runs, bucket_keys),
            *self.runs.keys,
        )

    def _with_run_start(self, segments: DataFrame) -> DataFrame:
        """Set each segment's `started_at` to the start of its run."""
        user_window = Window.partitionBy("user_id").orderBy("started_at")
        max_prior_end = F.max("ended_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_run = col("started_at") <= add_seconds(
            max_prior_end, self.gap_seconds
        )
        return (
            segments.withColumn(
                "opens_at", when(continues_run, None).otherwise(col("started_at"))
            )
            .withColumn("started_at", F.max("opens_at").over(user_window))
            .drop("opens_at")
        )

    def result(self) -> DataFrame:
        return self.bursts.read()


def _time_span_aggregates(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("started_at"), F.max(end_col).alias("ended_at")]


def _merge_segments_per_ad(segments: DataFrame) -> DataFrame:
    """Return the last segment per run and ad, with `click_count` summed over the group."""
    # A running sum shares its sort with `_with_burst_totals` and avoids a separate hash aggregation.
    ad_window = Window.partitionBy("user_id", "started_at", "ad_id").orderBy("ended_at")
    running_total = F.sum("click_count").over(ad_window)
    is_last = lead("ended_at").over(ad_window).isNull()
    return (
        segments.withColumns({"click_count": running_total, "is_last": is_last})
        .filter("is_last")
        .drop("is_last")
    )


def _with_burst_totals(segments: DataFrame) -> DataFrame:
    """Add the run's `ended_at`, last `day` and `run_clicks`. `started_at` must already be the start of the run."""
    run_window = Window.partitionBy("user_id", "started_at")
    totals = {
        "ended_at": F.max("ended_at").over(run_window),
        "run_clicks": F.sum("click_count").over(run_window),
    }
    return segments.withColumns(totals).withColumn("day", day_of("ended_at"))
