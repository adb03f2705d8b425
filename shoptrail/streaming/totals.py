"""Streaming jobs that maintain click totals. Days are based on event time, and banned users are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    hll_sketch_estimate,
    lit,
)

from shoptrail.analytics.ads import (
    AREA_DAY,
    GEO_AD,
    ad_audience,
    count_clicks,
    daily_geo_ad_counts,
    sum_clicks,
)
from shoptrail.analytics.estimates import user_sketch
from shoptrail.analytics.serving import CITY_TOTALS_KEY, field_records, field_sql
from shoptrail.functions.times import HOUR, day_of, add_seconds
from shoptrail.sinks.incremental import (
    AppendTable,
    SnapshotTable,
    TotalsTable,
    UpsertTable,
)
from shoptrail.sinks.keyvalue import ClientFactory, publish_records
from shoptrail.sources.messages import CLICK_SCHEMA
from shoptrail.streaming.job import ClickJob, DerivedStreamJob
from shoptrail.streaming.state import changed_fields
from shoptrail.workspace import cached


class GeoAdCounts(ClickJob):
    """Maintain click counts per day, area, city and ad. Each batch commits a delta, so the query is stateless."""

    def __init__(
        self, spark: SparkSession, folder: str, connect: ClientFactory | None = None
    ):
        super().__init__(spark, folder)
        self.connect = connect
        key_schema = "day date, area string, city string, ad_id string"
        self.totals = TotalsTable(
            spark,
            self.path("geo_totals"),
            key_schema,
            "click_count long",
            index=field_sql(GEO_AD),
        )

    def update(self, clicks: DataFrame, batch_id: int) -> None:
        self.totals.commit(daily_geo_ad_counts(clicks), batch_id)
        if self.connect is not None:
            publish_records(self.changed_records(batch_id), self.connect)

    def changed_records(self, batch_id: int) -> DataFrame:
        return field_records(changed_fields(self.totals, batch_id), CITY_TOTALS_KEY)

    def result(self) -> DataFrame:
        return self.totals.read()


class AdAudience(ClickJob):
    """Maintain click counts per ad, gender and age group, looking up demographics in `users`."""

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder)
        self.users = users
        key_schema = "ad_id string, gender string, age_group string"
        self.totals = TotalsTable(
            spark, self.path("audience"), key_schema, "click_count long"
        )

    def update(self, clicks: DataFrame, batch_id: int) -> None:
        self.totals.commit(ad_audience(clicks, self.users), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class AreaUsers(DerivedStreamJob):
    """Maintain approximate distinct user counts per day and area. State is one small HLL sketch per group."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        value_schema = "click_count long, user_estimate long"
        self.estimates = UpsertTable(
            spark, self.path("area_users"), "day date, area string", value_schema
        )

    def derive(self, clicks: DataFrame) -> dict[str, DataFrame]:
        estimates = clicks.groupBy(*AREA_DAY).agg(
            count("*").alias("click_count"),
            hll_sketch_estimate(user_sketch()).alias("user_estimate"),
        )
        return {"estimates": estimates}

    def update(self, estimates: DataFrame, batch_id: int) -> None:
        self.estimates.commit(estimates, batch_id)

    def result(self) -> DataFrame:
        return self.estimates.read()


class ClosedDayCounts(ClickJob):
    """Publish each day's final click counts per area and ad once, then evict that day's state.

    A day's cutoff is `grace_seconds` after it ends. The day closes when any click arrives at or after the cutoff.
    Clicks that miss their day's cutoff are written to `late_clicks`.
    """

    needs_arrival_order = True

    def __init__(self, spark: SparkSession, folder: str, grace_seconds: int = 2 * HOUR):
        super().__init__(spark, folder)
        self.grace_seconds = grace_seconds
        key_schema = "day date, area string, ad_id string"
        self.closed_days = AppendTable(
            spark, self.path("closed_days"), key_schema, "click_count long"
        )
        self.open_days = SnapshotTable(
            spark, self.path("open_days"), key_schema, "click_count long"
        )
        self.late_clicks = AppendTable(spark, self.path("late_clicks"), CLICK_SCHEMA)
        self.clock = SnapshotTable(spark, self.path("clock"), "first_open_day date")

    def update(self, clicks: DataFrame, batch_id: int) -> None:
        clock_row = self.clock.read(before=batch_id).first()
        previous_watermark = clock_row.first_open_day if clock_row else None
        arrival_watermark = day_of(add_seconds("arrived_at", -self.grace_seconds))
        first_open_day = greatest(arrival_watermark, lit(previous_watermark)).alias(
            "first_open_day"
        )
        keys = self.open_days.keys
        is_late = col("day") < col("first_open_day")

        with cached(count_clicks(clicks, *keys, first_open_day)) as counts:
            watermark, has_late_clicks = counts.agg(
                F.max("first_open_day"), bool_or(is_late)
            ).first()
            if watermark is None:
                return
            if has_late_clicks:
                self.late_clicks.commit(
                    clicks.select("*", first_open_day).filter(is_late), batch_id
                )
            on_time_counts = counts.filter(~is_late).drop("first_open_day")
            totals = sum_clicks(
                on_time_counts.unionByName(self.open_days.read(before=batch_id)), *keys
            )
            self.open_days.commit(totals.filter(col("day") >= watermark), batch_id)
            if watermark != previous_watermark:
                self.closed_days.commit(totals.filter(col("day") < watermark), batch_id)
                self.clock.commit(
                    self.spark.sql("SELECT :day AS first_open_day", {"day": watermark}),
                    batch_id,
                )

    def result(self) -> DataFrame:
        return self.closed_days.read()
