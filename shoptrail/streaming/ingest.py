"""Jobs that ingest streaming records into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    timestamp_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.analytics.attribution import join_clicks_to_orders, get_order_events
from shoptrail.functions.times import MINUTE, day_of, period_index
from shoptrail.sinks.incremental import AppendTable
from shoptrail.sources.actions import normalize_actions
from shoptrail.sources.messages import (
    CLICK_KEY_COLUMNS,
    CLICK_SCHEMA,
    REJECT_SCHEMA,
    classify_records,
)
from shoptrail.streaming.job import DerivedStreamJob, StreamJob
from shoptrail.workspace import cached


class IngestClicks(StreamJob):
    """Write every click exactly once to a typed Parquet table for downstream batch jobs.

    A single pass writes clicks to `messages/status=click` and all other messages to `messages/status=rejected`.
    """

    inputs = ("ads_log",)

    def writers(self, records: DataFrame) -> dict[str, DataStreamWriter]:
        writer = (
            classify_records(records)
            .writeStream.format("parquet")
            .partitionBy("status")
        )
        return {"messages": writer.option("path", self.path("messages"))}

    def result(self) -> DataFrame:
        return self._stored("click", CLICK_SCHEMA)

    def rejects(self) -> DataFrame:
        return self._stored("rejected", REJECT_SCHEMA)

    def _stored(self, status: str, schema: str) -> DataFrame:
        messages = self.spark.read.schema(f"{schema}, status string").parquet(
            self.path("messages")
        )
        return messages.filter(col("status") == status).drop("status")


class DedupClicks(DerivedStreamJob):
    """Deduplicate and store clicks, regardless of how late a duplicate arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        value_schema = "area string, city string, user_id string, ad_id string"
        self.clicks = AppendTable(
            spark, self.path("clicks"), "clicked_at timestamp", value_schema
        )

    def derive(self, clicks: DataFrame) -> dict[str, DataFrame]:
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. In a streaming query,
        # current_timestamp is the batch's recorded start time, so a click is new if it has appeared in only one batch.
        unique_clicks = (
            clicks.withColumn("batch_time", current_timestamp())
            .groupBy(*CLICK_KEY_COLUMNS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )
        return {"clicks": unique_clicks.filter("is_new")}

    def update(self, clicks: DataFrame, batch_id: int) -> None:
        self.clicks.commit(clicks, batch_id)

    def result(self) -> DataFrame:
        return self.clicks.read()


class ClickConversions(DerivedStreamJob):
    """Join the click and action streams and store each order placed within a click's attribution window.

    Either side may arrive first or arbitrarily late, so both are stored once, indexed by user and time bucket.
    Each batch looks up the matching and adjacent buckets for its own rows.
    """

    inputs = ("ads_log", "user_visit_action")

    def __init__(
        self, spark: SparkSession, folder: str, within_seconds: int = 30 * MINUTE
    ):
        super().__init__(spark, folder)
        self.within_seconds = within_seconds
        key_schema = "day date, user_id string, bucket long"
        index = "user_id, bucket"
        click_schema = "record_id long, ad_id string, clicked_at timestamp"
        order_schema = "ordered_at timestamp"
        self.clicks = AppendTable(
            spark, self.path("clicks"), key_schema, click_schema, index=index
        )
        self.orders = AppendTable(
            spark, self.path("orders"), f"{key_schema}, {order_schema}", index=index
        )
        conversion_schema = (
            f"ad_id string, user_id string, clicked_at timestamp, {order_schema}"
        )
        self.conversions = AppendTable(
            spark, self.path("conversions"), "record_id long", conversion_schema
        )

    def derive(self, clicks: DataFrame, raw_actions: DataFrame) -> dict[str, DataFrame]:
        return {
            "clicks": clicks.select("user_id", *self.clicks.values),
            "orders": get_order_events(normalize_actions(raw_actions)),
        }

    def update(self, clicks: DataFrame, orders: DataFrame, batch_id: int) -> None:
        clicks = self._placed(clicks, "clicked_at", 0)
        orders = self._placed(orders.distinct(), "ordered_at", 0)
        with cached(
            orders.join(
                self.orders.lookup(orders, batch_id), orders.columns, "left_anti"
            )
        ) as new_orders:
            key_cols = self.clicks.keys
            order_lookup_keys = (
                self._placed(clicks, "clicked_at", 0, 1).select(*key_cols).distinct()
            )
            click_lookup_keys = (
                self._placed(new_orders, "ordered_at", -1, 0)
                .select(*key_cols)
                .distinct()
            )
            with cached(
                self.orders.lookup(order_lookup_keys, batch_id).unionByName(new_orders)
            ) as candidate_orders:
                new_click_conversions = join_clicks_to_orders(
                    clicks, candidate_orders, self.within_seconds
                )
                prior_clicks = self.clicks.lookup(click_lookup_keys, batch_id)
                prior_click_conversions = join_clicks_to_orders(
                    prior_clicks, new_orders, self.within_seconds
                )
                self.conversions.commit(
                    new_click_conversions.union(prior_click_conversions), batch_id
                )
            self.orders.commit(new_orders, batch_id)
        self.clicks.commit(clicks, batch_id)

    def _placed(self, df: DataFrame, time_col: str, *offsets: int) -> DataFrame:
        """Emit each row once per offset from its own time bucket. `day` is the date on which the bucket starts."""
        buckets = array(
            *(
                period_index(time_col, self.within_seconds) + offset
                for offset in offsets
            )
        )
        bucket_start = timestamp_seconds(col("bucket") * self.within_seconds)
        return df.withColumn("bucket", explode(buckets)).withColumn(
            "day", day_of(bucket_start)
        )

    def result(self) -> DataFrame:
        return self.conversions.read()
