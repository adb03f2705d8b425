"""Run the ad jobs in a single streaming query on the topic and serve their results from a key-value store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics.ads import GEO_AD, daily_area_ad_counts
from shoptrail.analytics.bans import BAN_THRESHOLD
from shoptrail.analytics.serving import blacklist_records
from shoptrail.sinks.incremental import TotalsTable, UpsertTable
from shoptrail.sinks.keyvalue import ClientFactory, publish_records
from shoptrail.streaming.bans import BanningJob, BlacklistCounters
from shoptrail.streaming.rankings import AreaTopAds
from shoptrail.streaming.state import changed_totals
from shoptrail.streaming.totals import GeoAdCounts
from shoptrail.workspace import cached


class LiveServing(BanningJob):
    """Maintain the blacklist, user counters, city totals and top ads as key-value records.

    Each batch's changed records are upserted into `served`, then published through `connect` if provided.
    `result` returns all records, so `publish_records(job.result(), connect)` rebuilds the store after data loss.

    Serving already reads the stored totals, so they are not duplicated in Spark's state store.
    """

    needs_arrival_order = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = BAN_THRESHOLD,
        blacklist_path: str | None = None,
        connect: ClientFactory | None = None,
    ):
        super().__init__(spark, folder, threshold, blacklist_path, connect)
        self.bans = BlacklistCounters(spark, folder, threshold, blacklist_path)
        self.geo = GeoAdCounts(spark, folder)
        self.top_ads = AreaTopAds(spark, folder)
        key_schema = "day date, area string, ad_id string"
        self.ad_totals = TotalsTable(
            spark,
            self.path("ad_totals"),
            key_schema,
            "click_count long",
            index="area, ad_id",
        )
        # The commit note records which blacklist version this table contains.
        self.served = UpsertTable(
            spark, self.path("served"), "store_key string, field string", "value string"
        )

    def update(self, clicks: DataFrame, batch_id: int) -> None:
        self.exchange_bans()
        if not self.served.has_batch(batch_id):
            with cached(
                clicks.select("arrived_at", "user_id", *GEO_AD)
            ) as parsed_clicks:
                self.bans.count(parsed_clicks, batch_id)
                self.geo.update(parsed_clicks, batch_id)
            self._rank_ads(batch_id)
            blacklist_version = self.blacklist.version()
            changes = [
                job.changed_records(batch_id)
                for job in (self.bans, self.geo, self.top_ads)
            ]
            if blacklist_version != self.served.note():
                changes.append(
                    blacklist_records(self.blacklist.added_since(self.served.note()))
                )
            self.served.commit(
                reduce(DataFrame.union, changes), batch_id, blacklist_version
            )
        if self.connect is not None:
            publish_records(self.served.changes(batch_id), self.connect)

    def _rank_ads(self, batch_id: int) -> None:
        self.ad_totals.commit(
            daily_area_ad_counts(self.geo.totals.changes(batch_id)), batch_id
        )
        counts = self.ad_totals.uncombined(self.ad_totals.changes(batch_id))
        with cached(
            changed_totals(counts, batch_id, *self.ad_totals.keys)
        ) as updated_totals:
            self.top_ads.update(updated_totals, batch_id)

    def result(self) -> DataFrame:
        return self.served.read()
