"""Streaming jobs that maintain top-N rankings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, inline, sort_array, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shoptrail.analytics.ads import AREA_DAY, ad_counts_json, count_clicks, sum_clicks
from shoptrail.analytics.bans import BAN_THRESHOLD
from shoptrail.analytics.categories import COUNTED_ACTION_KINDS, category_metrics
from shoptrail.analytics.serving import top_ad_records
from shoptrail.functions.times import HOUR, period_start
from shoptrail.operators.ranking import top_n
from shoptrail.sinks.incremental import TotalsTable, UpsertTable
from shoptrail.sinks.keyvalue import ClientFactory, publish_records
from shoptrail.sources.actions import normalize_actions, filter_timed_actions
from shoptrail.streaming.bans import BanningJob
from shoptrail.streaming.job import DerivedStreamJob, StreamJob
from shoptrail.streaming.state import running_daily_counts
from shoptrail.workspace import cached

_AREA_DAY_KEYS = "day date, area string"


class Leaderboard:
    """A table of the top `n` items per group, ordered by `count_cols` descending, then `item_col` as a string.

    Each group is stored as one row with its ranking in the `entries` array, so an upsert also removes items
    that left the top `n`. `renderings` defines additional string columns derived from `entries`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_schema: str,
        item_col: str,
        count_cols: Sequence[str],
        n: int,
        renderings: Mapping[str, Column] | None = None,
    ):
        self.item = item_col
        self.counts = list(count_cols)
        self.n = n
        self.renderings = dict(renderings or {})
        entry_schema = ", ".join(
            [
                "rank: int",
                f"{item_col}: string",
                *(f"{name}: long" for name in count_cols),
            ]
        )
        value_schema = ", ".join(
            [
                f"entries array<struct<{entry_schema}>>",
                *(f"{name} string" for name in self.renderings),
            ]
        )
        self.table = UpsertTable(
            spark,
            path,
            group_schema,
            value_schema,
            index=", ".join(StructType.fromDDL(group_schema).names),
        )

    def raise_totals(self, totals: DataFrame, batch_id: int) -> None:
        """Update the rankings with the new totals of items whose counts increased.

        An unchanged item cannot move up, so only the updated and currently ranked items need to be compared.
        """
        group_keys = self.table.keys
        stored_df = self._unpack(
            self.table.lookup(totals.select(*group_keys), before=batch_id)
        ).drop("rank")
        max_counts = [F.max(name).alias(name) for name in self.counts]
        self._commit(
            self._pack(
                totals.unionByName(stored_df)
                .groupBy(*group_keys, self.item)
                .agg(*max_counts)
            ),
            batch_id,
        )

    def replace(self, groups: DataFrame, totals: DataFrame, batch_id: int) -> None:
        """Recompute the given groups' rankings from their full totals. Groups without totals get null `entries`."""
        self._commit(
            groups.distinct().join(self._pack(totals), self.table.keys, "left"),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per group and ranked item, with its counts and `rank`."""
        return self._unpack(self.table.read())

    def _commit(self, rankings: DataFrame, batch_id: int) -> None:
        self.table.commit(rankings.withColumns(self.renderings), batch_id)

    def _pack(self, totals: DataFrame) -> DataFrame:
        ranked_df = top_n(
            totals, self.table.keys, [*map(desc, self.counts), self.item], self.n
        )
        entries = sort_array(collect_list(struct("rank", self.item, *self.counts)))
        return ranked_df.groupBy(*self.table.keys).agg(entries.alias("entries"))

    def _unpack(self, rankings: DataFrame) -> DataFrame:
        group_keys = self.table.keys
        return rankings.select(*group_keys, inline("entries")).select(
            *group_keys, self.item, *self.counts, "rank"
        )


class AreaTopAds(DerivedStreamJob):
    """Maintain the `n` most clicked ads per area and day as JSON. See `running_daily_counts` for `lateness`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int = 3,
        lateness: str | None = None,
        connect: ClientFactory | None = None,
    ):
        super().__init__(spark, folder)
        self.lateness = lateness
        self.connect = connect
        json_columns = {"top_ads_json": ad_counts_json(col("entries"))}
        self.top = Leaderboard(
            spark,
            self.path("top_ads"),
            _AREA_DAY_KEYS,
            "ad_id",
            ["click_count"],
            n,
            json_columns,
        )

    def derive(self, clicks: DataFrame) -> dict[str, DataFrame]:
        return {
            "ad_totals": running_daily_counts(clicks, ["area", "ad_id"], self.lateness)
        }

    def update(self, ad_totals: DataFrame, batch_id: int) -> None:
        self.top.raise_totals(ad_totals, batch_id)
        if self.connect is not None:
            publish_records(self.changed_records(batch_id), self.connect)

    def changed_records(self, batch_id: int) -> DataFrame:
        return top_ad_records(self.top.table.changes(batch_id))

    def result(self) -> DataFrame:
        return self.top.table.read().drop("entries")


class HourlyTopCategories(StreamJob):
    """Maintain the top `k` categories per hour of the action log. Late rows count toward their event-time hour."""

    inputs = ("user_visit_action",)

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        super().__init__(spark, folder)
        count_cols = [f"{kind}_count" for kind in COUNTED_ACTION_KINDS]
        self.top = Leaderboard(
            spark,
            self.path("top_categories"),
            "hour_start timestamp",
            "category_id",
            count_cols,
            k,
        )

    def writers(self, raw_actions: DataFrame) -> dict[str, DataStreamWriter]:
        hour_start = period_start("action_time", HOUR).alias("hour_start")
        metrics = category_metrics(
            filter_timed_actions(normalize_actions(raw_actions)), per=[hour_start]
        )
        return {
            "actions": metrics.writeStream.outputMode("update").foreachBatch(
                self.update
            )
        }

    def update(self, totals: DataFrame, batch_id: int) -> None:
        with cached(totals):
            # Force evaluation so Spark commits its state store, even if this batch's rankings are already stored.
            totals.count()
            self.top.raise_totals(totals, batch_id)

    def result(self) -> DataFrame:
        return self.top.read()


class CleanTopAds(BanningJob, DerivedStreamJob):
    """Maintain each area's daily top ads, excluding all clicks by banned users, even those before the ban."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = BAN_THRESHOLD,
        blacklist_path: str | None = None,
        n: int = 3,
        connect: ClientFactory | None = None,
    ):
        super().__init__(spark, folder, threshold, blacklist_path, connect)
        user_key_schema = f"user_id string, {_AREA_DAY_KEYS}, ad_id string"
        ad_key_schema = f"{_AREA_DAY_KEYS}, ad_id string"
        # The `per_user` commit note records the blacklist version up to which clicks have been retracted.
        self.per_user = TotalsTable(
            spark,
            self.path("user_totals"),
            user_key_schema,
            "click_count long",
            index="user_id",
        )
        self.per_ad = TotalsTable(
            spark,
            self.path("ad_totals"),
            ad_key_schema,
            "click_count long",
            index="area",
        )
        self.top = Leaderboard(
            spark, self.path("top_ads"), _AREA_DAY_KEYS, "ad_id", ["click_count"], n
        )

    def derive(self, clicks: DataFrame) -> dict[str, DataFrame]:
        return {
            "clicks": clicks.select(*self.per_user.keys),
            "offences": self.offences(clicks),
        }

    def update(self, clicks: DataFrame, offences: DataFrame, batch_id: int) -> None:
        # Each step reads the previous step's committed output, so the batch can resume after any step.
        if not self.per_user.has_batch(batch_id):
            if offences.count():
                self.blacklist.add(offences)
            self.exchange_bans()
            self._count_and_withdraw(
                count_clicks(clicks, *self.per_user.keys), batch_id
            )
        self.per_ad.commit(
            sum_clicks(self.per_user.changes(batch_id), *self.per_ad.keys), batch_id
        )
        changed_groups = self.per_ad.changes(batch_id).select(*AREA_DAY)
        self.top.replace(changed_groups, self.per_ad.lookup(changed_groups), batch_id)

    def _count_and_withdraw(self, counts: DataFrame, batch_id: int) -> None:
        blacklist_version = self.blacklist.version()
        applied_version = self.per_user.note()
        deltas = counts.join(self.blacklist.users(), "user_id", "left_anti")
        if blacklist_version != applied_version:
            retractions = self.per_user.lookup(
                self.blacklist.added_since(applied_version).select("user_id")
            )
            deltas = deltas.unionByName(
                retractions.withColumn("click_count", -col("click_count"))
            )
        self.per_user.commit(deltas, batch_id, blacklist_version)

    def result(self) -> DataFrame:
        return self.top.read()
