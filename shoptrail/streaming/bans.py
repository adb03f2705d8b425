"""Streaming jobs that ban users who reach the daily click threshold."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from shoptrail.analytics.ads import USER_AD, count_clicks
from shoptrail.analytics.bans import BAN_THRESHOLD, flag_banned
from shoptrail.analytics.serving import (
    BLACKLIST_KEY,
    USER_COUNTERS_KEY,
    blacklist_records,
    field_records,
    field_sql,
)
from shoptrail.functions.times import period_start, add_seconds
from shoptrail.operators.joins import fits_broadcast
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sinks.incremental import SnapshotTable, TotalsTable, UpsertTable
from shoptrail.sinks.keyvalue import (
    ClientFactory,
    publish_records,
    read_set_members,
    get_set_size,
)
from shoptrail.streaming.job import ClickJob, DerivedStreamJob
from shoptrail.streaming.state import (
    changed_fields,
    changed_totals,
    running_daily_counts,
)
from shoptrail.workspace import cached

_COUNTER_KEYS = "day date, ad_id string, user_id string"


class BanningJob(ClickJob):
    """Base class for jobs that write to a blacklist, either their own or a shared one at `blacklist_path`.

    If `connect` is set, the job also syncs the blacklist to a key-value store and imports bans added there externally.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = BAN_THRESHOLD,
        blacklist_path: str | None = None,
        connect: ClientFactory | None = None,
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.connect = connect
        writer_id = f"job_{uuid.uuid5(uuid.NAMESPACE_URL, self.folder).hex}"
        self.blacklist = Blacklist(
            spark, blacklist_path or self.path("blacklist"), writer_id
        )
        # The commit metadata records the blacklist version and size last published to the key-value store.
        self._sent = SnapshotTable(spark, self.path("sent_bans"), "user_id string")

    def offences(self, clicks: DataFrame, lateness: str | None = None) -> DataFrame:
        """Return a stream of click counts per day, ad and user that are at or above the threshold.

        All counts are kept in Spark's state store, so each batch only accesses its own keys.
        """
        counts = running_daily_counts(clicks, ["ad_id", "user_id"], lateness)
        return counts.filter(col("click_count") >= self.threshold)

    def exchange_bans(self) -> None:
        """Publish new bans to the key-value store and import any that exist only there."""
        if self.connect is None:
            return
        last_sync = {"version": {}, "size": 0} | self._sent.note()
        version = self.blacklist.version()
        if version != last_sync["version"]:
            size = self.blacklist.users().count()
            new_bans = self.blacklist.added_since(last_sync["version"])
            publish_records(blacklist_records(new_bans), self.connect)
            self._sent.commit(
                new_bans,
                self._sent.last_batch() + 1,
                last_sync := {"version": version, "size": size},
            )
        if get_set_size(self.connect, BLACKLIST_KEY) != last_sync["size"]:
            self.blacklist.add(
                read_set_members(self.spark, self.connect, BLACKLIST_KEY).toDF(
                    "user_id"
                )
            )


class BlacklistMonitor(BanningJob, DerivedStreamJob):
    """Ban users who reach the threshold, keeping click counts in Spark's state store.

    Only counts at or above the threshold are written to `evidence`. See `running_daily_counts` for `lateness`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = BAN_THRESHOLD,
        blacklist_path: str | None = None,
        lateness: str | None = None,
        connect: ClientFactory | None = None,
    ):
        super().__init__(spark, folder, threshold, blacklist_path, connect)
        self.lateness = lateness
        self.evidence = UpsertTable(
            spark, self.path("offences"), _COUNTER_KEYS, "click_count long"
        )

    def derive(self, clicks: DataFrame) -> dict[str, DataFrame]:
        return {"offences": self.offences(clicks, self.lateness)}

    def update(self, offences: DataFrame, batch_id: int) -> None:
        if offences.count():
            self.evidence.commit(offences, batch_id)
            self.blacklist.add(offences)
        self.exchange_bans()

    def result(self) -> DataFrame:
        return self.blacklist.users()


class BlacklistCounters(BanningJob):
    """Maintain queryable counters per day, ad and user; ban users at the threshold and stop counting their clicks.

    A ban takes effect at the end of the arrival-time interval in which it was triggered. Using arrival time
    rather than batch boundaries gives the same counters whether the job is caught up or processing a backlog.

    Every click counts until the user is banned, so bans can be derived from the stored counters without Spark
    state. Each batch reads only the counters for its own days, pruned to the pages that may contain its keys.
    """

    needs_arrival_order = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = BAN_THRESHOLD,
        blacklist_path: str | None = None,
        interval_seconds: int = 5,
        connect: ClientFactory | None = None,
    ):
        super().__init__(spark, folder, threshold, blacklist_path, connect)
        self.interval_seconds = interval_seconds
        self.counters = TotalsTable(
            spark,
            self.path("counters"),
            keys=_COUNTER_KEYS,
            values="click_count long, effective_from timestamp",
            merge={"effective_from": F.min},
            index=field_sql(USER_AD),
        )

    def update(self, clicks: DataFrame, batch_id: int) -> None:
        self.exchange_bans()
        with cached(clicks.select(*USER_AD, "arrived_at")) as cached_clicks:
            self.count(cached_clicks, batch_id)
        self.exchange_bans()
        if self.connect is not None:
            publish_records(self.changed_records(batch_id), self.connect)

    def count(self, clicks: DataFrame, batch_id: int) -> None:
        with cached(self.stored_offences(clicks, batch_id)) as offences:
            self._count_until_bans(clicks, offences, batch_id)

    def _count_until_bans(
        self, clicks: DataFrame, offences: DataFrame, batch_id: int
    ) -> None:
        interval_start = period_start("arrived_at", self.interval_seconds).alias(
            "interval_start"
        )
        allowed_clicks = _filter_pre_ban_arrivals(
            clicks.select(*USER_AD, interval_start), self.blacklist.read()
        )
        if not offences.count():
            self.counters.commit(
                count_clicks(allowed_clicks, *USER_AD).withColumn(
                    "effective_from", lit(None)
                ),
                batch_id,
            )
            return
        # Offences are usually few, and new bans never outnumber them. Broadcasting both shuffles the batch only once.
        join_hint = "broadcast" if fits_broadcast(offences) else "merge"
        new_bans = self._earned_bans(allowed_clicks, offences.hint(join_hint))
        clicks_with_bans = allowed_clicks.join(
            new_bans.hint(join_hint), "user_id", "left"
        )
        pre_ban_clicks = clicks_with_bans.filter(
            "effective_from IS NULL OR interval_start < effective_from"
        )
        self.counters.commit(
            count_clicks(pre_ban_clicks, *USER_AD, "effective_from"), batch_id
        )
        # Bans are committed with the counters first, so none are lost if the job stops between the two writes.
        self.blacklist.add(
            self.counters.changes(batch_id).dropna(subset="effective_from")
        )

    def changed_records(self, batch_id: int) -> DataFrame:
        return field_records(changed_fields(self.counters, batch_id), USER_COUNTERS_KEY)

    def stored_offences(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Compute a batch's `offences` using previously committed counters instead of the state store."""
        new_counts = clicks.select(
            *USER_AD, lit(1).alias("click_count"), lit(batch_id).alias("batch_id")
        )
        prior_counts = self.counters.uncombined(new_counts, before=batch_id).select(
            *new_counts.columns
        )
        return changed_totals(
            new_counts.union(prior_counts), batch_id, *USER_AD
        ).filter(col("click_count") >= self.threshold)

    def _earned_bans(self, allowed_clicks: DataFrame, offences: DataFrame) -> DataFrame:
        """Derive bans by working back from each offence's total to the first arrival interval to reach the threshold."""
        latest_first = Window.partitionBy(*USER_AD).orderBy(desc("interval_start"))
        later_click_count = F.sum("click_count").over(latest_first) - col("click_count")
        offending_clicks = allowed_clicks.join(
            offences.withColumnRenamed("click_count", "total"), list(USER_AD)
        )
        return (
            count_clicks(offending_clicks, *USER_AD, "total", "interval_start")
            .withColumn("running", col("total") - later_click_count)
            .filter(col("running") >= self.threshold)
            .groupBy("user_id")
            .agg(
                add_seconds(F.min("interval_start"), self.interval_seconds).alias(
                    "effective_from"
                )
            )
        )

    def result(self) -> DataFrame:
        return flag_banned(
            self.counters.read().drop("effective_from"),
            self.blacklist.users(),
            "banned",
        )


def _filter_pre_ban_arrivals(clicks: DataFrame, bans: DataFrame) -> DataFrame:
    ban_condition = "user_id = banned_id AND (effective_from IS NULL OR effective_from <= interval_start)"
    return clicks.join(
        bans.withColumnRenamed("user_id", "banned_id"), expr(ban_condition), "left_anti"
    )
