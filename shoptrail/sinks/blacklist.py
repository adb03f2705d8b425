"""Persistent blacklist of banned users."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, when

from shoptrail.sinks.incremental import AppendTable
from shoptrail.workspace import Folder, cached

Version = Mapping[str, int]


class Blacklist:
    """An append-only, deduplicated set of banned users.

    Jobs and operators can write to a shared blacklist concurrently, as long as each uses a unique
    `writer` name: every writer appends to its own table, and reads union all of them.
    """

    def __init__(self, spark: SparkSession, path: str, writer: str = "manual"):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._own = self._table(writer)

    def read(self) -> DataFrame:
        """Return all bans as `user_id, effective_from`.

        A ban applies to clicks arriving at or after `effective_from`, or to all clicks if it is null.
        """
        return self.added_since({})

    def users(self) -> DataFrame:
        return self.read().select("user_id")

    def version(self) -> Version:
        """Return the latest batch id per writer, which changes whenever users are added.

        An empty mapping represents the initial state.
        """
        return {
            writer: self._table(writer).last_batch() for writer in self._folder.names()
        }

    def added_since(self, version: Version) -> DataFrame:
        ban_dfs = [
            self._table(writer).since(version.get(writer, -1))
            for writer in self._folder.names()
        ]
        if len(ban_dfs) > 1:
            return _earliest_bans(reduce(DataFrame.union, ban_dfs))
        return ban_dfs[0] if ban_dfs else self._own.read()

    def add(self, bans: DataFrame) -> int:
        """Add users who are not already banned and return their count. `effective_from` is optional."""
        if "effective_from" not in bans.columns:
            bans = bans.withColumn("effective_from", lit(None).cast("timestamp"))
        with cached(
            _earliest_bans(bans).join(self.users(), "user_id", "left_anti")
        ) as new_bans:
            added_count = new_bans.count()
            if added_count:
                self._own.commit(new_bans, self._own.last_batch() + 1)
        return added_count

    def _table(self, writer: str) -> AppendTable:
        return AppendTable(
            self._spark,
            f"{self._folder.path}/{writer}",
            "user_id string",
            "effective_from timestamp",
        )


def _earliest_bans(bans: DataFrame) -> DataFrame:
    earliest = when(every(col("effective_from").isNotNull()), F.min("effective_from"))
    return bans.groupBy("user_id").agg(earliest.alias("effective_from"))
