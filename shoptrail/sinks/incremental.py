"""Incrementally updated, merge-on-read Parquet tables that support concurrent readers.

Plain Parquet has no upsert, so each batch writes its changes once to its own delta directory, and readers
merge the directories with a `groupBy`. A directory is committed once its marker file exists, which makes
commits atomic and idempotent. Consecutive small directories are compacted into one, keeping their number
logarithmic in the number of batches. A table supports only one writer at a time.

A table with an *index* is sorted by a hash of that expression and written in small pages. A lookup then
reads about one page per key and directory, regardless of the size of the history.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by
from pyspark.sql.types import StructType

from shoptrail.sinks.pruning import KeyRanges, compute_key_ranges, within
from shoptrail.workspace import Folder

COMPACTION_INTERVAL = 16
READER_GRACE_SECONDS = 15 * 60
PAGE_ROWS = 256

_INDEXED_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": str(PAGE_ROWS),
    "parquet.block.size": str(16 * 2**20),
}


class _Part(NamedTuple):
    """A directory containing batches `first` through `last`, at compaction level `level`."""

    first: int
    last: int
    level: int = 0

    @property
    def name(self) -> str:
        return f"batches_{self.first}_{self.last}_{self.level}"


class AppendTable:
    """An append-only table. `keys` and `values` are DDL schemas, and `index` is a SQL expression over the keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        values: str = "",
        fold_every: int | None = COMPACTION_INTERVAL,
        index: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._fold_every = fold_every
        self._ddl = ", ".join(filter(None, [keys, values]))
        self._fields = StructType.fromDDL(self._ddl)
        self._key_hash = index and f"hash({index})"
        self.keys = StructType.fromDDL(keys).fieldNames()
        self.columns = self._fields.fieldNames()
        self.values = self.columns[len(self.keys) :]
        self._superseded_since: dict[_Part, float | None] = {}

    def has_batch(self, batch_id: int) -> bool:
        return any(part.first <= batch_id <= part.last for part in self._parts())

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids, including every id within a compacted range."""
        return [
            batch_id
            for part in self._parts()
            for batch_id in range(part.first, part.last + 1)
        ]

    def last_batch(self) -> int:
        """Return the highest committed batch id, or -1 if there is none."""
        return max((part.last for part in self._parts()), default=-1)

    def commit(
        self, df: DataFrame, batch_id: int, metadata: Mapping | None = None
    ) -> None:
        """Atomically commit a batch and an optional small `metadata` mapping. No-op if already committed."""
        parts = self._parts()
        if any(part.first <= batch_id <= part.last for part in parts):
            return
        self._tidy(self._fold(parts))
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self._fields
        ]
        batch_df = df.selectExpr(*cast_exprs, f"{batch_id}L AS batch_id")
        self._write(
            self._part_for(batch_id), batch_df, json.dumps(metadata) if metadata else ""
        )

    def note(self) -> dict:
        """Return the latest batch's commit metadata, or an empty dict if there is none."""
        parts = self._parts()
        return json.loads(parts and self._folder.note(parts[-1].name) or "{}")

    def superseded_folders(self) -> list[str]:
        """Return the directories that new readers no longer use.

        Those written by previous runs are not deleted automatically; the table's owner must remove them.
        """
        active_names = {
            part.name
            for before in (None, self.last_batch())
            for part in self._parts(before)
        }
        return [
            f"{self._folder.path}/{name}"
            for name in sorted(set(self._folder.complete_names()) - active_names)
        ]

    def read(
        self,
        before: int | None = None,
        select_keys: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table's current state, or its state before a batch. Key filters are pushed down to the scan.

        `select_keys` filters the stored rows before the merge shuffle and must use only key columns.
        """
        parts = self._parts(before)
        stored_df = self._scan(parts)
        return self._combine(
            select_keys(stored_df) if parts and select_keys else stored_df
        ).select(*self.columns)

    def uncombined(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return unmerged rows with their `batch_id`, pruned by `near`, for callers that do their own aggregation."""
        parts = self._parts(before)
        stored_df = self._scan(parts)
        return (self.near(stored_df, keys_df) if parts else stored_df).select(
            *self.columns, "batch_id"
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by a batch. Any batch but the latest may have been compacted and return no rows."""
        parts = [part for part in self._parts() if part == self._part_for(batch_id)]
        return self._scan(parts).select(*self.columns)

    def since(self, batch_id: int) -> DataFrame:
        """Return the rows committed after the given batch, without merging them."""
        parts = [part for part in self._parts() if part.last > batch_id]
        return (
            self._scan(parts).filter(col("batch_id") > batch_id).select(*self.columns)
        )

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching `keys_df`, which must contain only key columns, including all index columns."""
        return self.read(
            before,
            lambda df: self.near(df, keys_df).join(
                keys_df, keys_df.columns, "left_semi"
            ),
        )

    def near(self, stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Prune stored rows to the index hash and `day` ranges of `keys_df`.

        Intended for use in `select_keys`. The result may include false positives.
        """
        ranges = self.ranges_of(keys_df)
        if "day" in keys_df.columns:
            stored_df = stored_df.filter(
                within("day", ranges.days, "date_from_unix_date")
            )
        return (
            stored_df.filter(within("key_hash", ranges.hashes))
            if self._key_hash
            else stored_df
        )

    def ranges_of(self, keys_df: DataFrame) -> KeyRanges:
        """Compute the `day` and `key_hash` ranges that cover `keys_df`."""
        return compute_key_ranges(keys_df, expr(self._key_hash or "0"))

    def _combine(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def _part_for(self, batch_id: int) -> _Part:
        return _Part(batch_id, batch_id)

    def _parts(self, before: int | None = None) -> list[_Part]:
        """Return the committed parts that are not superseded by a wider batch range, oldest first."""
        committed_parts = [
            _Part(*map(int, name.split("_")[1:]))
            for name in self._folder.complete_names()
        ]
        parts: list[_Part] = []
        for part in sorted(committed_parts, key=lambda part: (part.first, -part.last)):
            if (before is None or part.last < before) and (
                not parts or part.first > parts[-1].last
            ):
                parts.append(part)
        return parts

    def _scan(self, parts: list[_Part]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._ddl}, batch_id long, key_hash int")
        df = reader.parquet(*(f"{self._folder.path}/{part.name}" for part in parts))
        return df if parts else df.limit(0)

    def _write(self, part: _Part, df: DataFrame, metadata_json: str) -> None:
        sort_cols, write_options = self.keys, None
        if self._key_hash:
            df = df.withColumn("key_hash", expr(self._key_hash))
            write_options = _INDEXED_WRITE_OPTIONS
            sort_cols = (
                ["day", "key_hash", *sort_cols[1:]]
                if sort_cols[0] == "day"
                else ["key_hash", *sort_cols]
            )
        sorted_df = (
            df.orderBy(*sort_cols)
            if part.level
            else df.sortWithinPartitions(*sort_cols)
        )
        self._folder.write(part.name, sorted_df, metadata_json, write_options)
        self._superseded_since[part] = None

    def _fold(self, parts: list[_Part]) -> list[_Part]:
        fan_in = self._fold_every
        while (
            fan_in and len(parts) >= fan_in and parts[-fan_in].level == parts[-1].level
        ):
            compacted_part = _Part(
                parts[-fan_in].first, parts[-1].last, parts[-1].level + 1
            )
            self._write(
                compacted_part,
                self._combine(self._scan(parts[-fan_in:])),
                self._folder.note(parts[-1].name),
            )
            parts = [*parts[:-fan_in], compacted_part]
        return parts

    def _tidy(self, active_parts: list[_Part]) -> None:
        """Delete superseded parts written by this instance, after a grace period for in-flight reads."""
        now = time.monotonic()
        for part, superseded_at in list(self._superseded_since.items()):
            if part in active_parts:
                continue
            if superseded_at is None:
                self._superseded_since[part] = now
            elif now - superseded_at >= READER_GRACE_SECONDS:
                self._folder.discard(part.name)
                del self._superseded_since[part]


class TotalsTable(AppendTable):
    """A table with one row per key. Values are summed across batches unless `merge` specifies another aggregate.

    Negative values act as retractions, and a key is dropped when all of its sums are zero.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        values: str,
        merge: Mapping[str, Callable[[str], Column]] | None = None,
        fold_every: int | None = COMPACTION_INTERVAL,
        index: str | None = None,
    ):
        super().__init__(spark, path, keys, values, fold_every, index)
        self._merge = dict(merge or {})

    def _combine(self, stored_df: DataFrame) -> DataFrame:
        agg_exprs = [
            self._merge.get(column, F.sum)(column).alias(column)
            for column in self.values
        ]
        totals = stored_df.groupBy(*self.keys).agg(
            *agg_exprs, F.max("batch_id").alias("batch_id")
        )
        nonzero_predicate = " OR ".join(
            f"{column} != 0" for column in self.values if column not in self._merge
        )
        return totals.filter(nonzero_predicate) if nonzero_predicate else totals


class UpsertTable(AppendTable):
    """A table with one row per key, taken from the latest batch that wrote the key."""

    def _combine(self, stored_df: DataFrame) -> DataFrame:
        latest_values = [
            max_by(column, "batch_id").alias(column) for column in self.values
        ]
        return stored_df.groupBy(*self.keys).agg(
            *latest_values, F.max("batch_id").alias("batch_id")
        )


class SnapshotTable(AppendTable):
    """A table in which each batch replaces all previous rows."""

    def _part_for(self, batch_id: int) -> _Part:
        return _Part(0, batch_id)
