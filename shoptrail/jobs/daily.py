"""Daily incremental updates of aggregate tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, explode, lit

from shoptrail.analytics.ads import GEO_AD, count_clicks
from shoptrail.analytics.categories import daily_category_counts
from shoptrail.functions.times import DAY, period_index
from shoptrail.sinks.incremental import TotalsTable
from shoptrail.sinks.pruning import any_of
from shoptrail.sinks.tables import replace_partitions, replace_table
from shoptrail.sources.actions import normalize_actions
from shoptrail.sources.messages import parse_ad_records
from shoptrail.workspace import scratch_folder

CATEGORY_DAILY_COUNTS_TABLE = "category_daily_counts"

_EPOCH = date(1970, 1, 1)


def refresh_category_days(
    raw: DataFrame, folder: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Write daily counts per category and return the full table.

    If `days` is given, only those partitions are recomputed and overwritten. Each of them also gets one
    placeholder row with a null category, which consumers reading the files directly should filter out.
    """
    if days is None:
        counts = daily_category_counts(normalize_actions(raw))
        return replace_table(counts, folder, CATEGORY_DAILY_COUNTS_TABLE, ["day"])
    if not days:
        raise ValueError("name at least one day, or None for all")

    # Valid timestamps start with their date, so filter on the raw string to allow predicate pushdown.
    in_range = col("action_time").between(
        min(days).isoformat(), f"{max(days).isoformat()} 23:59:59"
    )
    counts = daily_category_counts(normalize_actions(raw.filter(in_range))).filter(
        col("day").isin(list(days))
    )
    # The placeholder ensures that a partition is overwritten even if its day no longer has any data.
    placeholders = raw.sparkSession.range(1).select(
        explode(lit(list(days))).alias("day")
    )
    output_df = counts.unionByName(placeholders, allowMissingColumns=True)
    return replace_partitions(
        output_df, folder, CATEGORY_DAILY_COUNTS_TABLE, ["day"]
    ).dropna(subset="category_id")


class GeoCountLoader:
    """Incrementally merge click totals per day, area, city and ad, one *load* at a time.

    A load consists of all records with the same arrival date and is committed as one atomic batch. The table's
    commit metadata (its note) maps the epoch day of each merged load to its record count.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = TotalsTable(
            spark,
            f"{folder}/daily_geo_counts",
            keys="day date, area string, city string, ad_id string",
            values="click_count long, first_load date, last_load date, load_count long",
            merge={"first_load": F.min, "last_load": F.max},
        )

    def merged_loads(self) -> dict[int, int]:
        return {
            int(load_day): record_count
            for load_day, record_count in self.table.note().items()
        }

    def due(self, records: DataFrame, through: date | None = None) -> DataFrame:
        """Filter records to the pending loads and the latest merged load, up to and including `through`.

        The filter uses plain arrival-time ranges to allow predicate pushdown.
        """
        today = datetime.now(timezone.utc).date()
        if through is not None and through >= today:
            raise ValueError(
                f"the load of {through} is not complete before that day has ended"
            )
        end_day = (through - _EPOCH).days + 1 if through else (today - _EPOCH).days
        bounds = [
            *(
                load_day
                for load_day in sorted(self.merged_loads())[:-1]
                if load_day < end_day
            ),
            end_day,
        ]

        def day_start_sql(load_day: int) -> str:
            return f"timestamp_seconds({load_day * DAY})"

        gaps = [
            (previous + 1, stop)
            for previous, stop in pairwise(bounds)
            if previous + 1 < stop
        ]
        gap_filters = [
            f"arrived_at >= {day_start_sql(start)} AND arrived_at < {day_start_sql(stop)}"
            for start, stop in gaps
        ]
        return records.filter(
            any_of([f"arrived_at < {day_start_sql(bounds[0])}", *gap_filters])
        )

    def merge(self, records: DataFrame, through: date | None = None) -> DataFrame:
        """Merge pending loads in date order and return the table.

        Loads after `through` (default: yesterday) are deferred. Raises `ValueError` without merging anything if
        the record count of the latest merged load has changed, which indicates that it was incomplete.
        """
        load_col = period_index("arrived_at", DAY).alias("load")
        # Aggregate all loads in a single pass; each merge then reads only its own partition.
        counts = count_clicks(
            parse_ad_records(self.due(records, through)), load_col, *GEO_AD
        )
        staging_dir = scratch_folder(self.spark, "loads")
        counts = replace_table(
            counts.hint("rebalance", "load"), staging_dir, "counts", ["load"]
        )
        merged = self.merged_loads()
        incoming = dict(counts.groupBy("load").sum("click_count").collect())
        for load_day in merged.keys() & incoming.keys():
            if merged[load_day] != incoming[load_day]:
                day = date.fromordinal(_EPOCH.toordinal() + load_day)
                raise ValueError(
                    f"the load of {day} was merged with {merged[load_day]} records but has {incoming[load_day]}"
                )

        load_date = date_from_unix_date(col("load").cast("int"))
        changes = counts.withColumns(
            {"first_load": load_date, "last_load": load_date, "load_count": lit(1)}
        )
        for load_day in sorted(incoming.keys() - merged.keys()):
            merged[load_day] = incoming[load_day]
            self.table.commit(
                changes.filter(f"load = {load_day} AND day IS NOT NULL"),
                len(merged) - 1,
                merged,
            )
        return self.table.read()
