"""Running counts backed by Spark's state store or by stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, window

from shoptrail.analytics.ads import count_clicks
from shoptrail.analytics.serving import field_column
from shoptrail.functions.times import day_of
from shoptrail.sinks.incremental import TotalsTable


def running_daily_counts(
    clicks: DataFrame, keys: Sequence[str], lateness: str | None = None
) -> DataFrame:
    """Return the running `click_count` per day and `keys` as a stream of updated totals.

    By default, all late clicks are counted and state is never evicted. A `lateness` such as "3 days" sets a
    watermark: a day's state is evicted that long after the day ends, and later clicks for it are dropped.
    Clicks whose event time is more than `lateness` ahead of their arrival time are also dropped, because
    one skewed clock could otherwise advance the watermark past every open day.
    """
    if lateness is None:
        return count_clicks(clicks, "day", *keys)
    has_valid_event_time = col("clicked_at") <= col("arrived_at") + lit(lateness).cast(
        "interval"
    )
    counts = count_clicks(
        clicks.filter(has_valid_event_time).withWatermark("clicked_at", lateness),
        window("clicked_at", "1 day"),
        *keys,
    )
    return counts.select(day_of("window.start").alias("day"), *keys, "click_count")


def changed_totals(counts: DataFrame, batch_id: int, *keys: Column | str) -> DataFrame:
    """Sum `click_count` across all batches for the keys updated by the given batch."""
    agg_exprs = F.sum("click_count").alias("click_count"), bool_or(
        col("batch_id") == batch_id
    ).alias("changed")
    return counts.groupBy(*keys).agg(*agg_exprs).filter("changed").drop("changed")


def changed_fields(table: TotalsTable, batch_id: int) -> DataFrame:
    """Return the total for each key-value `field` changed by the latest batch.

    The table must be indexed by field. Multiple keys can serialize to the same field.
    """
    return changed_totals(
        table.uncombined(table.changes(batch_id)), batch_id, field_column(table.keys)
    )
