"""Skew-aware window operations over a key, such as a session or a user.

A standard window sorts all rows of a key in a single task, and one crawler can account for a third of the log.
These operators split each key into time slices, compute partial results per slice, and combine them with a
window over a few summary rows per slice. Results match those of the standard window.

Callers must deduplicate first, so a slice holds at most one row per timestamp and tie-breaker. Keys and
timestamps must not be null.

Deduplication and slicing each need a shuffle. `split_by_key_size` limits that cost to hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    sequence,
    struct,
)

from shoptrail.functions.times import MINUTE, period_index
from shoptrail.operators.joins import is_hot_key
from shoptrail.workspace import hash_repartition

SLICE_SECONDS = 10 * MINUTE
COPIES_PER_BLOCK = 10_000

LeadSpecs = Mapping[str, tuple[str, int]]


def time_slice(time_col: Column | str) -> Column:
    return period_index(time_col, SLICE_SECONDS)


class SkewSplit(NamedTuple):
    """Rows split into regular keys that each fit in one task (`whole`) and hot keys (`outsized`)."""

    whole: DataFrame
    outsized: DataFrame

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> SkewSplit:
        return SkewSplit(transform(self.whole), transform(self.outsized))

    def together(self) -> DataFrame:
        return self.whole.unionByName(self.outsized)


def split_by_key_size(
    df: DataFrame, key: str, sized_by: DataFrame | None = None
) -> SkewSplit:
    """Separate hot keys and repartition the rest by `key`, so grouping and sorting them needs no further shuffle.

    Key sizes are measured on `df`. Pass `sized_by` to use a cheaper source that contains all the same rows.
    """
    is_hot = is_hot_key(df if sized_by is None else sized_by, key)
    return SkewSplit(hash_repartition(df.filter(~is_hot), key), df.filter(is_hot))


def count_duplicates(
    split: SkewSplit, keys: Sequence[str], order_by: Sequence[str]
) -> SkewSplit:
    """Deduplicate on `keys` and `order_by`, returning the number of occurrences as `copies`."""
    # Sort-based counting shares its sort with `with_leads_skew_aware` and avoids an extra hash table.
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    copies = (row_number().over(key_window) - rank().over(key_window) + 1).cast("long")
    next_is_duplicate = (
        lead(struct(*order_by)).over(key_window).eqNullSafe(struct(*order_by))
    )
    counted = split.whole.select(
        *keys, *order_by, copies.alias("copies"), next_is_duplicate.alias("_repeats")
    )
    return SkewSplit(
        counted.filter("NOT _repeats").drop("_repeats"),
        split.outsized.groupBy(*keys, *order_by).agg(count("*").alias("copies")),
    )


def with_leads_skew_aware(
    split: SkewSplit, keys: Sequence[str], order_by: Sequence[str], leads: LeadSpecs
) -> SkewSplit:
    """Add lead columns like `with_leads`, but apply time slicing only to hot keys."""
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    return SkewSplit(
        split.whole.withColumns(_lead_columns(leads, key_window)),
        with_leads(split.outsized, keys, order_by, leads),
    )


def _lead_columns(leads: LeadSpecs, window: WindowSpec) -> dict[str, Column]:
    return {
        name: lead(column, offset).over(window)
        for name, (column, offset) in leads.items()
    }


def with_leads(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], leads: LeadSpecs
) -> DataFrame:
    """Add values from subsequent rows of the same key, equivalent to the `lead` window function.

    `order_by` must start with a timestamp column and, together with `keys`, uniquely identify a row. `leads`
    maps each output column to its source column and row offset.
    """
    max_offset = max(offset for _, offset in leads.values())
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    flagged = df.withColumn("_slice", time_slice(order_by[0])).withColumns(
        {
            **_lead_columns(leads, slice_window),
            "_head": lag(order_by[0], max_offset).over(slice_window).isNull(),
            "_tail": lead(order_by[0], max_offset).over(slice_window).isNull(),
        }
    )
    # Leads for a slice's tail rows can only come from that tail or from the head rows of later slices.
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    tails = (
        flagged.filter("_head OR _tail")
        .withColumns(_lead_columns(leads, key_window))
        .filter("_tail")
    )
    return (
        flagged.filter("NOT _tail").unionByName(tails).drop("_slice", "_head", "_tail")
    )


def fill_nearest(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    from_later: bool = False,
) -> DataFrame:
    """Forward-fill nulls in `value_col` within each key, or backward-fill them if `from_later` is set.

    On a union of two event types, with one row per key and timestamp, this is an as-of join.
    """
    direction, last_by = (desc, min_by) if from_later else (asc, max_by)
    slice_keys = [*keys, "_slice"]
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(direction(time_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = (
        df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .withColumn("_slice", time_slice(time_col))
        .withColumn(value_col, last(value_col, ignorenulls=True).over(slice_window))
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        # Aggregating the full row gives both sides of the join the same input, so Spark computes it once.
        filled.groupBy(*slice_keys)
        .agg(last_by(struct(*df.columns), time_col)[value_col].alias("_closing"))
        .select(
            *slice_keys,
            last("_closing", ignorenulls=True)
            .over(preceding_slices)
            .alias("_inherited"),
        )
        .filter("_inherited IS NOT NULL")
    )
    return (
        filled.join(carryover, slice_keys, "left")
        .withColumn(value_col, coalesce(value_col, "_inherited"))
        .select(*df.columns)
    )


def with_running_total_and_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight_col: str,
    into: str,
) -> DataFrame:
    """Add the per-key running total of `weight_col` as `into`, and `next_<column>` for each `order_by` column.

    `order_by` must start with a timestamp column and, together with `keys`, uniquely identify a row.
    """
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    partials = df.withColumn("_slice", time_slice(order_by[0])).withColumns(
        {
            into: F.sum(weight_col).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_next": lead(struct(*order_by)).over(slice_window),
        }
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_boundaries = (
        partials.groupBy(*slice_keys)
        .agg(F.max(into).alias("_total"), F.min(struct(*order_by)).alias("_first"))
        .select(
            *slice_keys,
            F.sum("_total")
            .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_offset"),
            lead("_first").over(key_window).alias("_beyond"),
        )
        .filter("_offset IS NOT NULL OR _beyond IS NOT NULL")
    )
    return partials.join(slice_boundaries, slice_keys, "left").select(
        *df.columns,
        (col(into) + coalesce("_offset", lit(0))).alias(into),
        *(
            coalesce("_next", "_beyond")[column].alias(f"next_{column}")
            for column in order_by
        ),
    )


def repeat_rows(
    df: DataFrame, copies: Column, into: str, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row `copies` times, with a 1-based index in `into`. Large counts are split across tasks."""
    blocks = df.filter(copies > 0).withColumn(
        "_first", explode(sequence(lit(1), copies, lit(block)))
    )
    indices = sequence("_first", least(col("_first") + (block - 1), copies))
    return (
        hash_repartition(blocks, *blocks.columns)
        .withColumn(into, explode(indices))
        .drop("_first")
    )
