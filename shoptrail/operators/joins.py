"""Skew-aware lookup joins, anti joins and range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from shoptrail.operators.ranking import rank_all
from shoptrail.workspace import materialize

BROADCAST_BYTES = 32 * 2**20
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 100_000
HASH_MARKS = 2**23


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the DataFrame's JSON-serialized size is within the broadcast threshold."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup with few rows per key.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled, and each hot key is
    salted in proportion to its row count. The salt is a hash of the row, so it is deterministic across task
    retries, and callers should collapse duplicate rows first. `how` is inner, left, left_semi or left_anti.
    The lookup is read twice: materialize it if it is expensive to compute.
    """
    on = list(on)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), on, how)

    hot_keys = find_hot_keys(df, on)
    salted_lookup = replicate_per_salt(lookup.join(hot_keys, on, "left"))
    return (
        with_salt(df, hot_keys, on)
        .join(salted_lookup, [*on, "_salt"], how)
        .drop("_salt")
    )


def anti_join_keys(df: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the single-column `excluded_keys`. The result is cheap to re-read.

    If the keys are too large to broadcast, their hash buckets are broadcast as a prefilter. Most rows pass it
    without a shuffle; the possible matches are anti-joined to the actual keys once and materialized.
    """
    (key,) = excluded_keys.columns
    if fits_broadcast(excluded_keys):
        return df.join(broadcast(excluded_keys), key, "left_anti").select(*df.columns)
    bucket = pmod(xxhash64(key), lit(HASH_MARKS))
    buckets = broadcast(
        materialize(excluded_keys.select(bucket.alias("_mark")).distinct())
    )
    candidates, unmatched = (
        df.join(buckets, bucket == col("_mark"), how)
        for how in ("left_semi", "left_anti")
    )
    return unmatched.unionByName(
        materialize(join_lookup(candidates, excluded_keys, [key], "left_anti"))
    )


def find_hot_keys(df: DataFrame, on: list[str]) -> DataFrame:
    """Return the most frequent keys, capped for broadcasting, with each key's salt count in `_salts`."""
    return broadcast(materialize(_most_frequent_keys(df, on)))


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate matching the hot keys of `df` (see `find_hot_keys`) and any key with a colliding hash."""
    hashes = _most_frequent_keys(
        df.filter(col(key).isNotNull()).select(xxhash64(key).alias(key)), [key]
    )
    return xxhash64(key).isin([row[key] for row in hashes.collect()])


def _most_frequent_keys(df: DataFrame, on: list[str]) -> DataFrame:
    salt_counts = df.groupBy(*on).agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
    return salt_counts.filter("_salts > 1").orderBy(desc("_salts")).limit(MAX_HOT_KEYS)


def with_salt(df: DataFrame, hot_keys: DataFrame, on: list[str]) -> DataFrame:
    """Add a `_salt` column that spreads each hot key over its salts and is 0 for other non-null keys.

    A join key containing a null never matches, so its rows can go to any partition.
    """
    row_hash = xxhash64(*df.columns)
    has_null = array_contains(array(*map(isnull, on)), True)
    salt = when(has_null, row_hash).otherwise(
        pmod(row_hash, coalesce("_salts", lit(1)))
    )
    return df.join(hot_keys, on, "left").select(*df.columns, salt.alias("_salt"))


def replicate_per_salt(lookup: DataFrame) -> DataFrame:
    """Replicate each row once per `_salt` value, using the salt count in its `_salts` column."""
    return lookup.withColumn(
        "_salt", expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    ).drop("_salts")


def join_ranges(
    ranges: DataFrame, lower_col: str, upper_col: str, points: DataFrame
) -> DataFrame:
    """Join each range to the distinct values of the single-column `points` from `lower_col` to `upper_col` inclusive.

    A null bound means unbounded, and a null point matches only ranges unbounded at both ends. Points and bounds
    are ranked together, which turns the range join into an equi-join on rank.
    """
    (point_col,) = points.columns
    bounds = ranges.select(
        explode(array(lower_col, upper_col)).alias(point_col),
        lit(False).alias("_is_point"),
    )
    values = points.withColumn("_is_point", lit(True)).unionByName(bounds)
    ranked = materialize(
        rank_all(
            values.groupBy(point_col).agg(F.max("_is_point").alias("_is_point")),
            [],
            [point_col],
        )
    )

    def get_bound_ranks(bound_col: str, rank_col: str) -> DataFrame:
        return ranked.select(
            col(point_col).alias(bound_col), col("rank").alias(rank_col)
        )

    first_rank = coalesce("_first", lit(1))
    last_rank = coalesce("_last", lit(ranked.count()))
    return (
        ranges.join(get_bound_ranks(lower_col, "_first"), lower_col, "left")
        .join(get_bound_ranks(upper_col, "_last"), upper_col, "left")
        .filter(first_rank <= last_rank)
        .withColumn("rank", explode(sequence(first_rank, last_rank)))
        .join(ranked.filter("_is_point"), "rank")
        .filter(
            col(point_col).isNotNull()
            | (col(lower_col).isNull() & col(upper_col).isNull())
        )
        .select(*ranges.columns, point_col)
    )
