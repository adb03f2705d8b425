"""Summarize a batch's keys as a bounded number of range predicates for Parquet page skipping."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, posexplode, unix_date

MAX_RANGES = 256

_HASH_BUCKET_BITS = 20
# Merge hash ranges within this distance, since separate ranges would prune little extra data.
_SMALL_GAP = 2**22

Ranges = list[tuple[int, int]]


class KeyRanges(NamedTuple):
    """Inclusive ranges covering the `hashes` and `days` (since the Unix epoch) of a set of keys."""

    hashes: Ranges
    days: Ranges


def compute_key_ranges(df: DataFrame, key_hash: Column) -> KeyRanges:
    """Compute ranges covering a 32-bit key hash and, if present, the `day` column.

    Ranges are exact for a few keys and admit more false positives as the number of keys grows.
    """
    day = unix_date("day") if "day" in df.columns else lit(None)
    buckets = (
        df.select(posexplode(array(key_hash, day)).alias("axis", "value"))
        .filter("value IS NOT NULL")
        .groupBy(
            "axis", expr(f"if(axis = 0, shiftright(value, {_HASH_BUCKET_BITS}), value)")
        )
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    hashes, days = (
        sorted((low, high) for axis, _, low, high in buckets if axis == target)
        for target in (0, 1)
    )
    return KeyRanges(_merge_ranges(hashes, _SMALL_GAP), _merge_ranges(days, 1))


def any_of(conditions: Sequence[str]) -> str:
    """Combine SQL conditions with OR, using a balanced tree to avoid stack overflows."""
    if len(conditions) < 2:
        return f"({conditions[0]})" if conditions else "false"
    middle = len(conditions) // 2
    return f"({any_of(conditions[:middle])} OR {any_of(conditions[middle:])})"


def within(column: str, ranges: Ranges, cast_func: str = "int") -> str:
    """Build a SQL predicate matching any of the ranges. The SQL function `cast_func` converts the bounds."""
    bounds = [(f"{cast_func}({low})", f"{cast_func}({high})") for low, high in ranges]
    return any_of(
        [
            f"{column} = {a}" if a == b else f"{column} >= {a} AND {column} <= {b}"
            for a, b in bounds
        ]
    )


def _merge_ranges(ranges: Ranges, gap_threshold: int) -> Ranges:
    """Merge sorted ranges into at most `MAX_RANGES`, splitting only at the widest gaps above `gap_threshold`."""
    gaps = sorted(
        (right[0] - left[1], index)
        for index, (left, right) in enumerate(pairwise(ranges), 1)
    )
    splits = sorted(
        index for width, index in gaps[::-1][: MAX_RANGES - 1] if width > gap_threshold
    )
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise([0, *splits, len(ranges)])
        if ranges
    ]
