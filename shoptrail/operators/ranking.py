"""Ranking operators. `order_by` must break all ties, and `rank` starts at 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from shoptrail.workspace import materialize


def top_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, or overall if `keys` is empty, with their `rank`.

    For `n` up to 1,000, Spark applies the limit within each input partition before the shuffle, so skewed
    groups are safe.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(col("rank") <= n)


def rank_all(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's `rank` (a bigint) within a group of any size. Null is treated as a regular key value.

    Rows are range-partitioned into roughly equal parts. The rank is the row number within a partition plus the
    group's row count in preceding partitions.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across both uses below.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_key = struct(*keys, "_range").alias("_part")
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .count()
        .select(
            partition_key,
            coalesce(F.sum("count").over(preceding_ranges), lit(0)).alias("_offset"),
        )
    )
    row_number = F.row_number().over(Window.partitionBy("_part").orderBy(*order_by))
    return (
        partitioned.select("*", partition_key)
        .join(offsets, "_part")
        .select(*df.columns, (col("_offset") + row_number).alias("rank"))
    )
