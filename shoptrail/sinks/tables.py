"""Batch writers that overwrite tables or partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoptrail.sources.tables import quote_catalog_name, table_location


def _overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrame:
    df.write.option("partitionOverwriteMode", overwrite_mode).parquet(
        path, "overwrite", list(partition_by)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_table(
    df: DataFrame, folder: str, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `<folder>/<table>` and return a DataFrame that reads it."""
    return _overwrite(df, f"{folder}/{table}", partition_by, "static")


def replace_partitions(
    df: DataFrame, folder: str, table: str, partition_by: Sequence[str]
) -> DataFrame:
    """Like `replace_table`, but use dynamic partition overwrite to replace only the partitions in `df`."""
    return _overwrite(df, f"{folder}/{table}", partition_by, "dynamic")


def replace_catalog_table(df: DataFrame, database: str, table: str) -> None:
    """Create or overwrite a catalog table, replacing any existing files even if their catalog entry is missing."""
    writer = df.write.option("path", table_location(df.sparkSession, database, table))
    writer.saveAsTable(
        quote_catalog_name(database, table), format="parquet", mode="overwrite"
    )
