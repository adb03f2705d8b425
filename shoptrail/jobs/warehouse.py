"""Expose the action log and its lookup tables as catalog tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics.quality import profile_columns
from shoptrail.sinks.console import preview
from shoptrail.sinks.tables import replace_catalog_table
from shoptrail.sources.schemas import SCHEMAS, validate_schema
from shoptrail.sources.tables import (
    quote_catalog_name,
    read_input,
    read_table,
    table_path,
)

WAREHOUSE_TABLES = ("user_visit_action", "user_info", "product_info", "city_info")
# Only needed by the reports that exclude automated sessions.
OPTIONAL_TABLES = ("mobile_visit_action", "session_reviews")
ROWS_PER_SORT = 500_000


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, at `location` or the catalog's default location."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_catalog_name(database)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(f"{statement} LOCATION :location", {"location": location})


def load_warehouse(
    spark: SparkSession, data_dir: str, database: str, also: Sequence[str] = ()
) -> DataFrame:
    """Load the raw tables into the database, overwriting existing versions, and preview them.

    Loads the action log, its three lookup tables and any tables listed in `also`. All schemas are validated
    before any table is overwritten. Returns a profile of every stored column.
    """
    tables = (*WAREHOUSE_TABLES, *also)
    for table in tables:
        validate_schema(table, spark.read.parquet(table_path(data_dir, table)).schema)
    create_database(spark, database)
    for table in tables:
        replace_catalog_table(
            _sort_for_data_skipping(read_input(spark, data_dir, table)), database, table
        )

    loaded_tables = {table: read_table(spark, database, table) for table in tables}
    for df in loaded_tables.values():
        preview(df)
    return profile_columns(loaded_tables)


def _sort_for_data_skipping(df: DataFrame) -> DataFrame:
    """Sort by the first column so that date and id filters can skip row groups.

    Partitioning by date would also allow skipping, but it converts empty strings to null. Logs are many times
    larger in memory than on disk, so large ones are first range-partitioned based on their row count.
    """
    num_partitions = math.ceil(df.count() / ROWS_PER_SORT)
    if num_partitions > 1:
        df = df.repartitionByRange(
            max(num_partitions, df.sparkSession.sparkContext.defaultParallelism),
            *df.columns,
        )
    return df.sortWithinPartitions(df.columns[0])


def register_external_table(
    spark: SparkSession, data_dir: str, database: str, table: str
) -> None:
    """Register a table in `data_dir` as an external table, without copying its data."""
    spark.catalog.createTable(
        quote_catalog_name(database, table),
        table_path(data_dir, table),
        "parquet",
        SCHEMAS[table],
    )
