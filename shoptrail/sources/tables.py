"""Batch readers for input tables in a data directory or a catalog database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.actions import normalize_actions
from shoptrail.sources.messages import parse_ad_clicks
from shoptrail.sources.schemas import SCHEMAS, validate_schema
from shoptrail.workspace import Folder

# Older warehouses use shorter names for these two columns.
_LEGACY_COLUMN_NAMES = {"action_date": "date", "full_name": "name"}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory, `<data_dir>/<table>.parquet`."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def has_input(spark: SparkSession, data_dir: str, table: str) -> bool:
    return Folder(spark, str(data_dir)).has(f"{table}.parquet")


def read_optional_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an optional table, returning an empty DataFrame if it does not exist."""
    if has_input(spark, data_dir, table):
        return read_input(spark, data_dir, table)
    return spark.createDataFrame([], SCHEMAS[table])


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize the action log from a data directory."""
    return normalize_actions(read_input(spark, data_dir, "user_visit_action"))


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the ad clicks from a data directory."""
    return parse_ad_clicks(read_input(spark, data_dir, "ads_log"))


def quote_catalog_name(*parts: str) -> str:
    """Build a backtick-quoted multipart identifier that is safe to use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """Return a table's location, falling back to the default warehouse path if the database is not in the catalog."""
    if spark.catalog.databaseExists(quote_catalog_name(database)):
        return f"{spark.catalog.getDatabase(quote_catalog_name(database)).locationUri}/{table}"
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/{database.lower()}.db/{table}"


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read an input table from a catalog database and validate it against its declared schema.

    Spark's in-memory catalog does not persist across processes, so tables missing from the catalog are
    read directly from the warehouse directory.
    """
    if spark.catalog.tableExists(quote_catalog_name(database, table)):
        df = spark.table(quote_catalog_name(database, table))
    else:
        df = spark.read.parquet(table_location(spark, database, table))
    columns = SCHEMAS[table].fieldNames()
    for name, legacy_name in _LEGACY_COLUMN_NAMES.items():
        if name in columns and name not in df.columns:
            df = df.withColumnRenamed(legacy_name, name)
    validate_schema(table, df.schema)
    return df.select(*columns)
