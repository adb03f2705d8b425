"""Plans that load, normalize, validate and clean the logs, and run the standard reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, when

from shoptrail.analytics import quality
from shoptrail.jobs import erasure, reports, warehouse
from shoptrail.plans.common import (
    CONDITIONS,
    END_DATE,
    START_DATE,
    attached_database,
    output_folder,
    scratch_database,
)
from shoptrail.sinks.tables import replace_table
from shoptrail.sources import actions
from shoptrail.sources.tables import read_actions, read_input
from shoptrail.workspace import clone_session

# Allowing more concurrent writers than there are statuses avoids sorting by the partition column.
_FILE_PER_STATUS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def load_warehouse(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the action log and its lookup tables into a catalog database, and profile every stored column."""
    return warehouse.load_warehouse(
        spark, data_dir, database or scratch_database(spark)
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw actions logged in the reporting period."""
    return actions.filter_date_range(
        read_input(spark, data_dir, "user_visit_action"), START_DATE, END_DATE
    )


def normalize_actions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the normalized `actions` table, with parsed dates, nulls, id arrays and action kinds."""
    return replace_table(
        read_actions(spark, data_dir), output_folder(spark, output_dir), "actions"
    )


def validate_actions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each action's format and referential integrity, and count failures per rule.

    A single pass writes invalid rows, with their failed rules, to `validated_actions/status=quarantine` and
    valid rows to `validated_actions/status=checked`.
    """
    original_spark, spark = spark, clone_session(spark, _FILE_PER_STATUS)
    checked_df = quality.check_actions(
        *(read_input(spark, data_dir, table) for table in warehouse.WAREHOUSE_TABLES)
    )
    status = when(size("failed_rules") > 0, "quarantine").otherwise("checked")
    folder = output_folder(spark, output_dir)
    stored_df = replace_table(
        checked_df.withColumn("status", status), folder, "validated_actions", ["status"]
    )
    return quality.count_rule_failures(
        original_spark.read.schema(stored_df.schema).parquet(
            f"{folder}/validated_actions"
        )
    )


def run_offline_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four standard reports under one task id, and return each report's row count and control total."""
    with attached_database(spark, data_dir) as database:
        return reports.run_offline_reports(
            spark, database, CONDITIONS, output_folder(spark, output_dir)
        )


def reports_without_automated_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare every metric in the four standard reports with and without crawler and script sessions."""
    with attached_database(spark, data_dir, *warehouse.OPTIONAL_TABLES) as database:
        return reports.run_reports_without_automated(
            spark, database, CONDITIONS, output_folder(spark, output_dir)
        )


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the logs with closed accounts' data erased, and return erasure counts per day."""
    return erasure.erase_closed_accounts(
        spark, data_dir, output_folder(spark, output_dir)
    )
