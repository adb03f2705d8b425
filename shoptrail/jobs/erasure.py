"""Erase closed accounts from the action logs and the ad-click history.

An account is closed if it appears in an action log but is no longer in `user_info`. Erasure removes its actions,
the guest actions in its sessions, and its ad clicks.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, xxhash64

from shoptrail.functions.text import is_present
from shoptrail.functions.times import day_of
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.actions import NULL_ID_SENTINEL
from shoptrail.sources.messages import extract_click_user_id
from shoptrail.sources.schemas import ACTION_LOGS
from shoptrail.sources.tables import read_clicks, read_input, table_path
from shoptrail.workspace import Folder, materialize, release_materialized

AD_LOG = "ads_log"
LOGS = (*ACTION_LOGS, AD_LOG)


class ErasureError(RuntimeError):
    """Raised when the target logs still contain closed accounts or differ from the expected output."""


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, target_dir: str
) -> DataFrame:
    """Write the three logs to another data folder without closed accounts, and count erased rows per day.

    The inputs are not modified, and each log is published atomically. An existing target log is validated
    against the expected output and never overwritten, so an interrupted run is safe to retry, but changed
    inputs require a new target. Returns `table_name, day, rows_before, rows_erased, rows_kept`.
    """
    user_sessions = materialize(_read_user_sessions(spark, data_dir))
    current_users = read_input(spark, data_dir, "user_info")
    closed_accounts = materialize(
        user_sessions.select("user_id")
        .distinct()
        .join(current_users, "user_id", "left_anti")
    )
    matched_sessions = join_lookup(
        user_sessions.filter(is_present(col("session_id"))),
        closed_accounts,
        ["user_id"],
        "left_semi",
    )
    affected_session_ids = materialize(matched_sessions.select("session_id").distinct())

    # Infer the schema from the files to preserve their types and any undeclared columns.
    logs = {table: spark.read.parquet(table_path(data_dir, table)) for table in LOGS}
    guest_session_id = when(col("user_id") == NULL_ID_SENTINEL, col("session_id"))
    for table in ACTION_LOGS:
        filtered_actions = _drop_erased_rows(
            logs[table], col("user_id"), closed_accounts
        )
        _publish(
            _drop_erased_rows(filtered_actions, guest_session_id, affected_session_ids),
            target_dir,
            table,
        )
    _publish(
        _drop_erased_rows(
            logs[AD_LOG],
            extract_click_user_id(col("message")),
            _user_ids_as_strings(closed_accounts),
        ),
        target_dir,
        AD_LOG,
    )

    verify_erased(spark, target_dir, closed_accounts)
    release_materialized(user_sessions, closed_accounts, affected_session_ids)
    return _daily_counts(spark, data_dir, target_dir)


def verify_erased(
    spark: SparkSession, data_dir: str, closed_accounts: DataFrame
) -> None:
    """Raise `ErasureError` if any action or click in the data folder belongs to one of `closed_accounts`."""
    user_ids = (
        _user_ids_as_strings(_read_user_sessions(spark, data_dir))
        .union(read_clicks(spark, data_dir).select("user_id"))
        .distinct()
    )
    if remaining_count := user_ids.join(
        _user_ids_as_strings(closed_accounts), "user_id"
    ).count():
        raise ErasureError(
            f"{remaining_count} closed accounts are still found in {data_dir}"
        )


def _read_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct `user_id, session_id` pairs of signed-in actions."""
    logs = (
        read_input(spark, data_dir, table).select("user_id", "session_id")
        for table in ACTION_LOGS
    )
    return (
        reduce(DataFrame.union, logs)
        .filter(col("user_id") != NULL_ID_SENTINEL)
        .distinct()
    )


def _user_ids_as_strings(accounts: DataFrame) -> DataFrame:
    return accounts.select(col("user_id").cast("string"))


def _drop_erased_rows(
    df: DataFrame, join_key: Column, erased_keys: DataFrame
) -> DataFrame:
    """Anti-join against the single-column `erased_keys`, keeping rows whose `join_key` is null."""
    return join_lookup(
        df.withColumn("_key", join_key), erased_keys.toDF("_key"), ["_key"], "left_anti"
    ).select(*df.columns)


def _publish(df: DataFrame, target_dir: str, table: str) -> None:
    spark = df.sparkSession
    path = table_path(target_dir, table)
    target = Folder(spark, str(target_dir))
    name = path.rpartition("/")[2]
    if not target.has(name):
        staging_name = f"unfinished-{uuid.uuid4().hex}"
        target.write(staging_name, df)
        target.move(staging_name, name)
    elif _checksum(spark.read.parquet(path)) != _checksum(df):
        raise ErasureError(f"{path} already holds other rows; choose a new target")


def _checksum(df: DataFrame) -> tuple:
    return tuple(
        df.agg(count("*"), F.sum(xxhash64(*df.columns).cast("decimal(28, 0)"))).first()
    )


def _daily_counts(spark: SparkSession, data_dir: str, target_dir: str) -> DataFrame:
    def read_row_dates(table: str, from_target: bool) -> DataFrame:
        day = (
            day_of("arrived_at").cast("string")
            if table == AD_LOG
            else coalesce("action_date", lit(""))
        )
        df = read_input(spark, target_dir if from_target else data_dir, table)
        return df.select(
            lit(table).alias("table_name"),
            day.alias("day"),
            lit(from_target).alias("kept"),
        )

    return (
        reduce(
            DataFrame.union,
            (
                read_row_dates(table, from_target)
                for table in LOGS
                for from_target in (False, True)
            ),
        )
        .groupBy("table_name", "day")
        .agg(
            count_if(~col("kept")).alias("rows_before"),
            count_if("kept").alias("rows_kept"),
        )
        .selectExpr(
            "table_name",
            "day",
            "rows_before",
            "rows_before - rows_kept AS rows_erased",
            "rows_kept",
        )
    )
