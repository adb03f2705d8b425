"""Append-only result tables in which each run is identified by a task id."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

TASK_ID = "taskId"


class ResultStore(Protocol):
    def append(self, table: str, df: DataFrame) -> None: ...

    def read(self, spark: SparkSession, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetResults:
    """Result tables stored as Parquet directories under `folder`."""

    folder: str

    def append(self, table: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.folder}/{table}", mode="append")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{table}")


@dataclass(frozen=True)
class JdbcResults:
    """Result tables stored in a SQL database. `properties` holds credentials and any Spark JDBC options.

    A run's rankings are only a few rows, so by default they are written in a single connection and transaction.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, table: str, df: DataFrame) -> None:
        # By default, Spark creates string columns as CLOBs, which some databases cannot filter on.
        defaults = {
            "numPartitions": "1",
            "createTableColumnTypes": f"{TASK_ID} VARCHAR(36)",
        }
        df.write.jdbc(
            self.url, table, mode="append", properties={**defaults, **self.properties}
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=dict(self.properties))


def new_task_id() -> str:
    return str(uuid.uuid4())


def with_task_id(df: DataFrame, task_id: str) -> DataFrame:
    return df.select(lit(task_id).alias(TASK_ID), "*")


def append_run(df: DataFrame, store: ResultStore, table: str) -> DataFrame:
    """Append the rows under a new task id, then read that run's rows back from the store."""
    task_id = new_task_id()
    store.append(table, with_task_id(df, task_id))
    return (
        store.read(df.sparkSession, table)
        .filter(col(TASK_ID) == task_id)
        .select(TASK_ID, *df.columns)
    )
