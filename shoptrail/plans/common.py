"""Default parameters and storage locations shared by the plans."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.warehouse import register_external_table, create_database
from shoptrail.sources.actions import filter_date_range, normalize_actions
from shoptrail.sources.tables import read_input
from shoptrail.workspace import scratch_folder

# Default reporting period, and the page flow from the home page to checkout.
START_DATE, END_DATE = "2025-03-04", "2025-03-15"
CHECKOUT_FLOW = (1, 2, 3, 4, 5, 6, 7)
CONDITIONS = json.dumps(
    {
        "startDate": START_DATE,
        "endDate": END_DATE,
        "targetPageFlow": ",".join(map(str, CHECKOUT_FLOW)),
    }
)
# Models train on data before this date and score data from this date onward.
CUTOFF = date(2025, 3, 13)


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    return str(output_dir) if output_dir else scratch_folder(spark, "output")


def report_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized actions for the default reporting period."""
    raw_actions = read_input(spark, data_dir, "user_visit_action")
    return normalize_actions(filter_date_range(raw_actions, START_DATE, END_DATE))


def scratch_database(spark: SparkSession) -> str:
    """Create an empty database in shared scratch storage and return its name."""
    database = f"shoptrail_{uuid.uuid4().hex}"
    create_database(spark, database, scratch_folder(spark, "database"))
    return database


@contextmanager
def attached_database(
    spark: SparkSession, data_dir: str, *tables: str
) -> Iterator[str]:
    """Yield the name of a temporary database with the action log and `tables` registered as external tables."""
    database = scratch_database(spark)
    try:
        for table in ("user_visit_action", *tables):
            register_external_table(spark, data_dir, database, table)
        yield database
    finally:
        # The tables are external, so this drops only their metadata and leaves the data files intact.
        spark.sql(f"DROP DATABASE {database} CASCADE")
