"""The four standard reports on a warehouse database, each alone or all as one restartable run.

`conditions` is JSON such as `{"startDate": "2025-03-04", "endDate": "", "targetPageFlow": "1,2,3"}`. A missing
or blank date bound is ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from shoptrail.analytics import categories, pages
from shoptrail.analytics.comparison import StandardReports, compare_reports
from shoptrail.models.automation import automated_sessions, drop_automated_sessions
from shoptrail.sinks.console import print_lines
from shoptrail.sinks.results import TASK_ID, ResultStore, append_run, new_task_id
from shoptrail.sources.actions import filter_date_range, normalize_actions
from shoptrail.sources.conditions import Conditions
from shoptrail.sources.schemas import ACTION_LOGS
from shoptrail.sources.tables import read_table
from shoptrail.workspace import Folder, materialize

# The result tables, and the columns that their readers expect after the task id.
CATEGORY_TABLE = "category_top10"
CATEGORY_COLUMNS = ("category_id", "click_count", "order_count", "pay_count")
SESSION_TABLE = "category_top10_session_count"
SESSION_COLUMNS = ("categoryId", "sessionId", "clickCount")


def _load_filtered_actions(
    spark: SparkSession, database: str, conditions: Conditions
) -> DataFrame:
    raw = read_table(spark, database, "user_visit_action")
    return normalize_actions(
        filter_date_range(raw, conditions.start_date, conditions.end_date)
    )


def run_top_categories(
    spark: SparkSession,
    database: str,
    conditions: str,
    store: ResultStore,
    count_pays: bool = True,
) -> DataFrame:
    """Append the top ten categories to `category_top10` under a new task id, and return that run, ranked."""
    actions = _load_filtered_actions(spark, database, Conditions.from_json(conditions))
    top = categories.top_categories(actions, count_pays=count_pays)
    stored = append_run(top.select(*CATEGORY_COLUMNS), store, CATEGORY_TABLE)
    return categories.rank_categories(stored)


def run_top_category_sessions(
    spark: SparkSession, database: str, conditions: str, store: ResultStore
) -> DataFrame:
    """Append each top category's top ten sessions to `category_top10_session_count`, and return that run."""
    top = categories.top_category_sessions(
        _load_filtered_actions(spark, database, Conditions.from_json(conditions))
    )
    counts = top.drop("rank")
    stored = append_run(counts.toDF(*SESSION_COLUMNS), store, SESSION_TABLE)
    return categories.rank_sessions(stored.toDF(TASK_ID, *counts.columns))


def run_page_flow_conversion(
    spark: SparkSession, database: str, conditions: str
) -> DataFrame:
    """Print and return the conversion rate of each hop of the target page flow, which must be given."""
    parsed = Conditions.from_json(conditions)
    flow = parsed.flow()
    rates = materialize(
        pages.page_flow_conversion(
            _load_filtered_actions(spark, database, parsed), flow
        )
    )
    print_lines(rates.orderBy(*pages.TRANSITION_KEYS), "{hop} = {rate}")
    return rates


def run_page_avg_dwell(
    spark: SparkSession, database: str, conditions: str
) -> DataFrame:
    """Print and return each page's mean dwell."""
    dwells = materialize(
        pages.page_avg_dwell(
            _load_filtered_actions(spark, database, Conditions.from_json(conditions))
        )
    )
    print_lines(
        dwells.orderBy("page_id"), "page {page_id}: mean dwell {avg_dwell_ms} ms"
    )
    return dwells


def run_offline_reports(
    spark: SparkSession,
    database: str,
    conditions: str,
    folder: str,
    task_id: str | None = None,
) -> DataFrame:
    """Store all four reports as `<folder>/<report>/taskId=<task id>`, and return the run's control totals.

    A report is marked complete once it is written. Given the task id and conditions of a stopped run, only
    the reports that are still missing are computed. Other runs' results are never touched.
    """
    run = _ReportRun(spark, conditions, folder, task_id)
    top, sessions, rates, dwells = run.reports(
        _load_filtered_actions(spark, database, run.conditions)
    )
    return (
        _control_totals("top_categories", top, "click_count")
        .union(_control_totals("top_category_sessions", sessions, "click_count"))
        .union(_control_totals("page_flow_conversion", rates, "hop_count"))
        .union(_control_totals("page_avg_dwell", dwells, "avg_dwell_ms"))
    )


def run_reports_without_automated(
    spark: SparkSession,
    database: str,
    conditions: str,
    folder: str,
    task_id: str | None = None,
) -> DataFrame:
    """Store the four reports on both sites with and without automated sessions, and return them side by side.

    The tables are `all_<report>`, `human_<report>` and `automated_sessions`, stored and resumed as by
    `run_offline_reports`. Sessions are judged on the whole logs, whatever the date bounds. Actions without a
    session are in both versions.
    """
    main, mobile = (read_table(spark, database, table) for table in ACTION_LOGS)
    raw = main.union(mobile)
    reviews = read_table(spark, database, "session_reviews")
    run = _ReportRun(spark, conditions, folder, task_id)
    flagged = run.stored(
        "automated_sessions",
        lambda: automated_sessions(normalize_actions(raw), reviews).filter("automated"),
    )
    actions = normalize_actions(
        filter_date_range(raw, run.conditions.start_date, run.conditions.end_date)
    )
    return compare_reports(
        run.reports(actions, "all_"),
        run.reports(drop_automated_sessions(actions, flagged), "human_"),
    )


class _ReportRun:
    """The results under one task id, which is bound to the conditions that it was started with."""

    def __init__(
        self, spark: SparkSession, conditions: str, folder: str, task_id: str | None
    ):
        task_id = task_id or new_task_id()
        if not re.fullmatch(r"[\w.-]+", task_id, re.ASCII):
            raise ValueError(
                "a task id may hold only letters, digits, dots, hyphens and underscores"
            )
        self.conditions = Conditions.from_json(conditions)
        self._flow = self.conditions.flow()
        self._spark = spark
        self._folder = folder
        self._partition = f"{TASK_ID}={task_id}"
        print(f"task id {task_id}")
        started_with = self.stored(
            "conditions",
            lambda: spark.sql("SELECT :text AS conditions", {"text": conditions}),
        )
        if Conditions.from_json(started_with.first().conditions) != self.conditions:
            raise ValueError(f"task {task_id} was started with other conditions")

    def stored(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """This run's rows of a table, computed only if they are not complete yet."""
        table = Folder(self._spark, f"{self._folder}/{name}")
        reader = self._spark.read
        if not table.is_complete(self._partition):
            rows = compute()
            table.write(self._partition, rows)
            reader = reader.schema(rows.schema)
        return reader.parquet(f"{table.path}/{self._partition}")

    def reports(self, actions: DataFrame, prefix: str = "") -> StandardReports:
        top = self.stored(
            f"{prefix}top_categories", lambda: categories.top_categories(actions)
        )
        session_clicks = categories.category_session_clicks(actions, metrics=top)
        sessions = self.stored(
            f"{prefix}top_category_sessions",
            lambda: categories.rank_sessions(session_clicks),
        )
        # Ordering the sessions is the costly part of both page reports, so it is done and stored once.
        hops = self.stored(
            f"{prefix}hop_times", lambda: pages.aggregate_transitions(actions)
        )
        rates = self.stored(
            f"{prefix}page_flow_conversion",
            lambda: pages.conversion_rates(hops, actions, self._flow),
        )
        dwells = self.stored(f"{prefix}page_avg_dwell", lambda: pages.mean_dwell(hops))
        return StandardReports(top, sessions, rates, dwells)


def _control_totals(report: str, rows: DataFrame, column: str) -> DataFrame:
    return rows.agg(
        lit(report).alias("report"),
        count("*").alias("row_count"),
        coalesce(F.sum(column), lit(0)).alias("control_total"),
    )
