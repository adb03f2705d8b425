"""Clickstream and ad-click analytics on Spark."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import daily, erasure, publishing, reports, warehouse
from shoptrail.plans.catalog import all_plans
from shoptrail.session import build_session
from shoptrail.sinks.console import preview
from shoptrail.sinks.keyvalue import redis_connector
from shoptrail.sinks.results import JdbcResults, ParquetResults, ResultStore
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.conditions import Conditions
from shoptrail.sources.streams import MessageFolder, KafkaTopic, read_table_stream
from shoptrail.sources.tables import has_input, read_clicks, read_input
from shoptrail.streaming import (
    bans,
    bursts,
    ingest,
    page_hops,
    rankings,
    serving,
    totals,
    trends,
)
from shoptrail.streaming.job import AVAILABLE_NOW_TRIGGER

STREAM_JOBS = {
    "blacklist": bans.BlacklistMonitor,
    "blacklist-counters": bans.BlacklistCounters,
    "geo-ad-counts": totals.GeoAdCounts,
    "area-top-ads": rankings.AreaTopAds,
    "click-trend": trends.ClickTrend,
    "live-serving": serving.LiveServing,
    "ingest-clicks": ingest.IngestClicks,
    "dedup-clicks": ingest.DedupClicks,
    "click-conversions": ingest.ClickConversions,
    "clean-top-ads": rankings.CleanTopAds,
    "hourly-trend": trends.AdTrend,
    "closed-day-counts": totals.ClosedDayCounts,
    "click-bursts": bursts.ClickBursts,
    "ad-audience": totals.AdAudience,
    "area-users": totals.AreaUsers,
    "top-categories": rankings.HourlyTopCategories,
    "page-hops": page_hops.PageTransitionStats,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    args.handler(build_session(f"shoptrail {args.command}", dict(args.conf)), args)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shoptrail", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    _add_report_commands(subparsers)
    _add_maintenance_commands(subparsers)
    _add_stream_commands(subparsers.add_parser("stream", help="Run a streaming job."))
    _add_plan_commands(
        subparsers.add_parser("run", help="Run a plan on a data folder.")
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _options_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text("utf-8"))


def _command(subparsers, name: str, doc_source, handler) -> ArgumentParser:
    description = inspect.getdoc(doc_source)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(handler=handler)
    return command


def _add_data_option(command: ArgumentParser, required: bool = True) -> None:
    command.add_argument(
        "--data",
        required=required,
        help="folder that holds the tables as <table>.parquet",
    )


def _add_report_commands(subparsers) -> None:
    def add_report_command(name: str, job, handler) -> ArgumentParser:
        command = _command(subparsers, name, job, handler)
        command.add_argument("--database", required=True)
        command.add_argument(
            "--conditions",
            default="{}",
            help="JSON with startDate, endDate, targetPageFlow",
        )
        return command

    def handle_top_categories(spark: SparkSession, args: Namespace) -> None:
        store = _result_store(args)
        count_pays = not args.no_payments
        preview(
            reports.run_top_categories(
                spark, args.database, args.conditions, store, count_pays
            )
        )

    def handle_top_sessions(spark: SparkSession, args: Namespace) -> None:
        preview(
            reports.run_top_category_sessions(
                spark, args.database, args.conditions, _result_store(args)
            )
        )

    def handle_page_flow(spark: SparkSession, args: Namespace) -> None:
        reports.run_page_flow_conversion(spark, args.database, args.conditions)

    def handle_page_dwell(spark: SparkSession, args: Namespace) -> None:
        reports.run_page_avg_dwell(spark, args.database, args.conditions)

    def handle_all_reports(spark: SparkSession, args: Namespace) -> None:
        preview(
            reports.run_offline_reports(
                spark, args.database, args.conditions, args.output, args.task_id
            )
        )

    def handle_human_reports(spark: SparkSession, args: Namespace) -> None:
        preview(
            reports.run_reports_without_automated(
                spark, args.database, args.conditions, args.output, args.task_id
            )
        )

    command = add_report_command(
        "top-categories", reports.run_top_categories, handle_top_categories
    )
    command.add_argument(
        "--no-payments", action="store_true", help="leave payments out of the ranking"
    )
    _add_store_options(command)
    _add_store_options(
        add_report_command(
            "top-sessions", reports.run_top_category_sessions, handle_top_sessions
        )
    )
    add_report_command("page-flow", reports.run_page_flow_conversion, handle_page_flow)
    add_report_command("page-dwell", reports.run_page_avg_dwell, handle_page_dwell)
    _add_run_options(
        add_report_command(
            "all-reports", reports.run_offline_reports, handle_all_reports
        )
    )
    _add_run_options(
        add_report_command(
            "human-reports", reports.run_reports_without_automated, handle_human_reports
        )
    )


def _add_run_options(command: ArgumentParser) -> None:
    command.add_argument("--output", required=True, help="folder for the result tables")
    command.add_argument("--task-id", help="the run to resume")


def _add_store_options(command: ArgumentParser) -> None:
    store_group = command.add_mutually_exclusive_group(required=True)
    store_group.add_argument("--output", help="folder for Parquet result tables")
    store_group.add_argument("--jdbc-url", help="SQL database for the result tables")
    command.add_argument(
        "--jdbc-options",
        type=_options_file,
        default={},
        help="JSON file with credentials",
    )


def _result_store(args: Namespace) -> ResultStore:
    return (
        JdbcResults(args.jdbc_url, args.jdbc_options)
        if args.jdbc_url
        else ParquetResults(args.output)
    )


def _add_maintenance_commands(subparsers) -> None:
    def handle_load(spark: SparkSession, args: Namespace) -> None:
        extra_tables = [
            table
            for table in warehouse.OPTIONAL_TABLES
            if has_input(spark, args.data, table)
        ]
        preview(warehouse.load_warehouse(spark, args.data, args.database, extra_tables))

    def handle_erase(spark: SparkSession, args: Namespace) -> None:
        preview(erasure.erase_closed_accounts(spark, args.data, args.output))

    def handle_refresh(spark: SparkSession, args: Namespace) -> None:
        daily.refresh_category_days(
            read_input(spark, args.data, "user_visit_action"), args.output, args.day
        )

    def handle_publish_clicks(spark: SparkSession, args: Namespace) -> None:
        preview(
            publishing.publish_ad_clicks(
                read_input(spark, args.data, "ads_log"), _channel(args)
            )
        )

    def handle_publish_records(spark: SparkSession, args: Namespace) -> None:
        clicks = read_clicks(spark, args.data)
        banned_users = read_input(spark, args.data, "banned_users")
        publishing.rebuild_serving_records(
            clicks, banned_users, args.connect, args.user_counters
        )

    command = _command(
        subparsers, "load-warehouse", warehouse.load_warehouse, handle_load
    )
    _add_data_option(command)
    command.add_argument("--database", required=True)

    command = _command(
        subparsers, "erase-closed-accounts", erasure.erase_closed_accounts, handle_erase
    )
    _add_data_option(command)
    command.add_argument(
        "--output", required=True, help="data folder for the cleaned logs"
    )

    command = _command(
        subparsers, "refresh-category-days", daily.refresh_category_days, handle_refresh
    )
    _add_data_option(command)
    command.add_argument("--output", required=True, help="folder that holds the table")
    command.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="a day to recount; default all",
    )

    command = _command(
        subparsers,
        "publish-clicks",
        publishing.publish_ad_clicks,
        handle_publish_clicks,
    )
    _add_data_option(command)
    _add_channel_options(command)

    command = _command(
        subparsers,
        "publish-records",
        publishing.rebuild_serving_records,
        handle_publish_records,
    )
    _add_data_option(command)
    command.add_argument(
        "--redis", dest="connect", type=redis_connector, required=True, metavar="URL"
    )
    command.add_argument(
        "--user-counters", action="store_true", help="publish the per-user counters too"
    )


def _add_channel_options(command: ArgumentParser):
    channel_group = command.add_mutually_exclusive_group(required=True)
    channel_group.add_argument("--brokers", help="Kafka bootstrap servers")
    channel_group.add_argument("--messages", help="folder of message files")
    command.add_argument("--topic", default="ads_log")
    command.add_argument(
        "--kafka-options", type=_options_file, default={}, help="JSON file with options"
    )
    command.add_argument(
        "--message-format",
        choices=["parquet", "text"],
        default=MessageFolder.file_format,
    )
    return channel_group


def _channel(args: Namespace) -> KafkaTopic | MessageFolder:
    if args.brokers:
        return KafkaTopic(args.brokers, args.topic, args.kafka_options)
    return MessageFolder(args.messages, args.message_format)


def _add_stream_commands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_class in STREAM_JOBS.items():
        command = _command(subparsers, name, job_class, _run_stream)
        command.add_argument(
            "--folder",
            required=True,
            help="where the job keeps its checkpoints and tables",
        )
        command.add_argument(
            "--every", default="5 seconds", help="time between batches"
        )
        command.add_argument(
            "--once", action="store_true", help="stop after catching up"
        )
        if "ads_log" in job_class.inputs:
            _add_channel_options(command).add_argument(
                "--records", help="folder of Parquet ad records"
            )
        if "user_visit_action" in job_class.inputs:
            command.add_argument(
                "--actions", required=True, help="folder in which action files appear"
            )

        job_params = inspect.signature(job_class).parameters
        if "blacklist_path" in job_params:
            _add_data_option(command, required=False)
            command.add_argument(
                "--blacklist",
                dest="blacklist_path",
                help="a blacklist shared with other jobs",
            )
            command.add_argument(
                "--threshold", type=int, help="daily clicks on one ad that earn a ban"
            )
        if "users" in job_params:
            _add_data_option(command)
        if "flow" in job_params:
            command.add_argument(
                "--flow",
                type=_flow,
                required=True,
                help="page ids, separated by commas",
            )
        if "lateness" in job_params:
            command.add_argument(
                "--lateness", help="how long to keep a day's state, such as '3 days'"
            )
        if "connect" in job_params:
            command.add_argument(
                "--redis", dest="connect", type=redis_connector, metavar="URL"
            )


def _flow(text: str) -> list[int | None]:
    return Conditions(page_flow=text).flow()


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    job_class = STREAM_JOBS[args.job]
    job_params = inspect.signature(job_class).parameters
    options = {
        name: value
        for name, value in vars(args).items()
        if name in job_params and value is not None
    }
    if "users" in job_params:
        options["users"] = read_input(spark, args.data, "user_info")
    job = job_class(spark, **options)
    if "blacklist_path" in job_params and args.data:
        job.blacklist.add(read_input(spark, args.data, "banned_users"))

    def read_stream(table: str) -> DataFrame:
        folder = args.records if table == "ads_log" else args.actions
        return (
            read_table_stream(spark, folder, table)
            if folder
            else _channel(args).stream(spark)
        )

    job.run(
        *map(read_stream, job.inputs),
        trigger=AVAILABLE_NOW_TRIGGER if args.once else {"processingTime": args.every},
    )


def _add_plan_commands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in all_plans().items():
        command = _command(subparsers, name, plan, _run_plan)
        _add_data_option(command)
        command.add_argument(
            "--output", help="folder for the result, and for any tables the plan keeps"
        )


def _run_plan(spark: SparkSession, args: Namespace) -> None:
    plan = all_plans()[args.plan]
    accepts_output_dir = "output_dir" in inspect.signature(plan).parameters
    result = (
        plan(spark, args.data, args.output)
        if accepts_output_dir
        else plan(spark, args.data)
    )
    preview(
        replace_table(result, args.output, f"results/{args.plan}")
        if args.output
        else result
    )
