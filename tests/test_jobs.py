"""Tests for batch jobs: correctness against hand-computed results, and rerun behavior."""

import json
import uuid
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from shoptrail.analytics.saved_reports import parse_valid_conditions
from shoptrail.jobs import reports
from shoptrail.jobs.daily import GeoCountLoader, refresh_category_days
from shoptrail.jobs.warehouse import WAREHOUSE_TABLES, create_database, load_warehouse
from shoptrail.plans import ads, fraud, visitors, warehouse
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sinks.results import JdbcResults, ParquetResults
from shoptrail.sinks.tables import replace_catalog_table
from shoptrail.sources.schemas import SchemaError
from shoptrail.sources.tables import read_input, read_table
from tests.support import (
    make_action,
    make_arrow_table,
    parse_timestamp,
    bag,
    click,
    failing_write,
    make_df,
    make_recording_store,
    fetch_sql_rows,
    write_tables,
)

ACTIONS = [
    make_action("s1", "2019-07-14 10:00:00", 1, click_category_id=7),
    make_action(
        "s1", "2019-07-14 10:00:05", 2, click_category_id=7, order_category_ids="9"
    ),
    make_action("s1", "2019-07-14 10:00:05", 3, order_category_ids="7,8,8,"),
    make_action("s1", "2019-07-14 10:00:09", 1, pay_category_ids="8,5"),
    make_action("s2", "2019-07-14 11:00:00", 1, click_category_id=8),
    make_action("s2", "2019-07-14 11:00:02", 9, order_category_ids=" "),
    make_action("s2", "2019-07-14 11:00:03", 2, click_category_id=7),
    make_action("s3", "2019-07-14 23:59:58", 1),
    make_action("s3", "2019-07-15 00:00:01", 2),
]
TOP_CATEGORIES = [("7", 3, 1, 0, 1), ("8", 1, 2, 1, 2), ("5", 0, 0, 1, 3)]
TOP_SESSIONS = [("7", "s1", 2, 1), ("7", "s2", 1, 2), ("8", "s2", 1, 1)]
PAGE_FLOW_CONDITIONS = {"targetPageFlow": "1,2,3,4"}


def new_database_name():
    return f"shop_{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def database(spark):
    """Create a warehouse database that uses the legacy column name `date` for `action_date`."""
    db_name = new_database_name()
    create_database(spark, db_name)
    actions = make_df(spark, "user_visit_action", ACTIONS).withColumnRenamed(
        "action_date", "date"
    )
    replace_catalog_table(actions, db_name, "user_visit_action")
    return db_name


@pytest.fixture(params=["parquet", "jdbc"])
def store(request, spark, tmp_path):
    if request.param == "parquet":
        return ParquetResults(str(tmp_path))
    # Derby ships with Spark and runs as an embedded in-memory database.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcResults(f"jdbc:derby:memory:{new_database_name()};create=true")


def test_category_rankings_are_appended_with_distinct_task_ids(spark, database, store):
    first_run = reports.run_top_categories(spark, database, "{}", store)
    second_run = reports.run_top_categories(
        spark, database, "{}", store, count_pays=False
    )
    assert bag(first_run.drop("taskId")) == bag(TOP_CATEGORIES)
    assert bag(second_run.drop("taskId")) == bag([("7", 3, 1, 0, 1), ("8", 1, 2, 0, 2)])
    output_df = store.read(spark, "category_top10")
    assert output_df.columns == [
        "taskId",
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
    ]
    assert sorted(bag(output_df.select("taskId")).values()) == [2, 3]


def test_session_ranking_uses_expected_table_and_column_names(spark, database, store):
    assert bag(
        reports.run_top_category_sessions(spark, database, "{}", store).drop("taskId")
    ) == bag(TOP_SESSIONS)
    output_df = store.read(spark, "category_top10_session_count")
    assert output_df.columns == ["taskId", "categoryId", "sessionId", "clickCount"]


def test_page_flow_prints_rates_and_date_filter_truncates_sessions(
    spark, database, capsys
):
    rates = reports.run_page_flow_conversion(
        spark, database, json.dumps(PAGE_FLOW_CONDITIONS)
    )
    assert bag(rates) == bag([(1, 2, "1-2", 2, 4, 0.5), (2, 3, "2-3", 1, 3, 1 / 3)])
    capsys.readouterr()
    reports.run_page_flow_conversion(
        spark, database, json.dumps(PAGE_FLOW_CONDITIONS | {"endDate": "2019-07-14"})
    )
    assert capsys.readouterr().out == "1-2 = 0.25\n2-3 = 0.5\n"
    with pytest.raises(ValueError, match="targetPageFlow"):
        reports.run_page_flow_conversion(spark, database, "{}")


def test_mean_dwell_time_is_rounded_down(spark, database, capsys):
    dwell_times = reports.run_page_avg_dwell(spark, database, "{}")
    assert bag(dwell_times) == bag(
        [(1, 3, 3333), (2, 1, 0), (3, 1, 4000), (9, 1, 1000)]
    )
    assert capsys.readouterr().out.splitlines()[0] == "page 1: mean dwell 3333 ms"


def test_resume_after_failure_writes_only_missing_reports(spark, database, tmp_path):
    def run_reports(task_id, **date_bounds):
        return bag(
            reports.run_offline_reports(
                spark,
                database,
                json.dumps(PAGE_FLOW_CONDITIONS | date_bounds),
                str(tmp_path),
                task_id,
            )
        )

    with failing_write(3), pytest.raises(OSError):
        run_reports("first")
    committed_files = set((tmp_path / "top_categories").rglob("*.parquet"))
    expected_totals = {
        "top_categories": (3, 4),
        "top_category_sessions": (3, 4),
        "page_flow_conversion": (2, 3),
        "page_avg_dwell": (4, 8333),
    }
    assert run_reports("first") == bag(
        (report, *totals) for report, totals in expected_totals.items()
    )
    assert set((tmp_path / "top_categories").rglob("*.parquet")) == committed_files
    assert run_reports("second", startDate="2030") == bag(
        (report, 0, 0) for report in expected_totals
    )
    assert spark.read.parquet(str(tmp_path / "page_avg_dwell")).count() == 4
    with pytest.raises(ValueError, match="task id"):
        run_reports("../first")
    with pytest.raises(ValueError, match="other conditions"):
        run_reports("first", startDate="2030")


def test_warehouse_load_is_idempotent(spark, odd_dir):
    db_name = new_database_name()
    for _ in range(2):
        load_warehouse(spark, odd_dir, db_name)
    for table in WAREHOUSE_TABLES:
        assert bag(read_table(spark, db_name, table)) == bag(
            read_input(spark, odd_dir, table)
        )


def test_warehouse_load_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    cities = (
        make_arrow_table("city_info", [])
        .select(["area", "city_name"])
        .rename_columns(["city_id", "city_name"])
    )
    pq.write_table(cities, f"{write_tables(tmp_path)}/city_info.parquet")
    db_name = new_database_name()
    with pytest.raises(
        SchemaError, match="city_id should be bigint but is string; area .* is missing"
    ):
        load_warehouse(spark, str(tmp_path), db_name)
    assert not spark.catalog.databaseExists(db_name)


def test_validation_routes_every_row_to_checked_or_quarantine(spark, odd_dir, tmp_path):
    warehouse.validate_actions(spark, odd_dir, tmp_path)
    valid_df = spark.read.parquet(f"{tmp_path}/validated_actions/status=checked")
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/validated_actions/status=quarantine"
    )
    assert bag(valid_df.union(quarantine_df).drop("failed_rules")) == bag(
        read_input(spark, odd_dir, "user_visit_action")
    )
    assert all(row.failed_rules for row in quarantine_df.collect())
    assert set(bag(valid_df).values()) == {1}


def test_rerun_overwrites_output_table(spark, odd_dir, empty_dir, tmp_path):
    assert visitors.session_summary(spark, odd_dir, tmp_path).count() > 0
    assert visitors.session_summary(spark, empty_dir, tmp_path).count() == 0


def test_refresh_overwrites_only_requested_days(spark, tmp_path):
    def make_action_log(*days):
        rows = [
            make_action("s", f"2025-03-0{day} 23:59:59", click_category_id=7)
            for day in days
        ]
        return make_df(spark, "user_visit_action", rows)

    refresh_category_days(make_action_log(1, 2, 3), str(tmp_path))
    output_df = refresh_category_days(
        make_action_log(2, 2, 3, 3, 3),
        str(tmp_path),
        [date(2025, 3, 1), date(2025, 3, 3)],
    )
    assert bag(output_df.selectExpr("day(day)", "click_count")) == bag([(2, 1), (3, 3)])


def test_merge_resumes_after_failure_and_is_idempotent(spark, tmp_path):
    clicked_at = parse_timestamp("2025-03-03 23:59:59")
    records = make_df(
        spark,
        "ads_log",
        [
            click(clicked_at, arrived=clicked_at + timedelta(days=delay))
            for delay in (0, 0, 1, 3)
        ],
    )
    loader = GeoCountLoader(spark, str(tmp_path))
    with failing_write(2), pytest.raises(OSError):
        loader.merge(records)
    assert bag(loader.table.read().select("click_count", "load_count")) == bag([(2, 1)])
    expected = [
        (date(2025, 3, 3), "N", "a", "1", 4, date(2025, 3, 3), date(2025, 3, 6), 3)
    ]
    for _ in range(2):
        assert bag(GeoCountLoader(spark, str(tmp_path)).merge(records)) == bag(expected)


def test_incomplete_load_is_not_silently_finalized(spark, tmp_path):
    morning_click = click(parse_timestamp("2025-03-03 10:00:00"))
    afternoon_click = click(parse_timestamp("2025-03-03 15:00:00"))
    loader = GeoCountLoader(spark, str(tmp_path))
    assert (
        loader.merge(
            make_df(spark, "ads_log", [morning_click]), through=date(2025, 3, 2)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="not complete"):
        loader.merge(make_df(spark, "ads_log", []), through=date.max)
    assert (
        loader.merge(
            make_df(
                spark,
                "ads_log",
                [morning_click, click(datetime.now() + timedelta(minutes=9))],
            )
        ).count()
        == 1
    )
    with pytest.raises(
        ValueError, match="2025-03-03 was merged with 1 records but has 2"
    ):
        loader.merge(make_df(spark, "ads_log", [morning_click, afternoon_click]))


def test_predicate_pushdown_skips_merged_loads_and_keeps_missed_loads(spark, tmp_path):
    clicks = [click(parse_timestamp(f"2025-03-0{day} 10:00:00")) for day in range(1, 7)]
    loader = GeoCountLoader(spark, str(tmp_path))
    loader.merge(
        make_df(spark, "ads_log", [clicks[0], clicks[1], clicks[3], clicks[4]])
    )
    pending_df = loader.due(
        read_input(spark, write_tables(tmp_path / "data", ads_log=clicks), "ads_log")
    )
    assert sorted(row.arrived_at.day for row in pending_df.collect()) == [3, 5, 6]
    assert (
        "PushedFilters: [Or(LessThan(arrived_at,"
        in pending_df._jdf.queryExecution().executedPlan().toString()
    )


def test_reports_on_data_dir_drop_temp_database_and_preserve_input(spark, odd_dir):
    databases_before = spark.catalog.listDatabases()
    assert warehouse.run_offline_reports(spark, odd_dir).count() == 4
    assert spark.catalog.listDatabases() == databases_before
    assert read_input(spark, odd_dir, "user_visit_action").count() > 0


def test_blacklist_backfill_preserves_existing_users_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    blacklist = Blacklist(spark, f"{tmp_path}/blacklist")
    blacklist.add(make_df(spark, "banned_users", [{"user_id": "by_hand"}]))
    for _ in range(2):
        fraud.blacklist_backfill(spark, odd_dir, tmp_path)
        assert bag(blacklist.users()) == bag(
            [("by_hand",), *fetch_sql_rows(odd_dir, "FROM blacklist")]
        )
        assert blacklist.version() == {"manual": 0, "backfill": 0}


def test_publishing_serving_records_is_idempotent(spark, odd_dir, tmp_path):
    connect, read_store = make_recording_store(tmp_path / "store")
    for _ in range(2):
        records = ads.serving_records(spark, odd_dir, connect, with_user_counters=True)
        assert bag(read_store()) == bag(records)
    assert ("date:ads:user:click", "2025-03-05_1_bot_100", "100") in read_store()


def test_invalid_conditions_are_logged_and_skipped(spark, caplog):
    rows = [
        {"condition_id": n, "params": text}
        for n, text in enumerate([json.dumps(PAGE_FLOW_CONDITIONS), "{}", "{"])
    ]
    valid_conditions = parse_valid_conditions(
        make_df(spark, "job_conditions", rows), needs_flow=True
    )
    assert bag(valid_conditions) == bag([(0, None, None, "1,2,3,4")])
    assert caplog.messages == [
        "condition 1 has no targetPageFlow and is skipped",
        "condition 2 is not a JSON object and is skipped",
    ]
