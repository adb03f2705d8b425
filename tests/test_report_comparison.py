"""Test the standard reports with and without automated sessions."""

import pytest

from shoptrail.cli import main
from shoptrail.plans import predictions, warehouse
from shoptrail.plans.catalog import sql_statements
from tests.support import (
    COMBINED_LOGS_SQL,
    bag,
    failing_write,
    replace_action_log,
    run_sql,
)


def expected_metrics(data_dir, log_sql):
    """Map each (report, position, metric) to its (id, value), using the SQL of the four individual reports."""

    def query_report(report):
        columns, rows = run_sql(
            data_dir, replace_action_log(sql_statements()[report], log_sql)
        )
        return [dict(zip(columns, row)) for row in rows]

    ranks = {row["category_id"]: row["rank"] for row in query_report("top_categories")}
    report_specs = {
        "top_categories": (
            "{rank}",
            "category_id",
            ["click_count", "order_count", "pay_count"],
        ),
        "top_category_sessions": (
            "{category_rank}-{rank}",
            "session_id",
            ["click_count"],
        ),
        "page_flow_conversion": ("{hop}", None, ["hop_count", "visit_count", "rate"]),
        "page_avg_dwell": ("{page_id}", None, ["dwell_count", "avg_dwell_ms"]),
    }
    expected = {}
    for report, (position_format, id_col, metrics) in report_specs.items():
        for row in query_report(report):
            position = position_format.format(
                **row, category_rank=ranks.get(row.get("category_id"))
            )
            expected |= {
                (report, position, metric): (row.get(id_col), float(row[metric]))
                for metric in metrics
            }
    return expected


@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir"])
def test_full_and_human_metrics_match_individual_reports(
    request, spark, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    comparison_df = warehouse.reports_without_automated_sessions(
        spark, data_dir, tmp_path
    )
    predictions_df = predictions.automated_session_detection(spark, data_dir)
    flagged_rows = predictions_df.filter("automated").select("session_id").collect()
    assert bag(
        spark.read.parquet(str(tmp_path / "automated_sessions")).select("session_id")
    ) == bag(flagged_rows)

    flagged_ids = [row.session_id for row in flagged_rows]
    full = expected_metrics(data_dir, COMBINED_LOGS_SQL)
    human = expected_metrics(
        data_dir,
        f"FROM ({COMBINED_LOGS_SQL}) WHERE (session_id IN {flagged_ids}) IS NOT TRUE",
    )
    assert full != human
    missing = (None, None)
    assert bag(comparison_df) == bag(
        (*key, *full.get(key, missing), *human.get(key, missing))
        for key in full | human
    )


def test_failed_warehouse_run_resumes_without_rewriting_output(
    spark, odd_dir, tmp_path
):
    main(["load-warehouse", "--data", odd_dir, "--database", "two_sites"])
    args = [
        "human-reports",
        "--database",
        "two_sites",
        "--output",
        str(tmp_path),
        "--task-id",
        "first",
    ]
    args += ["--conditions", '{"startDate": " ", "targetPageFlow": "1,2"}']
    with failing_write(4), pytest.raises(OSError):
        main(args)
    written_files = set(tmp_path.glob("automated_sessions/*/*.parquet"))
    main(args)
    assert written_files and written_files == set(
        tmp_path.glob("automated_sessions/*/*.parquet")
    )
    assert (
        spark.read.parquet(str(tmp_path / "human_top_categories"))
        .filter("taskId = 'first'")
        .count()
        == 10
    )
