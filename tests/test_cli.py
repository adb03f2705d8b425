"""End-to-end tests for the CLI."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from shoptrail.cli import STREAM_JOBS, main
from shoptrail.streaming.bans import BlacklistMonitor
from tests.support import bag, fetch_sql_rows

CONDITIONS = json.dumps(
    {"startDate": "2025-03-04", "endDate": "2025-03-15", "targetPageFlow": "1,2"}
)


def test_loads_warehouse_and_runs_reports(spark, odd_dir, tmp_path, capsys):
    main(["load-warehouse", "--data", odd_dir, "--database", "cli_shop"])
    report_args = ["--database", "cli_shop", "--conditions", CONDITIONS]
    main(["top-categories", *report_args, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "category_top10")).drop("taskId")
    assert bag(output_df) == bag(
        fetch_sql_rows(
            odd_dir, "SELECT * EXCLUDE rank FROM period_categories WHERE rank <= 10"
        )
    )
    capsys.readouterr()
    main(["page-flow", *report_args])
    assert capsys.readouterr().out.startswith("1-2 = 0.")


def test_warehouse_persists_across_processes(spark, odd_dir, tmp_path):
    command = [sys.executable, "-m", "shoptrail", "--conf", "spark.ui.enabled=false"]
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    load_args = ["load-warehouse", "--data", odd_dir]
    for args in (
        load_args,
        load_args,
        ["top-categories", "--conditions", CONDITIONS, "--output", str(tmp_path)],
    ):
        subprocess.run(
            [*command, *args, "--database", "shop"],
            cwd=tmp_path,
            env=env,
            check=True,
            timeout=600,
        )
    output_df = spark.read.parquet(str(tmp_path / "category_top10")).drop("taskId")
    assert bag(output_df) == bag(
        fetch_sql_rows(
            odd_dir, "SELECT * EXCLUDE rank FROM period_categories WHERE rank <= 10"
        )
    )


def test_stream_consumes_published_clicks(spark, odd_dir, tmp_path):
    message_args = ["--messages", str(tmp_path / "messages")]
    main(["publish-clicks", "--data", odd_dir, *message_args])
    main(
        [
            "stream",
            "blacklist",
            *message_args,
            "--folder",
            str(tmp_path / "job"),
            "--data",
            odd_dir,
            "--once",
        ]
    )
    assert bag(BlacklistMonitor(spark, tmp_path / "job").result()) == bag(
        fetch_sql_rows(odd_dir, "FROM blacklist")
    )


def test_run_command_writes_plan_result(spark, odd_dir, tmp_path):
    main(["run", "rank_ads", "--data", odd_dir, "--output", str(tmp_path)])
    assert bag(spark.read.parquet(str(tmp_path / "results/rank_ads"))) == bag(
        fetch_sql_rows(odd_dir, "FROM ranked_ads")
    )


@pytest.mark.parametrize(
    "words", [[], ["run"], ["stream"], *(["stream", job] for job in STREAM_JOBS)]
)
def test_help_does_not_require_spark(words, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*words, "--help"])
    assert exc_info.value.code == 0 and "usage: shoptrail" in capsys.readouterr().out
