"""Test that every plan with a reference SQL statement exactly matches that statement's result in DuckDB."""

import pytest

from shoptrail.plans.catalog import all_plans, sql_statements
from tests.support import bag, run_sql

PLANS = all_plans()
STATEMENTS = sql_statements()


def make_plan_runner(name):
    def run(spark, data_dir):
        result_df = PLANS[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    return run


@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("name", "job"),
    [pytest.param(name, make_plan_runner(name), id=name) for name in STATEMENTS],
)
def test_plan_matches_reference_sql(request, outcome, name, tables):
    columns, rows = outcome()
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(tables), STATEMENTS[name]
    )
    assert columns == expected_columns
    assert bag(rows) == bag(expected_rows)
    assert rows or tables == "empty_dir"


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize(
    "job",
    [
        pytest.param(make_plan_runner(name), id=name)
        for name in PLANS
        if name not in STATEMENTS
    ],
)
def test_plans_without_sql_return_no_rows_for_empty_tables(outcome):
    _, rows = outcome()
    assert rows == []
