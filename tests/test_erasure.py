"""Erasing closed accounts. All accounts and messages are made up for the tests."""

import pyarrow.parquet as pq
import pytest

from shoptrail.jobs.erasure import (
    LOGS,
    ErasureError,
    erase_closed_accounts,
    verify_erased,
)
from shoptrail.operators import joins
from shoptrail.sources.tables import read_input, table_path
from tests.support import (
    make_action,
    parse_timestamp,
    bag,
    click,
    failing_write,
    make_df,
    write_tables,
)

NOW = parse_timestamp("2025-03-05 23:30:00")
RETAINED_ROWS = {
    "user_visit_action": [make_action("a", NOW, user_id=1)] * 2
    + [make_action("A", NOW), make_action(" ", NOW), make_action(None, None)],
    "mobile_visit_action": [make_action("c", NOW)],
    "ads_log": [
        click(NOW, "07"),
        click(NOW, "9"),
        click(NOW, "-1"),
        {"arrived_at": NOW, "message": "x N a 7 1"},
    ],
}
ERASED_ROWS = {
    "user_visit_action": [
        make_action("a", NOW, user_id=7),
        make_action(" ", NOW, user_id=7),
        make_action("b", NOW),
    ],
    "mobile_visit_action": [
        make_action("a", NOW),
        make_action("b", "2025-03-06 00:00:00", user_id=8),
    ],
    "ads_log": [click(NOW, "7"), click(NOW, "8")],
}
EXPECTED_COUNTS = [
    ("user_visit_action", "2025-03-05", 7, 3, 4),
    ("user_visit_action", "", 1, 0, 1),
    ("mobile_visit_action", "2025-03-05", 2, 1, 1),
    ("mobile_visit_action", "2025-03-06", 1, 1, 0),
    ("ads_log", "2025-03-05", 6, 2, 4),
]


@pytest.fixture
def source(tmp_path):
    logs = {table: RETAINED_ROWS[table] + ERASED_ROWS[table] for table in LOGS}
    return write_tables(tmp_path / "source", user_info=[{"user_id": 1}], **logs)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_erases_only_rows_linked_to_closed_accounts(
    spark, source, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    target = str(tmp_path / "target")
    assert bag(erase_closed_accounts(spark, source, target)) == bag(EXPECTED_COUNTS)
    for table in LOGS:
        assert bag(read_input(spark, target, table)) == bag(
            make_df(spark, table, RETAINED_ROWS[table])
        )
        assert (
            pq.read_table(table_path(target, table)).schema
            == pq.read_table(table_path(source, table)).schema
        )


def test_erasure_resumes_after_failure_and_is_idempotent(spark, source, tmp_path):
    target = str(tmp_path / "target")
    with failing_write(2), pytest.raises(OSError):
        erase_closed_accounts(spark, source, target)
    for _ in range(2):
        assert bag(erase_closed_accounts(spark, source, target)) == bag(EXPECTED_COUNTS)


def test_unerased_logs_fail_verification_and_are_not_modified(spark, source):
    with pytest.raises(ErasureError, match="other rows"):
        erase_closed_accounts(spark, source, source)
    with pytest.raises(ErasureError, match="3 closed accounts"):
        verify_erased(spark, source, spark.range(6, 10).toDF("user_id"))
