import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shoptrail.session import build_session
from tests.odd_shop import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the process time zone. A non-UTC session zone checks that results do not depend on it.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "shoptrail-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir():
    """Return a data directory with two weeks of logs from a small shop."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a data directory of edge cases: ties, duplicates, boundary values and malformed rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def pending_outcomes(request, spark):
    """Run the module's selected jobs concurrently, since jobs on small tables spend most of their time waiting."""
    items = [
        item
        for item in request.session.items
        if item.module is request.module and "outcome" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"]) for item in items
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (job, tables): pool.submit(job, spark, request.getfixturevalue(tables))
        for job, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(pending_outcomes, job, tables):
    """Provide a callable that returns the result of `job(spark, data_dir)` or re-raises its exception.

    `tables` names the fixture that supplies `data_dir`.
    """
    return pending_outcomes[job, tables].result
