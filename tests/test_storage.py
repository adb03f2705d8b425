"""Test incremental tables and shared scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from shoptrail.sinks import incremental, pruning
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sinks.incremental import (
    AppendTable,
    SnapshotTable,
    TotalsTable,
    UpsertTable,
)
from shoptrail.workspace import materialize, release_materialized, scratch_folder
from tests.support import bag, failing_write

BATCHES = [[("a", 1), ("b", 2)], [("a", 3)], [], [("b", -2), ("c", 1)], [("a", 5)]]


def make_key_value_df(spark, rows):
    return spark.createDataFrame(rows, "key string, n long")


def make_table(table_cls, spark, path):
    return table_cls(spark, str(path), "key string", "n long", fold_every=2)


@pytest.mark.parametrize(
    ("kind", "before_last", "final"),
    [
        (AppendTable, sum(BATCHES[:-1], []), sum(BATCHES, [])),
        (TotalsTable, [("a", 4), ("c", 1)], [("a", 9), ("c", 1)]),
        (UpsertTable, [("a", 3), ("b", -2), ("c", 1)], [("a", 5), ("b", -2), ("c", 1)]),
        (SnapshotTable, BATCHES[3], BATCHES[4]),
    ],
)
def test_commits_merge_across_compactions_and_are_idempotent(
    spark, tmp_path, kind, before_last, final
):
    table = make_table(kind, spark, tmp_path)
    assert table.read().count() == 0
    for batch_id, rows in enumerate(BATCHES):
        table.commit(make_key_value_df(spark, rows), batch_id)
    for replayed_batch_id in (1, 4):
        table.commit(make_key_value_df(spark, [("z", 99)]), replayed_batch_id)
    reader = make_table(kind, spark, tmp_path)
    assert bag(reader.read()) == bag(final)
    assert bag(reader.read(before=4)) == bag(before_last)
    assert bag(reader.changes(4)) == bag(BATCHES[4])
    assert len({path.split("/")[-2] for path in reader.read().inputFiles()}) <= 2


def test_partially_written_batch_is_invisible_and_can_be_retried(spark, tmp_path):
    table = make_table(TotalsTable, spark, tmp_path)
    with failing_write(1), pytest.raises(OSError):
        table.commit(make_key_value_df(spark, [("a", 1)]), 0)
    assert not table.has_batch(0) and table.read().count() == 0
    table.commit(make_key_value_df(spark, [("a", 1)]), 0)
    assert bag(table.read()) == bag([("a", 1)])


def test_table_instance_deletes_only_its_own_superseded_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "READER_GRACE_SECONDS", 0)
    make_table(TotalsTable, spark, tmp_path).commit(
        make_key_value_df(spark, [("a", 1)]), 0
    )
    table = make_table(TotalsTable, spark, tmp_path)
    for batch_id in (1, 2, 3):
        table.commit(make_key_value_df(spark, [("a", 1)]), batch_id)
    remaining_folders = {
        path.name.removeprefix("batches_") for path in tmp_path.iterdir()
    }
    assert remaining_folders == {"0_0_0", "0_1_1", "2_2_0", "3_3_0"}
    assert bag(table.read()) == bag([("a", 4)])
    assert table.superseded_folders() == [f"{tmp_path}/batches_0_0_0"]


def test_batch_metadata_survives_failure_after_compaction(spark, tmp_path):
    table = make_table(TotalsTable, spark, tmp_path)
    assert table.note() == {}
    for batch_id in (0, 1):
        table.commit(make_key_value_df(spark, []), batch_id, {"seen": batch_id})
    with failing_write(2), pytest.raises(OSError):
        table.commit(make_key_value_df(spark, []), 2, {"seen": 2})
    assert make_table(TotalsTable, spark, tmp_path).note() == {"seen": 1}


def test_release_deletes_only_materialized_copies(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(source_df)
    folder = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    release_materialized(source_df, materialized_df.select("id"))
    assert materialized_df.count() == 3
    release_materialized(materialized_df, materialized_df)
    assert not folder.exists() and source_df.count() == 3


@pytest.mark.parametrize("index", [None, "key"])
@pytest.mark.parametrize("max_ranges", [64, 1])
def test_lookup_returns_requested_keys_at_any_pruning_granularity(
    spark, tmp_path, monkeypatch, max_ranges, index
):
    monkeypatch.setattr(pruning, "MAX_RANGES", max_ranges)
    rows = [(date(2025, 3, day), key, day) for day in (1, 2, 3) for key in "ab"]
    table = TotalsTable(
        spark, str(tmp_path), "day date, key string", "n long", index=index
    )
    table.commit(spark.createDataFrame(rows, table.columns), 0)
    keys_df = spark.createDataFrame([rows[0], rows[0], rows[5]], table.columns).drop(
        "n"
    )
    assert bag(table.lookup(keys_df)) == bag([rows[0], rows[5]])


def test_blacklist_deduplicates_users_from_concurrent_writers(
    spark, tmp_path, monkeypatch
):
    def make_users_df(*user_ids):
        return spark.createDataFrame(
            [(user_id,) for user_id in user_ids], "user_id string"
        )

    first, second = (
        Blacklist(spark, str(tmp_path), writer) for writer in ("first", "second")
    )
    assert first.add(make_users_df("a", "a", "b")) == 2
    version = first.version()
    assert second.add(make_users_df("b", "c")) == 1
    assert bag(first.added_since(version)) == bag([("c", None)])
    # Simulate a stale read: the second writer reads the blacklist before the first commits.
    monkeypatch.setattr(second, "users", make_users_df)
    second.add(make_users_df("a"))
    assert bag(first.users()) == bag(make_users_df("a", "b", "c"))


def test_scratch_folder_requires_shared_storage_on_cluster():
    cluster_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    configured_spark = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_folder(configured_spark, "stage").startswith(
        "hdfs:///shared/shoptrail-app/stage-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=cluster_context, conf={}), "stage")
