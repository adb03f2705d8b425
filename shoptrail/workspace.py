"""Shared storage for intermediate results, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

MIN_ROWS_PER_TASK = 200_000
MAX_ROWS_PER_TASK = 5_000_000

_COMPLETE_MARKER = "_COMPLETE"
_NOTE_FILE = "_NOTE"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under `spark.checkpoint.dir`. One application's folders share a parent."""
    return f"{_get_checkpoint_root(spark)}/shoptrail-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def session_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            elif value != changes[key]:
                spark.conf.set(key, value)


def materialize(rows: DataFrame, drop_shuffles: bool = False) -> DataFrame:
    """Write `rows` to shared storage and return a DataFrame that reads the written files.

    This truncates the lineage and gives the optimizer an actual size instead of an estimate. `drop_shuffles`
    deletes the executors' shuffle files as soon as the write completes, without waiting for garbage collection.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "stage")
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS if drop_shuffles else {}):
        rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def clone_session(spark: SparkSession, changes: Mapping[str, str]) -> SparkSession:
    """Clone the session with configuration overrides that do not affect other jobs."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in changes.items():
        session.conf.set(key, value)
    return session


def read_materialized(materialized_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a result of `materialize` in another session."""
    return spark.read.schema(materialized_df.schema).parquet(
        _materialized_paths[materialized_df]
    )


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read again. Ignore other DataFrames."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            spark = df.sparkSession
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def hash_repartition(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys` with an explicit shuffle partition count, so AQE does not coalesce small partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def choose_aggregation_partitions(rows: DataFrame) -> int:
    """Choose a partition count for rows that are repeatedly aggregated by key.

    Each task shuffles its own partial sum per key, so the count is capped at the number of cores unless
    partitions would become too large.
    """
    row_count = rows.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(
        row_count // MIN_ROWS_PER_TASK + 2,
        max(num_cores, row_count // MAX_ROWS_PER_TASK + 2),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist on exit. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._written: set[str] = set()

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def make(self, name: str) -> None:
        self._files.mkdirs(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def write(
        self,
        name: str,
        rows: DataFrame,
        note: str = "",
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Write `rows` to a subdirectory as Parquet with optional `note` metadata, then add a completion marker."""
        rows.write.options(**options or {}).parquet(
            f"{self.path}/{name}", mode="overwrite"
        )
        if note:
            with closing(
                self._files.create(self._child(f"{name}/{_NOTE_FILE}"))
            ) as stream:
                stream.write(note.encode())
        self._files.create(self._child(f"{name}/{_COMPLETE_MARKER}")).close()
        self._written.add(name)

    def note(self, name: str) -> str:
        if not self.has(f"{name}/{_NOTE_FILE}"):
            return ""
        with closing(self._files.open(self._child(f"{name}/{_NOTE_FILE}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def is_complete(self, name: str) -> bool:
        return self.has(f"{name}/{_COMPLETE_MARKER}")

    def names(self) -> list[str]:
        return [path.split("/")[-1] for path in self._matching("*")]

    def complete_names(self) -> list[str]:
        """Return the names of subdirectories that have a completion marker."""
        return [path.split("/")[-2] for path in self._matching(f"*/{_COMPLETE_MARKER}")]

    def _matching(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._child(pattern)) or []
        ]

    def discard(self, name: str) -> None:
        """Delete a subdirectory only if this instance wrote it."""
        if name in self._written:
            self._files.delete(self._child(name), True)
            self._written.remove(name)
