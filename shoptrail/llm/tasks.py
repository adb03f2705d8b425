"""Helpers for Python tasks: ship this library to executors and access files on shared storage."""

from __future__ import annotations

import io
import os
import uuid
import zipfile
from collections.abc import Callable, Iterator
from hashlib import sha256
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession

import shoptrail
from shoptrail.llm.arrays import BATCH_BYTES, split_text_batches
from shoptrail.workspace import scratch_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library as a zip file so executors can import it without installing it."""
    package_dir = Path(shoptrail.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    uri = qualify_path(spark, f"{scratch_folder(spark, 'library')}.zip")
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    stream.write(buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(path.toUri().toString())
    _shipped_contexts.add(spark.sparkContext)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map `func` over batches of about `batch_bytes` of `text`, producing `schema`. `text` must not be null."""
    ship_library(df.sparkSession)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(batch))
            for batch in split_text_batches(batches, batch_bytes)
        )

    return df.mapInArrow(map_batches, schema)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so tasks resolve it on the same file system as Spark."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_file_atomically(uri: str, content: bytes | pa.Buffer) -> None:
    """Write to a temporary file and rename it, so failed or duplicate task attempts leave no partial file at `uri`."""
    filesystem, path = _locate(uri)
    directory, _, name = path.rpartition("/")
    filesystem.create_dir(directory)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def read_file(uri: str) -> bytes:
    filesystem, path = _locate(uri)
    with filesystem.open_input_file(path) as stream:
        return stream.readall()


def get_mmap_path(uri: str) -> str:
    """Return a local path for memory-mapping an immutable file.

    Files on a mounted file system are used in place. Remote files are cached in each executor's `SparkFiles`
    directory and shared by all its workers; a new executor downloads its own copy.
    """
    if uri.startswith("file:"):
        return _locate(uri)[1]
    local_path = os.path.abspath(SparkFiles.get(sha256(uri.encode()).hexdigest()))
    if not os.path.exists(local_path):
        write_file_atomically(f"file:{local_path}", read_file(uri))
    return local_path
