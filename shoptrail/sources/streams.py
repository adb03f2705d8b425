"""Streaming sources. Every ad source returns the columns `record_id, arrived_at, message`."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, shiftleft, when

from shoptrail.sources.schemas import SCHEMAS
from shoptrail.sources.tables import table_path

_OFFSET_BITS = 48


def read_table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the declared schema of `table`."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def stream_stored_table(
    spark: SparkSession, data_dir: str, table: str, bytes_per_batch: int
) -> DataFrame:
    """Stream a table directly from the data directory."""
    # Spark can only stream a single file if its path is a glob pattern.
    pattern = (
        re.sub(r"[][*?{}\\]", r"\\\g<0>", table_path(data_dir, table)).removesuffix("t")
        + "[t]"
    )
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )


def parse_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records, deriving `record_id` from the partition and offset."""
    return kafka_df.select(
        (shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")).alias(
            "record_id"
        ),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("message"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of text messages. Requires Spark's Kafka connector on the classpath.

    `options` are passed through to the connector, e.g. credentials or `maxOffsetsPerTrigger`.
    """

    brokers: str
    name: str = "ads_log"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **defaults, **self.options}

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the job's checkpointed offsets, or from the latest offsets if there are none."""
        options = self._options(subscribe=self.name, startingOffsets="latest")
        return parse_kafka_records(spark.readStream.load(format="kafka", **options))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        return parse_kafka_records(
            spark.read.load(format="kafka", **self._options(subscribe=self.name))
        )

    def write(self, messages: DataFrame) -> None:
        """Publish each `value` as a message without a key."""
        messages.write.save(
            format="kafka", mode="append", **self._options(topic=self.name)
        )


@dataclass(frozen=True)
class MessageFolder:
    """A file-based substitute for a Kafka topic, with one UTF-8 message per row.

    The `parquet` format supports any message; `text` is newline-delimited, so messages cannot contain newlines.
    `arrived_at` is the file's modification time. Messages have no offset, so `record_id` is null.
    """

    path: str
    file_format: str = "parquet"

    def _records(self, reader) -> DataFrame:
        return reader.load(
            self.path, self.file_format, "value string", lineSep="\n"
        ).select(
            lit(None).cast("long").alias("record_id"),
            col("_metadata.file_modification_time").alias("arrived_at"),
            col("value").alias("message"),
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._records(spark.readStream)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._records(spark.read)

    def write(self, messages: DataFrame) -> None:
        """Append each `value` as a message. In `text` format, fail on newlines, which would split the message."""
        if self.file_format == "text":
            newline_error = raise_error(
                "a message holds a line break; publish it in the parquet format"
            )
            value = col("value")
            messages = messages.select(
                when(value.contains("\n"), newline_error)
                .otherwise(value)
                .alias("value")
            )
        messages.write.save(self.path, self.file_format, mode="append")
