"""Write `store_key, field, value` records to a key-value store such as Redis, and read sets from it."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

RECORDS_PER_CALL = 1000


class KeyValueClient(Protocol):
    """The subset of the Redis client API used by this module."""

    def hset(self, name: str, *, mapping: Mapping[str, str]) -> object: ...

    def sadd(self, name: str, *members: str) -> object: ...

    def scard(self, name: str) -> int: ...

    def sscan_iter(self, name: str, *, count: int) -> Iterator[str]: ...

    def close(self) -> None: ...


ClientFactory = Callable[[], KeyValueClient]


def publish_records(
    records: DataFrame, connect: ClientFactory, records_per_call: int = RECORDS_PER_CALL
) -> None:
    """Write each record as a set member if its value is null, or as a hash field otherwise.

    Each task opens its own client by calling `connect`, which must be picklable. Values are absolute rather
    than increments, so task retries and republishing are idempotent.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        with closing(connect()) as client:
            while chunk := list(islice(rows, records_per_call)):
                sets, hashes = defaultdict(list), defaultdict(dict)
                for store_key, field, value in chunk:
                    if value is None:
                        sets[store_key].append(field)
                    else:
                        hashes[store_key][field] = value
                for store_key, members in sets.items():
                    client.sadd(store_key, *members)
                for store_key, fields in hashes.items():
                    client.hset(store_key, mapping=fields)

    records.select("store_key", "field", "value").foreachPartition(write_partition)


def get_set_size(connect: ClientFactory, store_key: str) -> int:
    with closing(connect()) as client:
        return client.scard(store_key)


def read_set_members(
    spark: SparkSession, connect: ClientFactory, store_key: str
) -> DataFrame:
    """Read a set into a `member` column, which may contain duplicates.

    Runs as one task because the store scans a set with a single cursor.
    """

    def scan_members(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as client:
            members = client.sscan_iter(store_key, count=RECORDS_PER_CALL)
            while chunk := list(islice(members, RECORDS_PER_CALL)):
                yield pa.record_batch({"member": pa.array(chunk, pa.string())})

    return spark.range(1, numPartitions=1).mapInArrow(scan_members, "member string")


def redis_connector(url: str) -> ClientFactory:
    """Return a client factory for a `redis://` URL. Requires the `redis` package on the executors."""

    def connect() -> KeyValueClient:
        try:
            import redis
        except ImportError as error:
            raise RuntimeError(
                "publishing to Redis needs the redis package on every executor"
            ) from error
        return redis.Redis.from_url(url, decode_responses=True)

    return connect
