"""SparkSession builder and default configuration for shoptrail jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These defaults apply only to keys that the deployment has not set. They do not affect results.
STREAM_SETTINGS = {
    # Unlike the default INT96, this encoding has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use RocksDB because per-user streaming state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
PREFERRED_SETTINGS = STREAM_SETTINGS | {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Logs are highly compressed, so even a few megabytes benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "1m",
}


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def build_session(
    app_name: str = "shoptrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and the cluster configuration take precedence over the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        # Capturing the Python call site of every expression dominates plan construction time.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Iterative and streaming jobs use more generated classes than the default cache size of 100.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in get_unset_settings(spark, PREFERRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark
