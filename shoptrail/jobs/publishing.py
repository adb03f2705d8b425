"""Publish stored clicks and derived results to external systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from shoptrail.analytics.ads import daily_geo_ad_counts, daily_user_ad_counts
from shoptrail.analytics.bans import build_blacklist
from shoptrail.analytics.serving import dashboard_records
from shoptrail.sinks.keyvalue import ClientFactory, publish_records
from shoptrail.sources.messages import encode_ad_clicks, parse_ad_clicks
from shoptrail.sources.streams import MessageFolder, KafkaTopic
from shoptrail.workspace import materialize


def publish_ad_clicks(
    records: DataFrame, target: KafkaTopic | MessageFolder
) -> DataFrame:
    """Publish one wire-format message per click; return the count (`copies`) of each `message` in the target."""
    target.write(encode_ad_clicks(parse_ad_clicks(records)))
    return (
        target.read(records.sparkSession)
        .groupBy("message")
        .agg(count("*").alias("copies"))
    )


def rebuild_serving_records(
    clicks: DataFrame,
    banned: DataFrame,
    connect: ClientFactory | None = None,
    with_user_counters: bool = False,
) -> DataFrame:
    """Compute all key-value records from the click history, and publish them through `connect` if given."""
    counters = daily_user_ad_counts(clicks)
    blacklist = build_blacklist(counters, banned)
    records = dashboard_records(
        daily_geo_ad_counts(clicks), blacklist, counters if with_user_counters else None
    )
    if connect is not None:
        records = materialize(records)
        publish_records(records, connect)
    return records
