"""Ad click counts, rankings and trends. `clicks` is always the output of `parse_ad_clicks`.

Clicks are assigned to days by event time, even if they arrive late. No blacklist is applied here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lag,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    to_json,
    unix_seconds,
    when,
)

from shoptrail.functions.accounts import age_group, segment_label
from shoptrail.functions.times import HOUR, MINUTE, period_start, add_seconds
from shoptrail.operators.ranking import top_n

GEO_AD = ("day", "area", "city", "ad_id")
USER_AD = ("day", "ad_id", "user_id")
AREA_DAY = ("day", "area")


def count_clicks(clicks: DataFrame, *keys: Column | str) -> DataFrame:
    return clicks.groupBy(*keys).agg(count("*").alias("click_count"))


def sum_clicks(counts: DataFrame, *keys: Column | str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("click_count").alias("click_count"))


def daily_user_ad_counts(clicks: DataFrame) -> DataFrame:
    return count_clicks(clicks, *USER_AD)


def daily_geo_ad_counts(clicks: DataFrame) -> DataFrame:
    return count_clicks(clicks, *GEO_AD)


def daily_area_ad_counts(geo_counts: DataFrame) -> DataFrame:
    """Roll up `daily_geo_ad_counts` from city to area level."""
    return sum_clicks(geo_counts, *AREA_DAY, "ad_id")


def rank_ads(area_counts: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` ads by clicks per day and area, breaking ties by `ad_id` in lexicographic order."""
    return top_n(area_counts, AREA_DAY, [desc("click_count"), "ad_id"], n)


def ad_counts_json(entries: Column) -> Column:
    """Serialize an array of structs with `ad_id` and `click_count` to a compact JSON object, preserving order."""
    return to_json(map_from_arrays(entries["ad_id"], entries["click_count"]))


def top_ads_json(ranked_ads: DataFrame) -> DataFrame:
    """Aggregate the output of `rank_ads` into one JSON object per day and area, ordered by rank."""
    entries = sort_array(collect_list(struct("rank", "ad_id", "click_count")))
    return ranked_ads.groupBy(*AREA_DAY).agg(
        ad_counts_json(entries).alias("top_ads_json")
    )


def count_clicks_by_bucket(clicks: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Count clicks per tumbling event-time bucket."""
    return count_clicks(
        clicks, period_start("clicked_at", bucket_seconds).alias("bucket_start")
    )


def count_clicks_by_arrival_slot(
    clicks: DataFrame, slide_seconds: int = 10, bucket_seconds: int = 10
) -> DataFrame:
    """Count clicks per arrival-time `slot` and event-time bucket, as partial aggregates for `click_trend`."""
    return count_clicks(
        clicks,
        period_start("arrived_at", slide_seconds).alias("slot"),
        period_start("clicked_at", bucket_seconds).alias("bucket_start"),
    )


def click_trend(
    slot_counts: DataFrame, window_seconds: int = 60, slide_seconds: int = 10
) -> DataFrame:
    """Sum the output of `count_clicks_by_arrival_slot` over sliding arrival-time windows."""
    window = F.window("slot", f"{window_seconds} seconds", f"{slide_seconds} seconds")
    return sum_clicks(
        slot_counts.withColumn("window_end", window["end"]),
        "window_end",
        "bucket_start",
    )


def ad_trend(
    clicks: DataFrame, window_seconds: int = HOUR, slide_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Count clicks per ad over sliding event-time windows. `latest_count` covers only the last slide interval."""
    window = F.window(
        "clicked_at", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    in_last_slide = col("clicked_at") >= add_seconds("window_end", -slide_seconds)
    return (
        clicks.withColumn("window_end", window["end"])
        .groupBy("window_end", "ad_id")
        .agg(
            count("*").alias("click_count"),
            count_if(in_last_slide).alias("latest_count"),
        )
    )


def ad_audience(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Count clicks per ad, gender and age group, joining accounts on an exact string match of `user_id`."""
    accounts = users.select(col("user_id").cast("string"), "gender", "age")
    return sum_clicks(
        count_clicks(clicks, "ad_id", "user_id").join(accounts, "user_id", "left"),
        "ad_id",
        segment_label("gender").alias("gender"),
        age_group(col("age")).alias("age_group"),
    )


def ad_click_rollup(clicks: DataFrame) -> DataFrame:
    """Count clicks and distinct users per ad, day, area and city, with subtotals at each coarser `level`.

    Rows are sorted per user and ad, and only a user's first row in each group is counted. This makes the
    distinct counts additive, so users need not be deduplicated separately at each level.
    """
    hierarchy = ["ad_id", "day", "area", "city"]
    levels = ["ad", "day", "area", "city"]
    counts = count_clicks(clicks, "user_id", *hierarchy)
    window = Window.partitionBy("user_id", "ad_id").orderBy(*hierarchy[1:])
    change_depths = [
        when(~lag(name).over(window).eqNullSafe(col(name)), i)
        for i, name in enumerate(hierarchy)
    ]
    user_aggs = [
        count_if(col("first_change") <= i).alias(f"{level}_users")
        for i, level in enumerate(levels)
    ]
    click_count = F.sum("click_count").alias("click_count")
    per_city = (
        counts.withColumn("first_change", coalesce(*change_depths))
        .groupBy(*hierarchy)
        .agg(click_count, *user_aggs)
    )

    depth = len(hierarchy) - 1 - bit_count(grouping_id())
    user_count = get(array(*(F.sum(f"{level}_users") for level in levels)), depth)
    per_ad = per_city.groupingSets(
        [hierarchy[: i + 1] for i in range(len(hierarchy))], *hierarchy
    ).agg(
        get(lit(levels), depth).alias("level"),
        click_count,
        user_count.alias("user_count"),
    )
    grand_total = counts.agg(
        lit("all").alias("level"),
        click_count,
        count_distinct("user_id").alias("user_count"),
    )
    return (
        per_ad.unionByName(grand_total, allowMissingColumns=True)
        .filter("click_count > 0")
        .select("level", *hierarchy, "click_count", "user_count")
    )


def ad_click_spikes(
    clicks: DataFrame, min_clicks: int = 20, factor: int = 5, baseline_hours: int = 24
) -> DataFrame:
    """Find hours when an ad's clicks reach `factor` times its trailing hourly mean, with the top user's share."""
    baseline_window = (
        Window.partitionBy("ad_id")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-baseline_hours * HOUR, -1)
    )
    hourly_count = col("click_count")
    trailing_count = col("earlier")
    return (
        count_clicks(
            clicks,
            "ad_id",
            period_start("clicked_at", HOUR).alias("hour_start"),
            "user_id",
        )
        .groupBy("ad_id", "hour_start")
        .agg(
            F.sum("click_count").alias("click_count"),
            F.max("click_count").alias("top_user"),
        )
        .withColumn(
            "earlier", coalesce(F.sum(hourly_count).over(baseline_window), lit(0))
        )
        .filter(
            (hourly_count >= min_clicks)
            & (hourly_count * baseline_hours >= trailing_count * factor)
        )
        .withColumns(
            {
                "baseline": trailing_count / baseline_hours,
                "top_user_share": col("top_user") / hourly_count,
            }
        )
        .drop("top_user", "earlier")
    )
