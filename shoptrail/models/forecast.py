"""Forecast each area's hourly ad clicks."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    least,
    lit,
    percentile,
    sequence,
    timestamp_seconds,
)

from shoptrail.analytics.ads import count_clicks
from shoptrail.functions.times import HOUR, start_of_day, period_index
from shoptrail.workspace import materialize

_HOURS_PER_WEEK = 7 * 24


def area_click_forecast(
    clicks: DataFrame,
    cities: DataFrame,
    cutoff: date,
    history_days: int = 10,
    horizon_days: int = 4,
) -> DataFrame:
    """Return forecast and actual hourly clicks for every area in `cities`, starting at `cutoff`.

    The forecast is the area's mean hourly clicks before `cutoff`, scaled by hour-of-day and day-of-week seasonal
    factors. The factors are pooled across areas, which keeps them stable for low-traffic areas. Spikes are not
    expected to recur, so historical hourly counts are capped at twice the area's 95th percentile.
    """
    # Hours are indexed from the start of the history window.
    origin = period_index(
        start_of_day(lit(cutoff - timedelta(days=history_days))), HOUR
    )
    history_hours = history_days * 24
    last_hour = (history_days + horizon_days) * 24 - 1
    hourly = materialize(
        count_clicks(
            clicks, "area", (period_index("clicked_at", HOUR) - origin).alias("hour")
        ).filter(col("hour").between(0, last_hour))
    )
    p95_clicks = percentile("click_count", 0.95).over(Window.partitionBy("area"))
    history = hourly.filter(col("hour") < history_hours)
    history = history.withColumn("click_count", least("click_count", 2 * p95_clicks))
    levels = history.groupBy("area").agg(
        (F.sum("click_count") / history_hours).alias("level")
    )
    totals = dict(
        history.groupBy(col("hour") % _HOURS_PER_WEEK).sum("click_count").collect()
    )
    seasonal_factor = get(
        lit(_weekly_seasonal_factors(totals, history_days)),
        col("hour") % _HOURS_PER_WEEK,
    )
    return (
        cities.select("area")
        .dropna()
        .distinct()
        .withColumn("hour", explode(sequence(lit(history_hours), lit(last_hour))))
        .join(levels, "area", "left")
        .join(hourly, ["area", "hour"], "left")
        .fillna(0)
        .select(
            "area",
            timestamp_seconds((origin + col("hour")) * HOUR).alias("hour_start"),
            col("click_count").alias("actual_clicks"),
            (col("level") * seasonal_factor).alias("forecast"),
        )
    )


def _weekly_seasonal_factors(
    totals: dict[int, float], history_days: int
) -> list[float]:
    """Convert click totals per hour of the week into seasonal factors relative to the hourly mean."""
    total_clicks = sum(totals.values()) or 1
    by_hour, by_weekday = Counter(), Counter()
    for hour_of_week, clicks in totals.items():
        by_hour[hour_of_week % 24] += clicks
        by_weekday[hour_of_week // 24] += clicks
    weekday_counts = Counter(day % 7 for day in range(history_days))
    weekday_factors = {
        day: by_weekday[day] / n / (total_clicks / history_days)
        for day, n in weekday_counts.items()
    }
    return [
        weekday_factors.get(hour_of_week // 24, 1.0)
        * by_hour[hour_of_week % 24]
        * 24
        / total_clicks
        for hour_of_week in range(_HOURS_PER_WEEK)
    ]
