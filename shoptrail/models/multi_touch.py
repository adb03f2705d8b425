"""Multi-touch attribution of orders to the ads that the buyer clicked beforehand."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit

from shoptrail.analytics.attribution import get_distinct_orders
from shoptrail.functions.times import DAY, HOUR, millis_between, seconds_between
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.sequences import with_running_total_and_next
from shoptrail.workspace import (
    cached,
    materialize,
    release_materialized,
    choose_aggregation_partitions,
)

# Pseudo-count of touches that smooths each ad's effect towards the mean.
_PRIOR_TOUCHES = 100.0
_INITIAL_EFFECT = 0.05
_MAX_HALF_LIVES = 900
# Maximum touches per user and period for joining orders to touches directly.
_FEW_TOUCHES = 64
_ORDER_KEYS = ("user_id", "ordered_at")
_USER_PERIOD_KEYS = ["user_id", "period"]


def ad_multi_touch_attribution(
    clicks: DataFrame,
    actions: DataFrame,
    lookback_seconds: int = DAY,
    half_life_seconds: int = 2 * HOUR,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Estimate each ad's effect on the order rate and allocate credit for each order accordingly.

    Each user has a base order rate, and each *touch* (a distinct user, ad and click time) adds an uplift that
    decays with a half-life of `half_life_seconds`. Ad effects are fitted by expectation maximization
    (Zhang, Wei and Ren, "Multi-touch attribution in online advertising with survival theory", 2014), until an
    iteration changes the credit by at most `tolerance` times the assisted orders. Returns one row per clicked ad:

    - `touch_count`, and `assisted_orders`, the orders with a touch of the ad within the lookback window;
    - `effect`, the estimated incremental orders per touch;
    - `credited_orders`, its share of assisted orders; over all ads these sum to the assisted orders;
    - `incremental_orders`, the part of that credit not explained by the base rate.
    """
    if lookback_seconds > _MAX_HALF_LIVES * half_life_seconds:
        raise ValueError(
            f"nothing measurable is left of a touch after {_MAX_HALF_LIVES} half-lives"
        )
    touches = materialize(clicks.select("user_id", "ad_id", "clicked_at").distinct())
    orders = materialize(get_distinct_orders(actions))
    journeys = materialize(
        _build_journeys(touches, orders, lookback_seconds, half_life_seconds)
    )
    touch_counts = touches.groupBy("ad_id").agg(count("*").alias("touch_count"))
    ads = materialize(
        touch_counts.withColumn(
            "incremental_orders", col("touch_count") * _INITIAL_EFFECT
        )
    )
    # Partition by order so that each iteration shuffles only the per-ad aggregates.
    with cached(
        journeys.repartition(
            choose_aggregation_partitions(journeys), *_ORDER_KEYS
        ).sortWithinPartitions(*_ORDER_KEYS)
    ) as by_order:
        ads = _fit_ad_effects(by_order, ads, tolerance)
    release_materialized(touches, orders, journeys)
    return ads.select(
        "ad_id",
        "touch_count",
        "assisted_orders",
        "effect",
        "credited_orders",
        "incremental_orders",
    )


def _fit_ad_effects(journeys: DataFrame, ads: DataFrame, tolerance: float) -> DataFrame:
    """Alternate between estimating ad effects and allocating credit until convergence."""
    mean_effect, delta = _INITIAL_EFFECT, math.inf
    while delta > tolerance:
        effect = (col("incremental_orders") + _PRIOR_TOUCHES * mean_effect) / (
            col("touch_count") + _PRIOR_TOUCHES
        )
        effects = ads.select(
            "ad_id",
            "touch_count",
            effect.alias("effect"),
            expr("incremental_orders AS before"),
        )
        previous = ads
        ads = materialize(
            effects.join(_allocate_credit(journeys, effects), "ad_id", "left").fillna(0)
        )
        release_materialized(previous)
        mean_effect, delta = ads.selectExpr(
            "try_divide(sum(incremental_orders), sum(touch_count))",
            "coalesce(try_divide(sum(abs(incremental_orders - before)), sum(credited_orders)), 0)",
        ).first()
    return ads


def _build_journeys(
    touches: DataFrame, orders: DataFrame, lookback_seconds: int, half_life_seconds: int
) -> DataFrame:
    """Return the time-decayed touch weight (`pressure`) and the buyer's `base_rate` for each order and ad.

    Time is bucketed into periods as long as the lookback, so an order's window covers the start of its own period
    and the end of the previous one. Orders are joined directly to touches only in periods with few touches.
    """
    period_ms = 1000 * lookback_seconds
    decay_rate = math.log(2) / half_life_seconds

    def with_period(df: DataFrame, time_col: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(unix_millis({time_col}), {period_ms}) AS elapsed",
            f"unix_millis({time_col}) - pmod(unix_millis({time_col}), {period_ms}) AS period",
        )

    touch_periods = with_period(touches, "clicked_at")
    order_periods = _explode_directions(with_period(orders, "ordered_at"))
    order_periods = order_periods.withColumn(
        "period", col("period") - col("back") * period_ms
    )
    hot_keys = materialize(
        touch_periods.groupBy(*_USER_PERIOD_KEYS)
        .count()
        .filter(col("count") > _FEW_TOUCHES)
        .drop("count")
    )

    age_ms = millis_between("clicked_at", "ordered_at")
    direct_matches = (
        join_lookup(touch_periods, hot_keys, _USER_PERIOD_KEYS, "left_anti")
        .join(order_periods, _USER_PERIOD_KEYS)
        .filter(age_ms.between(0, period_ms))
        .select(
            *_ORDER_KEYS, "ad_id", exp(age_ms * (-decay_rate / 1000)).alias("faded")
        )
    )
    hot_key_dfs = (
        join_lookup(df, hot_keys, _USER_PERIOD_KEYS, "left_semi")
        for df in (touch_periods, order_periods)
    )
    # Normalize so that one touch's weight integrates to 1 over the lookback window.
    scale = decay_rate / -math.expm1(-decay_rate * lookback_seconds)
    touch_weights = (
        direct_matches.unionByName(
            _compute_decayed_totals(*hot_key_dfs, lookback_seconds, decay_rate)
        )
        .groupBy(*_ORDER_KEYS, "ad_id")
        .agg((F.sum("faded") * scale).alias("pressure"))
    )
    observed_seconds = (
        orders.agg(seconds_between(F.min("ordered_at"), F.max("ordered_at"))).first()[0]
        or 0
    )
    base_rates = orders.groupBy("user_id").agg(
        (count("*") / max(observed_seconds, lookback_seconds)).alias("base_rate")
    )
    return join_lookup(touch_weights, materialize(base_rates), ["user_id"])


def _explode_directions(df: DataFrame) -> DataFrame:
    return df.withColumn("back", expr("explode(array(0, 1))"))


def _compute_decayed_totals(
    touches: DataFrame, orders: DataFrame, lookback_seconds: int, decay_rate: float
) -> DataFrame:
    """Sum each ad's time-decayed touches at order time, for each period in the order's lookback window.

    Uses forward and backward running totals within each period to avoid joining orders to individual clicks.
    """
    growth_factor = exp(col("elapsed") * (decay_rate / 1000))
    orders = materialize(orders)
    touches = join_lookup(
        touches,
        orders.select(*_USER_PERIOD_KEYS).distinct(),
        _USER_PERIOD_KEYS,
        "left_semi",
    )
    order_ads = orders.join(
        touches.select(*_USER_PERIOD_KEYS, "ad_id").distinct(), _USER_PERIOD_KEYS
    )
    weighted = _explode_directions(touches.drop("clicked_at")).withColumn(
        "weight", growth_factor
    )
    timeline = weighted.unionByName(
        order_ads.withColumn("weight", lit(0.0)), allowMissingColumns=True
    )
    timeline = timeline.selectExpr(
        "*",
        "timestamp_millis(if(back = 1, -elapsed, elapsed)) AS at",
        "weight = 0 AS asks",
    )
    decay_factor = exp(col("back") * (-decay_rate * lookback_seconds)) / growth_factor
    return (
        with_running_total_and_next(
            timeline,
            ["user_id", "ad_id", "period", "back"],
            ["at", "asks"],
            "weight",
            "total",
        )
        .filter("asks AND total > 0")
        .select(*_ORDER_KEYS, "ad_id", (col("total") * decay_factor).alias("faded"))
    )


def _allocate_credit(journeys: DataFrame, effects: DataFrame) -> DataFrame:
    """Allocate each order's credit in proportion to each ad's contribution to the rate at order time."""
    return (
        join_lookup(journeys, effects, ["ad_id"])
        .withColumn("rate", col("effect") * col("pressure"))
        .withColumn("ad_rate", F.sum("rate").over(Window.partitionBy(*_ORDER_KEYS)))
        .groupBy("ad_id")
        .agg(
            count("*").alias("assisted_orders"),
            expr("sum(try_divide(rate, ad_rate)) AS credited_orders"),
            expr("sum(rate / (ad_rate + base_rate)) AS incremental_orders"),
        )
    )
