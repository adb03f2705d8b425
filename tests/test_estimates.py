"""Tests for sketch error bounds and convergence of iterative algorithms."""

from datetime import date

import pytest

from shoptrail.analytics import estimates, search
from tests import quality


@pytest.mark.parametrize("tables", ["shop_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job",
    [
        quality.check_ad_reach,
        quality.check_area_users,
        quality.check_active_users,
        quality.check_hot_keywords,
        quality.check_audience_overlap,
        quality.check_product_rank,
        quality.check_order_probability,
    ],
)
def test_estimate_is_within_tolerance_of_exact_result(outcome):
    outcome()


def test_period_reach_merges_bounded_size_daily_sketches(spark):
    # Day d has clicks from user IDs in [d * 50,000, d * 50,000 + 100,000).
    clicks = spark.range(300_000).selectExpr(
        "'ad' AS ad_id",
        "date '2025-03-01' + int(id div 100000) AS day",
        "string(id - id div 100000 * 50000) AS user_id",
    )
    sketches = estimates.daily_reach_sketches(clicks)
    assert all(len(row.users) < 10_000 for row in sketches.collect())
    result = estimates.period_reach(
        sketches, date(2025, 3, 2), date(2025, 3, 3)
    ).first()
    assert (result.click_count, result.reach) == (
        200_000,
        pytest.approx(150_000, rel=0.05),
    )


def test_estimates_overlap_when_audiences_far_exceed_signature_size(spark):
    user_id_ranges = {
        "a": (0, 150_000),
        "b": (50_000, 200_000),
        "c": (190_000, 300_000),
    }
    ads_sql = ", ".join(
        f"IF(id >= {low} AND id < {high}, '{ad}', NULL)"
        for ad, (low, high) in user_id_ranges.items()
    )
    clicks = (
        spark.range(300_000)
        .selectExpr("string(id) AS user_id", f"explode(array({ads_sql})) AS ad_id")
        .dropna()
    )
    assert estimates.ad_audience_overlap(clicks).collect() == [
        ("a", "b", pytest.approx(0.5, abs=0.03))
    ]


def test_finds_hot_keywords_when_cardinality_exceeds_counter_capacity(spark):
    keyword_sql = "CASE WHEN id % 200 = 0 THEN ' Hot' WHEN id % 1000 = 1 THEN 'warm' ELSE string(id) END AS search_keyword"
    searches = spark.range(400_000).selectExpr(keyword_sql)
    assert search.hot_keywords(searches).collect() == [
        ("hot", pytest.approx(2000, abs=400))
    ]
