"""Evaluate approximate queries and models on a data directory against exact results or held-out data."""

from types import SimpleNamespace

import numpy as np
import pandas as pd

from shoptrail.plans import ads, pages, predictions, products, streams, visitors
from tests.support import COMBINED_LOGS_SQL, fetch_sql_rows

PRODUCT_TRANSITIONS_SQL = """
    SELECT session_id, click_product_id AS product, click_category_id AS category,
      lead(click_product_id) OVER (PARTITION BY session_id ORDER BY ts, page_id, click_product_id) AS following
    FROM session_actions WHERE click_product_id <> -1"""


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def assert_close_counts(estimates, exact_counts):
    """Assert that at least 95% of per-key distinct count estimates are within 5% (or 2), and all within 15% (or 5)."""
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - exact), exact) for key, exact in exact_counts.items()
    ]
    assert np.mean([error <= max(0.05 * exact, 2) for error, exact in errors]) >= 0.95
    assert all(error <= max(0.15 * exact, 5) for error, exact in errors)


def assert_ranked_lists(rows, expected_lengths):
    """Check `(key, rank, item, score)` rows per key for length, unique items, consecutive ranks and descending scores."""
    rankings = {}
    for key, rank, item, score in sorted(rows):
        rankings.setdefault(key, []).append((rank, item, score))
    assert {key: len(entries) for key, entries in rankings.items()} == {
        key: length for key, length in expected_lengths.items() if length
    }
    for entries in rankings.values():
        ranks, items, scores = zip(*entries)
        assert list(ranks) == list(range(1, len(set(items)) + 1))
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )


def check_ad_reach(spark, data_dir):
    rows = ads.approx_ad_reach(spark, data_dir).collect()
    exact = fetch_sql_rows(
        data_dir,
        """SELECT ad_id, coalesce(day::VARCHAR, 'all'), count(*), count(DISTINCT user_id)
           FROM clicks GROUP BY ad_id, ROLLUP (day)""",
    )
    assert_close_counts(
        {row[:3]: row[3] for row in rows}, {row[:3]: row[3] for row in exact}
    )


def check_area_users(spark, data_dir):
    rows = streams.stream_approx_area_users(spark, data_dir).collect()
    exact = fetch_sql_rows(
        data_dir,
        "SELECT day, area, count(*), count(DISTINCT user_id) FROM clicks GROUP BY ALL",
    )
    assert_close_counts(
        {row[:3]: row[3] for row in rows}, {row[:3]: row[3] for row in exact}
    )


def check_active_users(spark, data_dir):
    rows = visitors.approx_rolling_active_users(spark, data_dir).collect()
    exact = fetch_sql_rows(
        data_dir,
        """WITH seen AS (SELECT DISTINCT ts::DATE AS day, city_id, user_id FROM actions WHERE user_id <> -1)
           SELECT d.day, city_id, count(*) FILTER (s.day = d.day), count(DISTINCT user_id)
           FROM (SELECT DISTINCT day, city_id FROM seen) d JOIN seen s USING (city_id)
           WHERE s.day BETWEEN d.day - 6 AND d.day GROUP BY d.day, city_id""",
    )
    for column in (2, 3):
        assert_close_counts(
            {row[:2]: row[column] for row in rows},
            {row[:2]: row[column] for row in exact},
        )


def check_hot_keywords(spark, data_dir):
    estimates = dict(visitors.approx_hot_keywords(spark, data_dir).collect())
    exact = dict(
        fetch_sql_rows(
            data_dir,
            "SELECT keyword, count(*) FROM actions WHERE keyword IS NOT NULL GROUP BY ALL",
        )
    )
    total = sum(exact.values())
    assert {
        keyword for keyword, count in exact.items() if count >= 0.004 * total
    } <= estimates.keys()
    for keyword, estimate in estimates.items():
        assert (
            exact[keyword] >= 0.002 * total
            and abs(estimate - exact[keyword]) <= 0.001 * total
        )


def check_audience_overlap(spark, data_dir):
    estimates = {
        row[:2]: row.overlap
        for row in ads.approx_ad_audience_overlap(spark, data_dir).collect()
    }
    pairs = fetch_sql_rows(
        data_dir,
        """WITH audiences AS (
             SELECT ad_id, user_id, count(*) OVER (PARTITION BY ad_id) AS size FROM clicks
             GROUP BY ad_id, user_id QUALIFY size >= 10)
           SELECT a.ad_id, b.ad_id, count(*) / (a.size + b.size - count(*))
           FROM audiences a JOIN audiences b USING (user_id) WHERE a.ad_id < b.ad_id
           GROUP BY a.ad_id, b.ad_id, a.size, b.size""",
    )
    exact = {row[:2]: row[2] for row in pairs}
    assert (
        np.mean(
            [pair in estimates for pair, overlap in exact.items() if overlap >= 0.2]
        )
        >= 0.95
    )
    assert all(exact[pair] >= 0.1 for pair in estimates)
    errors = np.array(
        [abs(overlap - exact[pair]) for pair, overlap in estimates.items()]
    )
    assert errors.max() <= 0.1 and (errors <= 0.05).mean() >= 0.95
    return errors.max()


def check_product_rank(spark, data_dir):
    scores = dict(products.product_rank(spark, data_dir).collect())
    edges = fetch_sql_rows(
        data_dir,
        f"SELECT product, following, count(*) FROM ({PRODUCT_TRANSITIONS_SQL}) GROUP BY ALL",
    )
    index = {
        product: position
        for position, product in enumerate({edge[0] for edge in edges})
    }
    source, target, weights = np.array(
        [(index[a], index[b], n) for a, b, n in edges if b not in (a, None)]
    ).T
    n_nodes = len(index)
    out_weights = np.bincount(source, weights, n_nodes)
    expected = np.full(n_nodes, 1 / n_nodes)
    for _ in range(300):
        contributions = np.bincount(
            target, expected[source] * weights / out_weights[source], n_nodes
        )
        expected = 0.15 / n_nodes + 0.85 * (
            contributions + expected[out_weights == 0].sum() / n_nodes
        )
    assert scores.keys() == index.keys()
    np.testing.assert_allclose(
        [scores[product] for product in index], expected, rtol=1e-8
    )


def check_order_probability(spark, data_dir):
    rows = pages.page_order_probability(spark, data_dir).collect()
    order_probs = {row.page_id: row.order_probability for row in rows}
    transitions = fetch_sql_rows(
        data_dir,
        """SELECT page_id, kind = 'order',
             lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id, kind = 'order')
           FROM session_actions""",
    )
    values = pd.DataFrame(
        [
            (page, 1.0 if ordered else order_probs.get(next_page, 0.0))
            for page, ordered, next_page in transitions
        ]
    )
    expected = values.groupby(0)[1].agg(["count", "mean"])
    assert {row.page_id: row.visit_count for row in rows} == expected["count"].to_dict()
    np.testing.assert_allclose(
        [order_probs[page] for page in expected.index], expected["mean"], rtol=1e-9
    )


def community_modularity(spark, data_dir):
    members = (
        products.product_communities(spark, data_dir).toPandas().set_index("product_id")
    )
    edges = fetch_sql_rows(
        data_dir,
        f"""SELECT least(product, following), greatest(product, following), count(DISTINCT session_id) AS weight
            FROM ({PRODUCT_TRANSITIONS_SQL}) WHERE product <> following GROUP BY ALL HAVING weight >= 2""",
    )
    endpoints = pd.DataFrame(
        [(product, weight) for *pair, weight in edges for product in pair]
    )
    assert members.link_weight.to_dict() == endpoints.groupby(0)[1].sum().to_dict()
    for community, group in members.groupby("community_id"):
        assert (
            community == group.index.min()
            and (group.community_size == len(group)).all()
        )
    community, total_weight = members.community_id.to_dict(), members.link_weight.sum()
    internal_weight = sum(
        2 * weight for a, b, weight in edges if community[a] == community[b]
    )
    return (
        internal_weight / total_weight
        - (
            (members.groupby("community_id").link_weight.sum() / total_weight) ** 2
        ).sum()
    )


def propensity_area_and_bias(spark, data_dir):
    scored = predictions.session_order_propensity(spark, data_dir).toPandas()
    outcomes = fetch_sql_rows(
        data_dir,
        """SELECT session_id, coalesce(max(ts) FILTER (kind = 'order') > min(ts) + INTERVAL 60 SECOND, false)
           FROM session_actions GROUP BY session_id HAVING min(ts) >= '2025-03-13'""",
    )
    assert sorted(zip(scored.session_id, scored.ordered_later)) == sorted(outcomes)
    assert scored.score.between(0, 1).all()
    bias = scored.score.mean() - scored.ordered_later.mean()
    return SimpleNamespace(area=roc_auc(scored.ordered_later, scored.score), bias=bias)


def recommendation_lift(spark, data_dir):
    """Return the ratio of held-out hits to those of a baseline that recommends the most popular unseen products."""
    rows = predictions.product_recommendations(spark, data_dir).collect()
    clicks_sql = "SELECT DISTINCT user_id, click_product_id FROM actions WHERE user_id <> -1 AND click_product_id <> -1"
    train_pairs = set(fetch_sql_rows(data_dir, f"{clicks_sql} AND ts < '2025-03-13'"))
    test_pairs = set(fetch_sql_rows(data_dir, f"{clicks_sql} AND ts >= '2025-03-13'"))
    user_counts, item_counts = (
        pd.Series(column).value_counts().sort_index() for column in zip(*train_pairs)
    )
    assert_ranked_lists(
        rows,
        {
            user: min(10, len(item_counts) - n_seen)
            for user, n_seen in user_counts.items()
        },
    )
    recommended = {(row.user_id, row.product_id) for row in rows}
    assert not recommended & train_pairs and {row.product_id for row in rows} <= set(
        item_counts.index
    )

    popular = item_counts.sort_values(ascending=False, kind="stable").index.tolist()
    baseline_hits = 0
    for user, n_seen in user_counts.items():
        unseen = [
            product
            for product in popular[: n_seen + 10]
            if (user, product) not in train_pairs
        ]
        baseline_hits += sum((user, product) in test_pairs for product in unseen[:10])
    return len(recommended & test_pairs) / max(baseline_hits, 1)


def similar_products_category_share(spark, data_dir):
    rows = predictions.similar_products(spark, data_dir).collect()
    eligible_sql = f"""SELECT product, mode(category) FROM ({PRODUCT_TRANSITIONS_SQL})
                   GROUP BY ALL HAVING count(DISTINCT session_id) >= 10"""
    categories = dict(fetch_sql_rows(data_dir, eligible_sql))
    assert_ranked_lists(rows, dict.fromkeys(categories, min(5, len(categories) - 1)))
    assert all(row.product_id != row.similar_id for row in rows)
    return np.mean(
        [categories[row.product_id] == categories[row.similar_id] for row in rows]
    )


def segment_fit(spark, data_dir):
    """Return the fraction of users assigned to their nearest centroid and the within-segment share of variance."""
    users = predictions.shopper_segments(spark, data_dir).toPandas()
    counts_sql = ", ".join(
        f"count(*) FILTER (kind = '{kind}')"
        for kind in ("search", "click", "order", "pay")
    )
    exact = fetch_sql_rows(
        data_dir,
        f"SELECT user_id, {counts_sql} FROM actions WHERE user_id <> -1 GROUP BY user_id",
    )
    assert sorted(map(tuple, users.iloc[:, :5].to_numpy().tolist())) == sorted(exact)
    assert set(users.segment) == set(range(5))
    assert users.groupby(list(users.columns[1:5])).segment.nunique().max() == 1

    features = np.log1p(users.iloc[:, 1:5].to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    unexplained_variance_ratio = ((features - centroids[users.segment]) ** 2).sum() / (
        features**2
    ).sum()
    return SimpleNamespace(
        nearest_own=(nearest == users.segment).mean(),
        variance_left=unexplained_variance_ratio,
    )


def next_page_hit_rate(spark, data_dir):
    rows = predictions.next_page_prediction(spark, data_dir).collect()
    cases = fetch_sql_rows(
        data_dir,
        """SELECT a, b, list(page_id) FROM (
             SELECT lag(page_id, 2) OVER w AS a, lag(page_id) OVER w AS b, page_id, ts FROM session_actions
             WINDOW w AS (PARTITION BY session_id ORDER BY ts, page_id))
           WHERE a IS NOT NULL AND ts >= '2025-03-13' GROUP BY ALL""",
    )
    outcomes = {case[:2]: case[2] for case in cases}
    train_pages_sql = (
        "SELECT DISTINCT page_id FROM session_actions WHERE ts < '2025-03-13'"
    )
    train_pages = {page for (page,) in fetch_sql_rows(data_dir, train_pages_sql)}
    assert sorted(row[:2] for row in rows) == sorted(outcomes)
    for row in rows:
        assert (
            len(set(row.predicted_pages) & train_pages)
            == len(row.predicted_pages)
            == min(3, len(train_pages))
        )
        assert row.case_count == len(outcomes[row[:2]])
        assert row.hit_count == sum(
            page in row.predicted_pages for page in outcomes[row[:2]]
        )
    return sum(row.hit_count for row in rows) / sum(row.case_count for row in rows)


def fraud_areas(spark, data_dir):
    """Return the ROC AUC of the fraud score and of the raw click count baseline."""
    users = predictions.click_fraud_scores(spark, data_dir).toPandas()
    exact = fetch_sql_rows(
        data_dir,
        "SELECT user_id, count(*), user_id IN (FROM banned_users) FROM clicks GROUP BY user_id",
    )
    assert sorted(
        zip(users.user_id, users.click_count, users.already_banned)
    ) == sorted(exact)
    assert users.score.between(0, 1).all()
    banned = users.already_banned
    return SimpleNamespace(
        of_score=roc_auc(banned, users.score),
        of_click_count=roc_auc(banned, users.click_count),
    )


def forecast_error_ratio(spark, data_dir):
    """Return the forecast's total absolute error relative to a baseline that predicts each area's hourly mean."""
    rows = predictions.area_click_forecast(spark, data_dir).collect()
    hourly = fetch_sql_rows(
        data_dir,
        "SELECT area, date_trunc('hour', clicked_at), count(*) FROM clicks GROUP BY ALL",
    )
    actual = {row[:2]: row[2] for row in hourly}
    baseline_sql = "SELECT area, count(*) / 240 FROM clicks WHERE day BETWEEN '2025-03-03' AND '2025-03-12' GROUP BY ALL"
    mean_by_area = dict(fetch_sql_rows(data_dir, baseline_sql))
    [(n_areas,)] = fetch_sql_rows(
        data_dir, "SELECT count(DISTINCT area) FROM city_info"
    )
    assert len({row[:2] for row in rows}) == len(rows) == n_areas * 96
    assert {row.hour_start for row in rows} == set(
        pd.date_range("2025-03-13", periods=96, freq="h")
    )
    assert all(
        row.actual_clicks == actual.get(row[:2], 0) and 0 <= row.forecast < np.inf
        for row in rows
    )
    error = sum(abs(row.forecast - row.actual_clicks) for row in rows)
    return error / sum(
        abs(mean_by_area.get(row.area, 0) - row.actual_clicks) for row in rows
    )


def flagged_session_share(spark, data_dir):
    """Return the fraction of main-site sessions flagged as automated. Nearly all main-site sessions are human."""
    rows = predictions.automated_session_detection(spark, data_dir).collect()
    lengths = fetch_sql_rows(
        data_dir,
        "SELECT session_id, count(*) FROM session_actions GROUP BY ALL",
        COMBINED_LOGS_SQL,
    )
    assert sorted(row[:2] for row in rows) == sorted(lengths)
    assert all(
        0 <= row.score < np.inf and row.automated == (row.reason is not None)
        for row in rows
    )
    flagged = [row.session_id for row in rows if row.automated]
    assert max(lengths, key=lambda row: row[1])[0] in flagged

    expected = fetch_sql_rows(
        data_dir,
        f"""WITH human AS (FROM category_mentions WHERE in_period AND (session_id IN {flagged}) IS NOT TRUE),
            top AS (
              SELECT category_id FROM human GROUP BY ALL ORDER BY count(*) FILTER (kind = 'click') DESC,
                count(*) FILTER (kind = 'order') DESC, count(*) DESC, category_id LIMIT 10)
            SELECT category_id, session_id, count(*) AS n,
              row_number() OVER (PARTITION BY category_id ORDER BY n DESC, session_id) AS rank
            FROM human JOIN top USING (category_id) WHERE kind = 'click' AND has_session
            GROUP BY category_id, session_id QUALIFY rank <= 10""",
    )
    assert sorted(
        predictions.top_human_category_sessions(spark, data_dir).collect()
    ) == sorted(expected)
    main_sessions = {
        session
        for (session,) in fetch_sql_rows(
            data_dir, "SELECT DISTINCT session_id FROM session_actions"
        )
    }
    return len(main_sessions.intersection(flagged)) / len(main_sessions)


def churn_areas_and_bias(spark, data_dir):
    rows = predictions.user_churn_scores(spark, data_dir).collect()
    outcomes = fetch_sql_rows(
        data_dir,
        """SELECT user_id, max(ts) FILTER (ts < '2025-03-13') AS last_seen, max(ts) < '2025-03-13'
           FROM actions WHERE user_id <> -1 AND ts < '2025-03-17' GROUP BY user_id HAVING last_seen IS NOT NULL""",
    )
    assert sorted(row[:3] for row in rows) == sorted(outcomes)
    _, last_seen, churned, scores = zip(*rows)
    assert all(0 <= score <= 1 for score in scores)
    if len(set(churned)) < 2:
        return None
    bias = np.mean(scores) - np.mean(churned)
    return SimpleNamespace(
        of_score=roc_auc(churned, scores),
        of_absence=1 - roc_auc(churned, last_seen),
        bias=bias,
    )


def incremental_order_share(spark, data_dir):
    """Return the fraction of ad-assisted orders that the attribution model considers incremental."""
    rows = predictions.ad_multi_touch_attribution(spark, data_dir).collect()
    touches_sql = "SELECT DISTINCT user_id, ad_id, ms FROM clicks"
    journeys = fetch_sql_rows(
        data_dir,
        f"""WITH placed AS (
              SELECT DISTINCT user_id::VARCHAR AS user_id, ts FROM actions
              WHERE kind = 'order' AND actions.user_id <> -1)
            SELECT list(DISTINCT ad_id) FROM placed JOIN ({touches_sql}) USING (user_id)
            WHERE epoch_ms(ts) - ms BETWEEN 0 AND 86400000 GROUP BY user_id, ts""",
    )
    expected = [
        (ad, touch_count, sum(ad in clicked_ads for (clicked_ads,) in journeys))
        for ad, touch_count in fetch_sql_rows(
            data_dir, f"SELECT ad_id, count(*) FROM ({touches_sql}) GROUP BY ALL"
        )
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    n_assisted = len(journeys)
    np.testing.assert_allclose(sum(row.credited_orders for row in rows), n_assisted)
    assert all(
        0 <= row.incremental_orders <= row.credited_orders <= row.assisted_orders
        for row in rows
    )
    return sum(row.incremental_orders for row in rows) / n_assisted
