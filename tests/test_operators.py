"""Test the skew-resistant operators against simple single-machine reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from shoptrail.operators import joins
from shoptrail.operators.graphs import (
    breadth_first_search,
    connected_components,
    louvain_communities,
)
from shoptrail.operators.linear import solve_fixed_point
from shoptrail.operators.pairs import count_shared_groups, linked_components
from shoptrail.operators.ranking import rank_all, top_n
from shoptrail.operators.sequences import (
    fill_nearest,
    with_leads,
    with_running_total_and_next,
    repeat_rows,
)
from tests.support import parse_timestamp, bag, settings


@pytest.fixture(scope="module")
def timeline():
    """Return sorted `key, time, value, weight` rows covering dense, sparse and single-row time buckets."""
    rng = random.Random(1)
    rows = []
    for key, length in enumerate([1, 2, 3, 40, 400]):
        time = parse_timestamp("1969-12-31 23:00:00")
        for _ in range(length):
            time += timedelta(seconds=rng.choice([1, 1, 1, 50, 599, 600, 5000]))
            rows.append(
                (
                    key,
                    time,
                    rng.choice([None] * 5 + [rng.randrange(99)]),
                    rng.randint(1, 3),
                )
            )
    return rows


def make_timeline_df(spark, rows):
    shuffled = random.Random(2).sample(rows, len(rows))
    return spark.createDataFrame(
        shuffled, "key long, time timestamp, value long, weight long"
    )


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


def expected_components(edges):
    component = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component[a] | component[b]
        component.update(dict.fromkeys(merged, merged))
    return [(node, min(nodes)) for node, nodes in component.items() if len(nodes) > 1]


def count_cooccurrences(memberships):
    groups = groupby(sorted(memberships), lambda row: row[0])
    return Counter(
        pair for _, rows in groups for pair in combinations([row[1] for row in rows], 2)
    )


@pytest.mark.parametrize("reach", [1, 3])
def test_with_leads_matches_window_lead(spark, timeline, reach):
    leads = {"near": ("value", 1), "far": ("time", reach)}
    expected = []
    for rows in group_by_key(timeline):
        padded = rows + [(None,) * 4] * reach
        expected += [
            (*row, padded[n + 1][2], padded[n + reach][1]) for n, row in enumerate(rows)
        ]
    assert bag(
        with_leads(make_timeline_df(spark, timeline), ["key"], ["time"], leads)
    ) == bag(expected)


@pytest.mark.parametrize("from_later", [False, True])
def test_fill_nearest_fills_nulls_across_time_buckets(spark, timeline, from_later):
    expected = []
    for rows in group_by_key(timeline):
        fill_value = None
        for key, time, value, weight in reversed(rows) if from_later else rows:
            fill_value = fill_value if value is None else value
            expected.append((key, time, fill_value, weight))
    assert bag(
        fill_nearest(
            make_timeline_df(spark, timeline), ["key"], "time", "value", from_later
        )
    ) == bag(expected)


def test_running_total_and_next_span_time_buckets(spark, timeline):
    expected = [
        (
            *row,
            sum(earlier[3] for earlier in rows[: n + 1]),
            rows[n + 1][1] if n + 1 < len(rows) else None,
        )
        for rows in group_by_key(timeline)
        for n, row in enumerate(rows)
    ]
    assert bag(
        with_running_total_and_next(
            make_timeline_df(spark, timeline), ["key"], ["time"], "weight", "total"
        )
    ) == bag(expected)


def test_repeat_rows_numbers_copies_across_blocks(spark):
    counts = [0, 1, 3, 4, 10]
    df = spark.createDataFrame([(count,) for count in counts], "times long")
    expected = [(count, copy) for count in counts for copy in range(1, count + 1)]
    assert bag(repeat_rows(df, col("times"), "copy", block=3)) == bag(expected)


def test_rankings_match_sort_order(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), rng.randrange(4), item)
        for item in range(500)
    ]
    expected = [
        (*row, rank)
        for group in ("hot", "cold", None)
        for rank, row in enumerate(
            sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2])), 1
        )
    ]
    df = spark.createDataFrame(rows, "group string, score long, item long")
    order_by = [desc("score"), "item"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert bag(rank_all(df, ["group"], order_by)) == bag(expected)
    assert bag(top_n(df, ["group"], order_by, 3)) == bag(
        row for row in expected if row[3] <= 3
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    keys = [1] * 200 + [2] * 50 + [None] * 30 + list(range(3, 20))
    df = spark.createDataFrame(list(zip(keys, range(len(keys)))), "key long, row long")
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (5, "c"), (99, "d"), (None, "e")], "key long, tag string"
    )
    assert not joins.fits_broadcast(lookup_df)
    assert bag(joins.join_lookup(df, lookup_df, ["key"], how)) == bag(
        df.join(lookup_df, "key", how)
    )


def test_join_ranges_matches_filtered_cross_join(spark):
    points = [None, "", "a", "b", "b", "bb", "d"]
    bounds = [None, "a", "b", "c", "e"]
    ranges = [(low, high) for low in bounds for high in bounds]

    def in_range(low, high, point):
        if point is None:
            return low is None and high is None
        return (low is None or low <= point) and (high is None or point <= high)

    result_df = joins.join_ranges(
        spark.createDataFrame(ranges, "low string, high string"),
        "low",
        "high",
        spark.createDataFrame([(point,) for point in points], "point string"),
    )
    assert bag(result_df) == bag(
        (*bound, point)
        for bound in ranges
        for point in set(points)
        if in_range(*bound, point)
    )


@pytest.mark.parametrize(("min_shared", "small_group"), [(1, 4), (3, 4), (3, 100)])
def test_shared_group_counts_are_exact_with_large_groups(
    spark, min_shared, small_group
):
    rng = random.Random(4)
    sizes = [1, 2, 3, 4] * 60 + [5, 12, 14, 18, 30]
    memberships = [
        (group, member)
        for group, size in enumerate(sizes)
        for member in rng.sample(range(30), size)
    ]
    result_df = count_shared_groups(
        spark.createDataFrame(memberships, "group long, member long"),
        min_shared,
        small_group,
    )
    assert bag(result_df) == bag(
        (*pair, n)
        for pair, n in count_cooccurrences(memberships).items()
        if n >= min_shared
    )


def test_oversized_groups_are_not_exploded_into_pairs(spark):
    # Two groups each contain all 200,000 members, so exploding them would produce 40 billion pairs.
    large_groups_df = spark.range(400_000).selectExpr(
        "id % 2 AS group", "id div 2 AS member"
    )
    memberships_df = large_groups_df.union(
        spark.createDataFrame([(2, 5), (2, 6)], large_groups_df.schema)
    )
    assert bag(count_shared_groups(memberships_df, 3)) == bag([(5, 6, 3)])


def test_linked_components_are_exact_when_all_pivots_are_unlinked(spark):
    # Members 1 and 2 share three groups, but each cell's pivot is a decoy with more memberships and no links.
    memberships = [(group, member) for group in (1, 2, 3) for member in (1, 2)]
    decoy_groups = [(1,), (2,), (3,), (1, 2), (1, 3), (2, 3)]
    for decoy, groups in enumerate(decoy_groups, start=10):
        padding_groups = range(decoy * 100, decoy * 100 + 30 - decoy)
        memberships += [(group, decoy) for group in (*groups, *padding_groups)]
        memberships += [
            (group, group * 10 + offset)
            for group in padding_groups
            for offset in range(9)
        ]
    result_df = linked_components(
        spark.createDataFrame(memberships, "group long, member long"), 3, pivots=1
    )
    assert bag(result_df) == bag([(1, 1), (2, 1)])


@pytest.mark.parametrize("pivots", [1, 50])
def test_linked_components_match_brute_force(spark, pivots):
    rng = random.Random(5)
    memberships = [
        (group, member)
        for member in range(70)
        for group in [0, *rng.sample(range(1, 60), rng.randint(1, 5))]
    ]
    expected = expected_components(
        [pair for pair, n in count_cooccurrences(memberships).items() if n >= 3]
    )
    assert len({component for _, component in expected}) > 3
    result_df = linked_components(
        spark.createDataFrame(memberships, "group long, member long"), 3, pivots
    )
    assert bag(result_df) == bag(expected)


def test_connected_components_follow_long_chains(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(500, n) for n in range(400, 420)]
    edges = [*chain, *star, (900, 900), (801, 800), (800, 801)]
    assert bag(
        connected_components(spark.createDataFrame(edges, "src long, dst long"))
    ) == bag(expected_components(edges))


def test_breadth_first_search_finds_depths_and_smallest_parents(spark):
    edges = [(1, 3), (1, 2), (3, 4), (2, 4), (4, 1), (99, 1), (3, 2)] + [
        (n, n + 1) for n in range(4, 13)
    ]
    result_df = breadth_first_search(
        spark.createDataFrame(edges, "src long, dst long"), spark.range(1, 2)
    )
    chain = [(n, n - 2, n - 1) for n in range(5, 14)]
    assert bag(result_df) == bag(
        [(1, 0, None), (2, 1, 1), (3, 1, 1), (4, 2, 2), *chain]
    )


def test_louvain_recovers_loosely_connected_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 60, 10)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(0, 10, 1), (11, 20, 1), (70, 71, 9)]
    result_df = louvain_communities(
        spark.createDataFrame(edges, "src long, dst long, weight long")
    )
    assert bag(result_df) == bag(
        [(node, clique[0]) for clique in cliques for node in clique]
        + [(70, 70), (71, 70)]
    )


def collect_solution(spark, constants, weights):
    solution_df = solve_fixed_point(
        spark.createDataFrame(
            list(enumerate(constants.tolist())), "node long, constant double"
        ),
        spark.createDataFrame(
            [
                (int(i), int(j), float(weights[i, j]))
                for i, j in zip(*weights.nonzero())
            ],
            "node long, source long, weight double",
        ),
    )
    return [value for _, value in sorted(solution_df.collect())]


@pytest.mark.parametrize("rows_per_salt", [3, 1000], ids=["with hubs", "without"])
def test_fixed_point_matches_dense_solver(spark, monkeypatch, rows_per_salt):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    rng = np.random.default_rng(6)
    weights = rng.random((20, 20)) * (rng.random((20, 20)) < 0.3)
    weights[17:, :17] = 0
    weights[17, 18] = weights[18, 17] = 1
    weights *= 0.7 / weights.sum(axis=1).max()
    constants = rng.random(20) * (np.arange(20) < 10)
    values = collect_solution(spark, constants, weights)
    np.testing.assert_allclose(
        values[:17], np.linalg.solve(np.eye(20) - weights, constants)[:17], rtol=1e-8
    )
    assert values[17:] == [0, 0, 0]


def test_fixed_point_converges_when_restarts_alone_would_stagnate(spark):
    doubling_chain = 2 * np.eye(20, k=-1)
    np.testing.assert_allclose(
        collect_solution(spark, np.eye(20)[0], doubling_chain),
        2.0 ** np.arange(20),
        rtol=1e-8,
    )
