"""Test that the SimHash index finds the same near-duplicates as a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from shoptrail.llm import simhash
from shoptrail.operators.graphs import connected_components
from tests.llm import brute_force


def make_fingerprints_df(spark, values):
    signed = np.array(sorted(set(values)), np.uint64).view(np.int64).tolist()
    return spark.createDataFrame([(value,) for value in signed], "fingerprint long")


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(3, 256), (3, 5), (1, 256), (6, 16)]
)
def test_connected_components_match_brute_force(spark, max_distance, block_size):
    rng, values = random.Random(max_distance), [0, 2**64 - 1]
    for _ in range(150):
        values.append(rng.getrandbits(64))
        for distance in (max_distance, max_distance + 1):
            # Flip each bit in a different byte, which is the worst case for the count filter.
            flip_mask = sum(
                1 << 8 * byte + rng.randrange(8)
                for byte in rng.sample(range(8), distance)
            )
            values.append(values[-1] ^ flip_mask)
    values += [rng.getrandbits(18) << 20 for _ in range(150)]

    actual = {}
    edges_df = simhash.build_fingerprint_edges(
        make_fingerprints_df(spark, values), max_distance, block_size
    )
    for node, component in connected_components(edges_df).collect():
        actual.setdefault(component, set()).add(node % 2**64)
    expected = {
        group
        for group in brute_force.components(values, max_distance).values()
        if len(group) > 1
    }
    assert set(map(frozenset, actual.values())) == expected


def test_dense_cluster_yields_far_fewer_edges_than_matching_pairs(spark):
    # Each of these 4,096 fingerprints has 298 neighbors within the Hamming distance threshold.
    assert (
        4_095
        <= simhash.build_fingerprint_edges(
            make_fingerprints_df(spark, range(4_096))
        ).count()
        < 4_096 * 20
    )


def test_rejects_max_distance_that_guarantees_too_few_shared_bytes(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.build_fingerprint_edges(make_fingerprints_df(spark, [1]), 7)
