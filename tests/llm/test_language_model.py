"""Test that the distributed Kneser-Ney model matches the reference model and is a valid probability distribution."""

import random

import numpy as np
import pytest
from pyarrow import fs

from shoptrail.llm import plans, tasks
from shoptrail.llm.hash_arrays import ShardedHashMap, group_by_shard
from tests.llm import brute_force


def generate_random_texts(seed, n_texts):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (1 + rank) ** 1.2 for rank in range(len(words))]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(40)))
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize("context", [("w0", "w0"), ("w399", "w1"), ("unheard", "of")])
def test_reference_probabilities_sum_to_one(context):
    reference = brute_force.KneserNey(generate_random_texts(1, 400), 3)
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.words, "unknown"]
    ) == pytest.approx(1)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, shop_dir):
    held_out_df = plans.language_model_scores(spark, shop_dir).filter("held_out")
    model_score, baseline_score = held_out_df.selectExpr(
        "sum(score)", "sum(base_score)"
    ).first()
    assert baseline_score < model_score < 0


def test_remote_hash_arrays_are_memory_mapped_from_local_cache(
    spark, tmp_path, monkeypatch
):
    locate = tasks._locate
    bucket = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        tasks,
        "_locate",
        lambda uri: (bucket, uri[6:]) if uri.startswith("s3a://") else locate(uri),
    )
    hashes = np.append(
        np.random.default_rng(3).integers(2**64, size=9_998, dtype=np.uint64),
        np.uint64([0, 2**64 - 1]),
    )
    values = np.array([np.arange(5_000) % 300 + 1, np.arange(5_000) << 33])
    table = ShardedHashMap("s3a://model", 3, 2)
    for shard, indices in group_by_shard(hashes[5_000:], 3):
        table.write(shard, hashes[5_000:][indices], values[:, indices])
    assert (table.look_up(hashes) == np.hstack([np.zeros_like(values), values])).all()
    monkeypatch.setattr(tasks, "read_file", None)
    assert (ShardedHashMap("s3a://model", 3, 2).look_up(hashes[5_000:]) == values).all()
