"""Round-trip and corruption detection tests for the range coder and token store."""

import numpy as np
import pytest

from shoptrail.llm import token_files
from shoptrail.llm.range_coder import (
    BLOCK_SYMBOLS,
    MAX_SYMBOLS,
    decode_blocks,
    encode_blocks,
)
from shoptrail.llm.token_files import CorruptTokenFile, TokenFile

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def bits_per_symbol(block, n_symbols=4_096):
    return 8 * len(encode_blocks(np.array([block]), n_symbols)[0]) / len(block)


@pytest.mark.parametrize("length", [1, 3, 129, BLOCK_SYMBOLS])
@pytest.mark.parametrize("n_symbols", [1, 2, 65, 50_257, MAX_SYMBOLS])
def test_blocks_round_trip_in_batch_and_individually(n_symbols, length):
    rng = np.random.default_rng(length)
    cycle = np.resize(rng.integers(n_symbols, size=7), length)
    noisy_cycle = np.where(
        rng.random(length) < 0.01, rng.integers(n_symbols, size=length), cycle
    )
    skewed = (rng.zipf(1.3, (40, length)) - 1) % n_symbols
    uniform = rng.integers(n_symbols, size=(40, length))
    blocks = np.vstack(
        [
            np.zeros(length, int),
            np.full(length, n_symbols - 1),
            cycle,
            noisy_cycle,
            skewed,
            uniform,
        ]
    )
    payloads = encode_blocks(blocks, n_symbols)
    assert (decode_blocks(payloads, length, n_symbols) == blocks).all()
    assert encode_blocks(blocks[5:6], n_symbols) == payloads[5:6]
    assert (decode_blocks(payloads[5:6], length, n_symbols) == blocks[5:6]).all()


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    assert bits_per_symbol(rng.integers(8, size=BLOCK_SYMBOLS)) < 5

    # One symbol of context determines the next symbol in the 32-symbol cycle. The cycle of pairs requires two.
    first_order_cycle = np.resize(rng.permutation(32), BLOCK_SYMBOLS)
    pairs = [
        symbol
        for low in range(8)
        for high in range(low, 8)
        for symbol in sorted({low, high})
    ]
    for block in (first_order_cycle, np.resize(pairs, BLOCK_SYMBOLS)):
        assert bits_per_symbol(block) < bits_per_symbol(rng.permutation(block)) / 2


def test_corruption_is_detected_and_isolated_to_affected_block():
    ids = np.random.default_rng(2).integers(50_000, size=3 * BLOCK_SYMBOLS + 5)
    content = token_files.serialize_token_file(
        np.array([(1, True, len(ids))], token_files.DOCUMENT_DTYPE), ids
    )
    sizes = TokenFile(content).blocks["size"]

    def flip_bit(offset):
        # Simulate single-bit corruption.
        return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]

    corrupt_file = TokenFile(flip_bit(len(content) - sizes[1:].sum() + 9))
    with pytest.raises(CorruptTokenFile, match="block 1"):
        corrupt_file.ids()
    assert (corrupt_file.ids(0, 1) == ids[:BLOCK_SYMBOLS]).all() and (
        corrupt_file.ids(3) == ids[-5:]
    ).all()
    for corrupt_content in (
        flip_bit(0),
        flip_bit(10),
        flip_bit(60),
        content[:20],
        content[:-1],
    ):
        with pytest.raises(CorruptTokenFile):
            TokenFile(corrupt_content).ids()
