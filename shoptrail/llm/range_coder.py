"""An adaptive context-mixing range coder, vectorized across blocks.

Each symbol's probability is a weighted sum of three predictions:

- order 0: the frequency of the symbol's bucket in the block so far;
- orders 1 and 2: the symbol that last followed the same one-symbol or two-symbol context.

The weight of each order is learned while coding, and is boosted in contexts with consecutive correct predictions.
Every block starts from the same initial model and can be decoded independently. Coding a block is sequential, so
each block is one lane of a NumPy array and all lanes advance in lockstep. All arithmetic is on integers.

Symbols are integers in `[0, n_symbols)`, and compress best when frequent symbols have the smallest values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from shoptrail.llm.arrays import lengths_to_offsets

BLOCK_SYMBOLS = 2048
MAX_SYMBOLS = 2**18

_BUCKET_BITS_PER_OCTAVE = 5
_MODEL_UPDATE_POSITIONS = (128, 512, 1024)
_CONTEXT_BITS = 8
_LANES_PER_COUNT = 64


def _constant_arrays(dtype: type, *values: int) -> list[np.ndarray]:
    """Wrap constants in 0-d arrays to avoid repeated scalar conversion in the hot loop."""
    return [np.array(value, dtype) for value in values]


_UNIT_BITS, _IN_UNIT, _HALF_BITS, _LOW_HALF, _SIGN_BIT, _ONE = _constant_arrays(
    np.int32, 12, 4095, 16, 65535, 31, 1
)
# A context's boost is 0 if unseen and 1 after a miss, and rises to 15 and then 127 on consecutive hits.
_BOOST_BITS, _MAX_BOOST, _BOOST_SHIFT, _BOOST_FILL = _constant_arrays(
    np.int32, 7, 127, 3, 7
)
# An order's base weight (`_trust`) is an exponential moving average (rate 1/64): 0 per miss, 64 * reward per hit.
_LEARNING_SHIFT, _REWARD, _FIRST_TRUST = _constant_arrays(np.int32, 6, 2**15, 2**16)
_MULTIPLIER, _OLDER_SHIFT, _SLOT_SHIFT = _constant_arrays(
    np.uint32, 0x9E3779B1, 7, 32 - _CONTEXT_BITS
)
_LEAST_SPAN, _BELOW_WORD, _SPAN_BITS, _WORD_BITS = _constant_arrays(
    np.uint64, 2**31, 2**31 - 1, 31, 32
)


def encode_blocks(blocks: np.ndarray, n_symbols: int) -> list[bytes]:
    """Compress each row of symbols; rows are at most `BLOCK_SYMBOLS` long."""
    n_lanes, length = blocks.shape
    model = _ProbabilityModel(n_lanes, length, n_symbols)
    low = np.zeros(n_lanes, np.uint64)
    span = np.full(n_lanes, 2**63 - 1, np.uint64)
    words, cursor = np.zeros((length + 1) * n_lanes, np.uint64), np.arange(n_lanes)
    for symbols in _blocked_transpose(blocks):
        span //= model.predict()
        start, width = model.observe(symbols)
        low += span * start
        span *= width
        (renorm_lanes,) = (span < _LEAST_SPAN).nonzero()
        write_pos = cursor[renorm_lanes]
        lows = low[renorm_lanes]
        words[write_pos], cursor[renorm_lanes] = lows >> _SPAN_BITS, write_pos + n_lanes
        low[renorm_lanes] = (lows & _BELOW_WORD) << _WORD_BITS
        span[renorm_lanes] <<= _WORD_BITS
    words[cursor] = (low + _BELOW_WORD) >> _SPAN_BITS

    # Propagate the carry in bit 32 of each word to the previous word.
    sizes = cursor // n_lanes + 1
    words = words.reshape(-1, n_lanes)[: sizes.max()]
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += words[row] >> _WORD_BITS
    return [
        lane[:size].tobytes()
        for lane, size in zip(_blocked_transpose(words.astype("<u4")), sizes)
    ]


def decode_blocks(payloads: Sequence[bytes], length: int, n_symbols: int) -> np.ndarray:
    """Decode the first `length` symbols of each block, returning one block per row."""
    model = _ProbabilityModel(len(payloads), length, n_symbols)
    words = np.frombuffer(bytes(4).join([*payloads, b""]), "<u4")
    # Shift the 32-bit words by one bit to align them with the coder's 63-bit window.
    words = np.roll(words, 1) << 31 | words >> 1
    cursor = (
        lengths_to_offsets([len(payload) // 4 + 1 for payload in payloads])[:-1] + 1
    )
    code = words[cursor - 1].astype(np.uint64) << _WORD_BITS | words[cursor]
    span = np.full(len(payloads), 2**63 - 1, np.uint64)
    decoded = np.empty((length, len(payloads)), np.min_scalar_type(n_symbols))
    for symbols in decoded:
        span //= model.predict()
        symbols[:], start, width = model.identify((code // span).astype(np.int32))
        code -= span * start
        span *= width
        (renorm_lanes,) = (span < _LEAST_SPAN).nonzero()
        cursor[renorm_lanes] = read_pos = cursor[renorm_lanes] + 1
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | words[read_pos]
        span[renorm_lanes] <<= _WORD_BITS
    return _blocked_transpose(decoded)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in chunks that fit the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 32):
        transposed[:, start : start + 32] = matrix[start : start + 32].T
    return transposed


class _ProbabilityModel:
    """Next-symbol probabilities for every lane, represented as adjacent intervals in symbol order.

    Each symbol has a position on an axis divided into unit-width buckets. Small symbols get their own bucket;
    larger ones share increasingly coarse buckets. Order 0 scales each bucket by its count. The weight of an
    order-1 or order-2 prediction widens the interval of the predicted symbol.
    """

    def __init__(self, n_lanes: int, length: int, n_symbols: int):
        if n_symbols > MAX_SYMBOLS or length > BLOCK_SYMBOLS:
            raise ValueError(
                f"a block holds at most {BLOCK_SYMBOLS} symbols out of {MAX_SYMBOLS}"
            )
        octave = np.maximum(
            np.frexp(np.arange(n_symbols))[1] - 1 - _BUCKET_BITS_PER_OCTAVE, 0
        )
        self._sizes = (_ONE << _UNIT_BITS >> octave).astype(np.int32)
        self._places = lengths_to_offsets(self._sizes)[:-1].astype(np.int32)
        self._first_symbols = np.flatnonzero(self._places & _IN_UNIT == 0).astype(
            np.int32
        )
        self._size_bits = (_UNIT_BITS - octave[self._first_symbols]).astype(np.int32)

        self._lane = np.arange(n_lanes, dtype=np.int32)
        self._first_bucket = self._lane * len(self._first_symbols)
        self._counts = np.ones((n_lanes, len(self._first_symbols)), np.int32)
        self._buckets_seen = np.empty(
            (length, n_lanes), np.min_scalar_type(len(self._first_symbols) - 1)
        )
        self._step = self._counted = 0
        self._recount()

        # One entry per (order, lane, context hash): the predicted symbol's position, with the boost in the low bits.
        self._entries = np.zeros(2 * n_lanes << _CONTEXT_BITS, np.int32)
        self._first_entry = (
            np.arange(2 * n_lanes, dtype=np.uint32).reshape(2, n_lanes) << _CONTEXT_BITS
        )
        self._slots = self._first_entry.astype(np.intp)
        self._contexts = np.zeros((2, n_lanes), np.uint32)
        self._trust = np.full((2, n_lanes), _FIRST_TRUST)

    def predict(self) -> np.ndarray:
        """Look up the predictions for the next symbol, and return the total width of all intervals."""
        entries = self._entries.take(self._slots, mode="wrap")
        self._guesses, self._boosts = entries >> _BOOST_BITS, entries & _MAX_BOOST
        self._weights = order1, order2 = self._trust * self._boosts
        return (order1 + order2 + self._stretched_total).astype(np.uint64)

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's interval, and update the model."""
        symbols = symbols.astype(np.intp)
        pos = self._places.take(symbols)
        start, count = self._stretched(pos)
        return self._mix_and_learn(
            pos, start, count * self._sizes.take(symbols, mode="wrap")
        )

    def identify(self, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbol, start and width of the interval containing `target`, and update the model."""
        starts, _ = self._stretched(self._guesses)
        reversed_mask = (self._guesses[1] - self._guesses[0]) >> _SIGN_BIT
        starts[0] += self._weights[1] & reversed_mask
        starts[1] += self._weights[0] & ~reversed_mask
        distance = target - starts
        order1, order2 = np.minimum(distance & ~(distance >> _SIGN_BIT), self._weights)
        target = target - order1 - order2

        bucket = self._bucket_at.take(
            (target >> _UNIT_BITS) + self._first_count, mode="wrap"
        ).astype(np.int32)
        packed = self._tallies.take(bucket + self._first_bucket, mode="wrap")
        start = packed >> _HALF_BITS << _UNIT_BITS
        count = packed & _LOW_HALF
        index = bucket.astype(np.intp)
        size_bits = self._size_bits.take(index, mode="wrap")
        width = count << size_bits
        offset = ((target - start).view(np.uint32) // width.view(np.uint32)).view(
            np.int32
        )
        pos = (bucket << _UNIT_BITS) + (offset << size_bits)
        symbols = self._first_symbols.take(index, mode="wrap") + offset
        return symbols, *self._mix_and_learn(pos, start + offset * width, width)

    def _stretched(self, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the order-0 interval start and the bucket count for a symbol position."""
        packed = self._tallies.take(
            (pos >> _UNIT_BITS) + self._first_bucket, mode="wrap"
        )
        count = packed & _LOW_HALF
        return (packed >> _HALF_BITS << _UNIT_BITS) + (pos & _IN_UNIT) * count, count

    def _mix_and_learn(
        self, pos: np.ndarray, start: np.ndarray, width: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add the order-1 and order-2 weights to a symbol's order-0 interval, and update the model."""
        distance = self._guesses - pos
        before_mask = (
            distance >> _SIGN_BIT
        )  # Sign extension gives an all-ones mask for negative values.
        hit_mask = (distance - _ONE) >> _SIGN_BIT ^ before_mask
        for total, (order1, order2) in (
            (start, self._weights & before_mask),
            (width, self._weights & hit_mask),
        ):
            total += order1
            total += order2

        self._trust += (hit_mask & _REWARD) - (self._trust >> _LEARNING_SHIFT)
        boosted = (self._boosts << _BOOST_SHIFT | _BOOST_FILL) & _MAX_BOOST
        self._entries[self._slots.ravel()] = (
            boosted & hit_mask | (pos << _BOOST_BITS | _ONE)
        ).ravel()
        order1_context, order2_context = self._contexts
        np.add(order1_context >> _OLDER_SHIFT, pos.view(np.uint32), out=order2_context)
        order1_context[:] = pos.view(np.uint32)
        self._contexts *= _MULTIPLIER
        self._slots = (self._first_entry + (self._contexts >> _SLOT_SHIFT)).astype(
            np.intp
        )

        self._buckets_seen[self._step] = pos >> _UNIT_BITS
        self._step += 1
        if self._step in _MODEL_UPDATE_POSITIONS:
            self._recount()
        return start.astype(np.uint64), width.astype(np.uint64)

    def _recount(self) -> None:
        n_lanes, n_buckets = self._counts.shape
        for start in range(0, n_lanes, _LANES_PER_COUNT):
            counts = self._counts[start : start + _LANES_PER_COUNT]
            seen = self._buckets_seen[
                self._counted : self._step, start : start + _LANES_PER_COUNT
            ]
            slots = (seen + self._first_bucket[: len(counts)]).ravel()
            counts += np.bincount(slots, minlength=counts.size).reshape(counts.shape)
        self._counted, total = self._step, n_buckets + self._step
        self._first_count, self._stretched_total = self._lane * total, np.array(
            total << _UNIT_BITS
        )
        # Pack the cumulative count of earlier buckets into the high 16 bits and the bucket's own into the low 16.
        self._tallies = (
            self._counts.cumsum(axis=1, dtype=np.int32) - self._counts
        ) << _HALF_BITS | self._counts
        self.__dict__.pop("_bucket_at", None)

    @cached_property
    def _bucket_at(self) -> np.ndarray:
        """Per-lane lookup table from cumulative count to bucket. Only needed for decoding."""
        n_lanes, n_buckets = self._counts.shape
        return np.tile(
            np.arange(n_buckets, dtype=self._buckets_seen.dtype), n_lanes
        ).repeat(self._counts.ravel())
