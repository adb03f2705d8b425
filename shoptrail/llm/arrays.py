"""NumPy views of Arrow strings, for vectorized processing in Spark tasks without per-word Python overhead."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

BATCH_BYTES = 4 * 2**20

_BYTES = np.arange(256)
# Masks of the bytes that form words: everything but ASCII whitespace, or only letters, digits and non-ASCII bytes.
NON_WHITESPACE_MASK = (_BYTES != 0x20) & ((_BYTES < 0x09) | (_BYTES > 0x0D))
ALPHANUMERIC_MASK = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in _BYTES])

_LONG_WORD_THRESHOLD = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size exceeds `target_size` by at most their last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets, including the end offset, of a string array with no nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of `text`, so that memory usage does not depend on Spark's batch size."""
    for batch in batches:
        for row_slice in slice_by_size(
            np.diff(to_byte_buffer(batch["text"])[1]), target_bytes
        ):
            yield batch[row_slice]


def mix(state: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values into the hash state using the SplitMix64 finalizer."""
    hashes = (values ^ state) + np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into ASCII-lowercased words. Text i spans words `offsets[i]:offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK
    ) -> Words:
        """Tokenize texts. Each word in `data` is followed by exactly one space, so n-grams are contiguous slices."""
        raw_bytes, text_offsets = to_byte_buffer(texts)
        translation_table = (
            np.where(word_byte_mask, _BYTES, 0x20).astype(np.uint8).tobytes().lower()
        )
        joined = b" ".join(
            [
                *(
                    raw_bytes[start:end]
                    for start, end in pairwise(text_offsets.tolist())
                ),
                b"",
            ]
        )
        normalized = np.frombuffer(joined.translate(translation_table), np.uint8)
        is_space = normalized == 0x20
        extra_space_indices = np.flatnonzero(is_space & np.roll(is_space, 1))
        data = np.delete(normalized, extra_space_indices)
        text_offsets = text_offsets + np.arange(len(text_offsets))
        ends = np.flatnonzero(data == 0x20)
        lengths = np.diff(ends, prepend=-1) - 1
        offsets = np.searchsorted(
            ends, text_offsets - np.searchsorted(extra_space_indices, text_offsets)
        )
        return cls(data.tobytes() + bytes(8), ends - lengths, lengths, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def runs(
        self, first_indices: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[bytes]:
        """Return the space-separated n-grams of `word_counts` words starting at `first_indices`."""
        data = self.data
        last_indices = first_indices + word_counts - 1
        bounds = zip(
            memoryview(self.starts[first_indices]),
            memoryview(self.starts[last_indices] + self.lengths[last_indices]),
        )
        return (data[start:end] for start, end in bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
        seeds = mix(0, np.arange(_LONG_WORD_THRESHOLD + 1, dtype=np.uint64))
        hashes = mix(
            seeds.take(self.lengths, mode="clip"),
            blocks[self.starts] & masks.take(self.lengths, mode="clip"),
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_THRESHOLD, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = mix(
                hashes[pending],
                blocks[self.starts[pending] + offset]
                & masks.take(remaining, mode="clip"),
            )
            pending = pending[remaining > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh64_intdigest, self.runs(pending, 1)), np.uint64
        )
        return hashes
