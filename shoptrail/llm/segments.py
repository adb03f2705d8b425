"""Tokenize each distinct word once per worker, not once per occurrence."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import (
    binary_array,
    to_byte_buffer,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)

# The standard byte-level BPE pre-tokenizer pattern. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CACHE_BYTES = 48 * 2**20

_SEGMENT_BATCH_SIZE = 10_000


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory` (default: the TOKENIZER_DIR environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which UTF-8 texts can be split without changing the matches of `SPLIT_PATTERN`.

    Boundaries fall before the last whitespace character preceding other text, also after it unless it is a space,
    and between a Latin letter and an ASCII non-letter. Text is not split where the bytes alone are ambiguous.
    """
    is_ascii_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_control_space = data - np.uint8(0x09) < 5
    may_be_space = (data <= 0x20) | (data == 0xC2) | (data - np.uint8(0xE1) < 3)
    is_letter_end = is_ascii_letter.copy()
    is_letter_end[1:] |= (data[:-1] == 0xC3) & ((data[1:] | 0x20) != 0xB7)

    precedes_text = np.append(~may_be_space, False)
    precedes_text[text_offsets] = False
    is_boundary = np.append(
        (is_control_space | (data == 0x20)) & precedes_text[1:], False
    )
    is_boundary[1:] |= is_control_space & precedes_text[1:]
    is_boundary[1:-1] |= is_letter_end[:-1] & ~is_ascii_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def id_lists(encoded: Iterable[Sequence[int]]) -> pa.ListArray:
    encoded = list(encoded)
    offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
    return list_array(
        np.fromiter(chain.from_iterable(encoded), np.int32, offsets[-1]), offsets
    )


class SegmentCache:
    """LRU cache of token ids for a tokenizer that splits by `SPLIT_PATTERN`. Only uncached segments are tokenized.

    When the cache exceeds `max_bytes`, the least recently used half is evicted.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._segments = pa.array([], pa.binary())
        self._ids = id_lists([])
        self._idle = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_byte_buffer(texts)
        boundaries = segment_offsets(data, text_offsets)
        segments = pc.dictionary_encode(binary_array(data, boundaries))
        segment_tokens = self._look_up(segments.dictionary)
        indices = segments.indices.to_numpy()
        lengths = segment_tokens.value_lengths().to_numpy()[indices]
        ids = segment_tokens.values.to_numpy()[
            concat_ranges(segment_tokens.offsets.to_numpy()[indices], lengths)
        ]
        return list_array(
            ids, lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)]
        )

    def _look_up(self, distinct_segments: pa.Array) -> pa.ListArray:
        # Build the hash table on the batch, since it is smaller than the cache.
        batch_indices = (
            pc.index_in(self._segments, distinct_segments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._segments) + np.arange(len(misses))

        uncached = distinct_segments.take(misses)
        batches = (
            uncached[i : i + _SEGMENT_BATCH_SIZE]
            for i in range(0, len(uncached), _SEGMENT_BATCH_SIZE)
        )
        encoded = [
            id_lists(self._encode(batch.cast(pa.string()).to_numpy(False).tolist()))
            for batch in batches
        ]
        self._segments, self._ids = pa.concat_arrays(
            [self._segments, uncached]
        ), pa.concat_arrays([self._ids, *encoded])
        self._idle = np.pad(self._idle + 1, (0, len(uncached)))
        self._idle[hits] = 0

        segment_tokens = self._ids.take(cache_indices)
        if self._segments.nbytes + self._ids.nbytes > self._max_bytes:
            recent = np.argsort(self._idle, kind="stable")[: len(self._idle) // 2]
            self._segments, self._ids, self._idle = (
                self._segments.take(recent),
                self._ids.take(recent),
                self._idle[recent],
            )
        # The cache has just been copied, and Arrow's memory pool would otherwise retain the old buffers.
        pa.default_memory_pool().release_unused()
        return segment_tokens
