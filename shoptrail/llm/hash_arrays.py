"""A read-only map from 64-bit hashes to small tuples of counts, stored as sorted arrays in memory-mapped shards.

The high 32 bits of a hash select the shard and, within it, a bucket of about 16 entries. A directory holds each
bucket's offset in the sorted array, so a compact shard stores only the low 32 bits, at a false positive rate of
about four per billion lookups regardless of map size. Values are dictionary-encoded because most entries share
a few distinct values.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import list_array, mix, lengths_to_offsets
from shoptrail.llm.tasks import get_mmap_path, write_file_atomically

_ENTRIES_PER_BUCKET = 16


def group_by_shard(
    hashes: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty shard's id with the indices of its hashes, in ascending order."""
    shard_ids = ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    group_starts = np.flatnonzero(np.diff(shard_ids[order], prepend=-1))
    return (
        (int(shard_ids[order[start]]), order[start:end])
        for start, end in pairwise([*group_starts, len(order)])
    )


class ShardedHashMap:
    """A hash map stored as `n_shards` files in a shared folder. Value arrays have `width` rows, one per field."""

    def __init__(self, folder: str, n_shards: int, width: int):
        self._folder = folder
        self._shards = n_shards
        self._width = width
        self._mapped: dict[int, list[np.ndarray]] = {}

    def write(
        self, shard: int, hashes: np.ndarray, values: np.ndarray, compact: bool = True
    ) -> None:
        """Write one complete shard. `hashes` must be distinct."""
        n_buckets = len(hashes) // _ENTRIES_PER_BUCKET + 1
        buckets = self._buckets(hashes, n_buckets)
        keys = hashes.astype(np.uint32 if compact else np.uint64)
        order = np.argsort(buckets << 32 | keys if compact else keys)
        encoded = pc.dictionary_encode(reduce(mix, values.view(np.uint64), 0)[order])
        codes = encoded.indices.to_numpy()
        value_indices = np.empty(len(encoded.dictionary), np.int64)
        value_indices[codes] = order
        distinct_values = values[:, value_indices].T.astype(
            np.min_scalar_type(values.max(initial=0))
        )
        arrays = {
            "directory": lengths_to_offsets(
                np.bincount(buckets, minlength=n_buckets)
            ).astype(np.uint32),
            # Append a sentinel entry with code 0 for lookup misses.
            "keys": np.pad(keys[order], (0, 1)),
            "codes": np.pad(codes + 1, (0, 1)).astype(
                np.min_scalar_type(len(value_indices))
            ),
            "values": np.pad(distinct_values, ((1, 0), (0, 0))).ravel(),
        }
        batch = pa.record_batch(
            {name: list_array(array, [0, len(array)]) for name, array in arrays.items()}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        write_file_atomically(self._file(shard), sink.getvalue())

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the values for the given hashes, with zeros for missing keys."""
        result = np.empty((len(hashes), self._width), np.int64)
        for shard, indices in group_by_shard(hashes, self._shards):
            directory, keys, codes, values = self._arrays(shard)
            query_hashes = hashes[indices]
            bucket = self._buckets(query_hashes, len(directory) - 1)
            query_keys = query_hashes.astype(keys.dtype)
            pos = directory[bucket].astype(np.int64)
            end = directory[bucket + 1].astype(np.int64)
            for power in reversed(range(int((end - pos).max() - 1).bit_length())):
                probe_pos = pos + (1 << power)
                pos += (
                    (probe_pos < end)
                    & (keys.take(probe_pos, mode="clip") <= query_keys)
                ) * (1 << power)
            pos = np.where((pos < end) & (keys[pos] == query_keys), pos, -1)
            result[indices] = values.reshape(-1, self._width).take(codes[pos], axis=0)
        return result.T

    def values(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct values and the number of entries with each value."""
        _, _, codes, values = self._arrays(shard)
        return (
            values.reshape(-1, self._width)[1:].T.astype(np.int64),
            np.bincount(codes)[1:],
        )

    def _buckets(self, hashes: np.ndarray, n_buckets: int) -> np.ndarray:
        within_shard = (hashes >> 32) * np.uint64(self._shards) & 0xFFFFFFFF
        return (within_shard * np.uint64(n_buckets) >> 32).view(np.int64)

    def _file(self, shard: int) -> str:
        return f"{self._folder}/shard-{shard:06d}.arrow"

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            with pa.memory_map(get_mmap_path(self._file(shard))) as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            self._mapped[shard] = [column.values.to_numpy() for column in batch.columns]
        return self._mapped[shard]
