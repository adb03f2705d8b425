"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Fingerprints within Hamming distance k match in at least 8 - k of their eight byte positions. An inverted index
from (position, byte) to fingerprints counts the matching bytes of each pair, and the exact distance is computed
only for candidate pairs that reach that minimum.

A global index would put 1/256 of the corpus in each posting list, so it is sharded. At least half of the
8 - k matching bytes lie in one half of the fingerprint. A *bucket* holds the fingerprints that match on one such
combination of positions; every qualifying pair shares at least one bucket, and each bucket has its own index.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    to_json,
    xxhash64,
)

from shoptrail.llm.arrays import Words, concat_ranges, slice_by_size
from shoptrail.llm.documents import (
    document_key,
    join_by_document,
    wrap_with_document_key,
    text_or_empty,
)
from shoptrail.llm.tasks import map_texts, ship_library
from shoptrail.operators.graphs import connected_components
from shoptrail.workspace import materialize, hash_repartition

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_SIZE = 256

_SEED = 42
_PAIR_BATCH_SIZE = 2**19
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, the signed 64-bit `fingerprint` and `component_id` for every row, including duplicates.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. `component_id` is the
    smallest id in the connected component, and is null only if all its ids are null. Texts that are null or have
    no words get fingerprint zero and are matched like any other.
    """
    groups = _assign_components(docs, shingle_words, max_distance)
    return groups.select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per `find_near_duplicate_groups` group: the one with the smallest id.

    Ties are broken by a hash of the row's columns.
    """
    canonical = (
        _assign_components(docs, shingle_words, max_distance)
        .filter("document = first")
        .groupBy("document")
        .count()
    )
    canonical_rows = join_by_document(wrap_with_document_key(docs), canonical, "inner")
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(xxhash64(to_json("row")))
    )
    deduplicated = (
        canonical_rows.filter("count > 1")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return (
        canonical_rows.filter("count = 1")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `document, fingerprint`, using the bitwise majority of each text's XXH64 shingle hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased, and every occurrence counts. A text with
    fewer than `shingle_words` words is a single shingle.
    """
    texts = docs.select(document_key(), text_or_empty())

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        sizes = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(sizes > 0, words.counts - sizes + 1, 0)
        shingles = words.runs(
            concat_ranges(words.offsets[:-1], n_shingles), np.repeat(sizes, n_shingles)
        )
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(shingle, _SEED) for shingle in shingles), "<u8"
        )
        return {
            "document": batch["document"],
            "fingerprint": _majority_bits(hashes, n_shingles),
        }

    return map_texts(
        texts, fingerprint_batch, f"document {texts.dtypes[0][1]}, fingerprint long"
    )


def build_fingerprint_edges(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build `src, dst` edges whose connected components are the near-duplicate groups of `fingerprint` values.

    A bucket with more than `block_size` fingerprints is split into blocks, and each pair of blocks is indexed as a
    separate tile. Each tile emits a spanning forest of its matches rather than all pairs.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be from 0 to 6, so that near fingerprints share two bytes"
        )
    masks = _bucket_masks(max_distance)
    members = distinct_df.select("fingerprint", explode(lit(masks)).alias("mask"))
    members = members.withColumn("shared", col("fingerprint").bitwiseAND(col("mask")))
    buckets = members.groupBy("mask", "shared").count().filter("count > 1")
    buckets = materialize(
        buckets.select(
            "mask", "shared", ceil(col("count") / block_size).alias("blocks")
        )
    )
    tiled = (
        members.join(buckets, ["mask", "shared"])
        .withColumn("block", pmod(xxhash64("fingerprint"), col("blocks")))
        .withColumn("partner", expr("explode(sequence(0L, blocks - 1))"))
        .filter("block != partner OR blocks = 1")
        .select(
            "mask",
            "shared",
            sort_array(array("block", "partner")).alias("tile"),
            "fingerprint",
        )
    )
    tile_keys = ["mask", "shared", "tile"]
    tiles = (
        hash_repartition(tiled, *tile_keys)
        .groupBy(*tile_keys)
        .agg(collect_list("fingerprint").alias("members"))
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for rows in slice_by_size(tile_sizes**2, _PAIR_BATCH_SIZE):
                fingerprints = batch["members"][rows].flatten().to_numpy()
                pairs = _find_near_pairs(
                    fingerprints,
                    tile_sizes[rows],
                    batch["mask"][rows].to_numpy(),
                    max_distance,
                )
                roots = fingerprints[_find_component_roots(len(fingerprints), *pairs)]
                yield pa.record_batch(
                    {
                        "src": fingerprints[roots != fingerprints],
                        "dst": roots[roots != fingerprints],
                    }
                )

    ship_library(distinct_df.sparkSession)
    return (
        tiles.select("mask", "members")
        .mapInArrow(generate_edges, "src long, dst long")
        .distinct()
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `document, fingerprint` for every row, with its component's canonical document as `first`."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    members = materialize(distinct_df.join(components, "fingerprint"))
    representatives = materialize(
        members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    lookup = members.join(representatives, "component").select("fingerprint", "leader")
    canonical = distinct_df.join(lookup, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first) AS first"
    )
    # Materializing both sides lets Spark split partitions skewed by a heavily duplicated fingerprint.
    return fingerprints.join(materialize(canonical), "fingerprint")


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    bit_counts = [
        np.bincount(bin_offsets + column, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for column in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _bucket_masks(max_distance: int) -> np.ndarray:
    n_fixed = (8 - max_distance + 1) // 2
    subsets = [
        subset
        for half in (range(4), range(4, 8))
        for subset in combinations(half, n_fixed)
    ]
    return np.array(
        [sum(0xFF << 8 * position for position in subset) for subset in subsets],
        np.uint64,
    ).view(np.int64)


def _find_near_pairs(
    fingerprints: np.ndarray,
    tile_sizes: np.ndarray,
    masks: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of near-duplicate pairs within each tile. Tiles are contiguous in `fingerprints`."""
    total = len(fingerprints)
    masks = np.repeat(masks, tile_sizes)
    tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    member, position = np.nonzero(masks.view(np.uint8).reshape(-1, 8) == 0)
    index_keys = (tile_ids[member] * 8 + position) * 256 + fingerprints.view(
        np.uint8
    ).reshape(-1, 8)[member, position]
    index_keys, member = np.divmod(np.sort(index_keys * total + member), total)

    next_indices = np.arange(1, len(index_keys) + 1)
    n_remaining = np.searchsorted(index_keys, index_keys, side="right") - next_indices
    pair_keys = (
        np.repeat(member, n_remaining) * total
        + member[concat_ranges(next_indices, n_remaining)]
    )
    pairs, match_counts = np.unique(pair_keys, return_counts=True)
    left, right = np.divmod(pairs, total)
    is_candidate = (
        match_counts + np.bitwise_count(masks[left].view(np.uint64)) // 8
        >= 8 - max_distance
    )
    left = left[is_candidate]
    right = right[is_candidate]

    is_near_duplicate = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )
    return left[is_near_duplicate], right[is_near_duplicate]


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, using union-find."""
    roots = np.arange(n_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
