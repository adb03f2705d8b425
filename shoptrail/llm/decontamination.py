"""Find benchmark text in documents with a prefix-filtered set join (Xiao, Wang, Lin and Yu, 2008).

Each benchmark item is split into sliding windows of words, and each window is a set of positional shingles. A
document that contains a window contains all its shingles, so the prefix filter needs only one: the shingle that is
rarest in the corpus. That shingle is the join key between documents and windows. Its position locates the
candidate match, which is then verified by comparing the words.

Neither side is broadcast. A fixed-size broadcast Bloom filter drops shingles that cannot match before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from shoptrail.llm.arrays import ALPHANUMERIC_MASK, Words, list_array, mix
from shoptrail.llm.documents import (
    projection_barrier,
    document_key,
    join_by_document,
    wrap_with_document_key,
    text_or_empty,
)
from shoptrail.llm.tasks import map_texts
from shoptrail.workspace import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
SHINGLE_WORDS = 4
MIN_HIT_PERCENT = 5
BLOOM_FILTER_BYTES = 16 * 2**20


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return `doc_id, n_words, n_hit, item_ids, contaminated` for every row, including duplicates.

    `benchmark` has `item_id, text`. Words are runs of letters, digits and non-ASCII characters, with ASCII letters
    lowercased; null text has no words. An item shorter than `window_words` yields one window, or none if it has no
    words. `n_hit` counts the words covered by a matching window. A document is contaminated if `n_hit` is positive
    and at least `min_hit_percent` percent of `n_words`. `item_ids` are distinct and sorted as strings; items with a
    null id count towards `n_hit` but are not listed.
    """
    return (
        _compute_contamination_stats(docs, benchmark, window_words, min_hit_percent)
        .select("document.doc_id", "*")
        .drop("document")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop rows flagged by `detect_contamination`. Other rows, including null and empty texts, are kept unchanged."""
    flagged = (
        _compute_contamination_stats(docs, benchmark, window_words, min_hit_percent)
        .filter("contaminated")
        .select("document")
    )
    return join_by_document(
        wrap_with_document_key(docs), materialize(flagged), "left_anti"
    ).select("row.*")


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct `item_id, window` pairs, with each window as a string of space-separated words."""
    words = regexp_extract_all(
        translate(text_or_empty(), ascii_uppercase, ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    return (
        benchmark.select(col("item_id").cast("string"), projection_barrier(words=words))
        .select("item_id", explode(windows).alias("window"))
        .filter("window != ''")
        .distinct()
    )


def _compute_contamination_stats(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_hit_percent: int
) -> DataFrame:
    texts = docs.select(document_key(), text_or_empty())
    windows = materialize(build_benchmark_windows(benchmark, window_words))
    prefixes = materialize(_select_rarest_shingles(texts, windows))
    doc_probes = materialize(
        _probe_shingles(texts, _ShingleBloomFilter.of(prefixes), window_words - 1)
    )

    start = col("position") - col("offset")
    candidate = array_join(
        F.slice(split("context", " "), start - col("context_start") + 1, col("length")),
        " ",
    )
    in_bounds = (
        (col("length") <= col("n_words"))
        & (start >= 0)
        & (start + col("length") <= col("n_words"))
    )
    matches = materialize(
        doc_probes.select("document", "n_words", inline("probes"))
        .join(prefixes, "shingle")
        .filter(when(in_bounds, candidate) == col("window"))
        .select("document", "window", start.alias("start"), "length")
    )
    hit_words = matches.selectExpr(
        "document", "explode(sequence(start, start + length - 1)) AS word"
    )
    hit_counts = hit_words.distinct().groupBy("document").agg(count("*").alias("n_hit"))
    matched_items = (
        matches.join(windows, "window")
        .groupBy("document")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    n_hit = coalesce("n_hit", lit(0))
    return doc_probes.join(
        hit_counts.join(matched_items, "document"), "document", "left"
    ).select(
        "document",
        "n_words",
        n_hit.alias("n_hit"),
        sort_array(coalesce("item_ids", array())).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def _shingle_hashes(words: Words) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shingle size with the hashes of the shingles starting at each word. Some cross text boundaries."""
    word_hashes, hashes = words.hashes(), 0
    for size in range(1, SHINGLE_WORDS + 1):
        hashes = mix(hashes, np.roll(word_hashes, 1 - size))
        yield size, hashes.view(np.int64)


def _window_shingles(batch: pa.RecordBatch) -> dict:
    """Split windows into hashed shingles. A window shorter than `SHINGLE_WORDS` yields one shingle of its own size."""
    words = Words.of(batch["text"], ALPHANUMERIC_MASK)
    row_idx = np.repeat(np.arange(len(batch)), words.counts)
    length = words.counts[row_idx]
    offset = np.arange(len(row_idx)) - words.offsets[row_idx]
    size = np.minimum(length, SHINGLE_WORDS)
    shingle = np.choose(size - 1, [hashes for _, hashes in _shingle_hashes(words)])
    in_bounds = offset + size <= length
    columns = {"length": length, "offset": offset, "size": size, "shingle": shingle}
    return {"window": batch["text"].take(row_idx[in_bounds])} | {
        name: values[in_bounds] for name, values in columns.items()
    }


def _select_rarest_shingles(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each distinct `window`, its `length`, and the `offset, size, shingle` least frequent in the corpus."""
    distinct_windows = windows.select(col("window").alias("text")).distinct()
    schema = "window string, length long, offset long, size long, shingle long"
    shingles = materialize(map_texts(distinct_windows, _window_shingles, schema))
    bloom_filter = _ShingleBloomFilter.of(shingles)

    def count_shingles(batch: pa.RecordBatch) -> dict:
        *_, candidate_hashes = bloom_filter.value.search(
            Words.of(batch["text"], ALPHANUMERIC_MASK)
        )
        return dict(
            zip(
                ("shingle", "frequency"),
                np.unique(candidate_hashes, return_counts=True),
            )
        )

    partial_counts = map_texts(
        texts.select("text"), count_shingles, "shingle long, frequency long"
    )
    frequencies = materialize(
        partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    )
    rarest = F.min(struct(coalesce("frequency", lit(0)), "shingle", "offset", "size"))
    return (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("window", "length")
        .agg(rarest.alias("rarest"))
        .select("window", "length", "rarest.offset", "rarest.size", "rarest.shingle")
    )


def _probe_shingles(
    texts: DataFrame, bloom_filter: Broadcast[_ShingleBloomFilter], context_words: int
) -> DataFrame:
    """Return each document's `n_words` and `probes`: Bloom filter hits with `context_words` words on either side."""

    def probe_batch(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"], ALPHANUMERIC_MASK)
        text_idx, word_idx, hashes = bloom_filter.value.search(words)
        context_start = np.maximum(word_idx - context_words, words.offsets[text_idx])
        context_end = np.minimum(
            word_idx + context_words + 1, words.offsets[text_idx + 1]
        )
        context = pa.array(
            words.runs(context_start, context_end - context_start), pa.string()
        )
        probes = pa.StructArray.from_arrays(
            [
                hashes,
                word_idx - words.offsets[text_idx],
                context_start - words.offsets[text_idx],
                context,
            ],
            ["shingle", "position", "context_start", "context"],
        )
        probes_by_text = list_array(probes, np.searchsorted(word_idx, words.offsets))
        return {
            "document": batch["document"],
            "n_words": words.counts,
            "probes": probes_by_text,
        }

    probes_type = (
        "array<struct<shingle long, position long, context_start long, context string>>"
    )
    return map_texts(
        texts,
        probe_batch,
        f"document {texts.dtypes[0][1]}, n_words long, probes {probes_type}",
    )


class _ShingleBloomFilter:
    """A Bloom filter that sets three bits of one 64-bit cell per shingle. Saturation only adds false positives."""

    _CELLS = BLOOM_FILTER_BYTES // 8
    _BIT_FIELDS = (40, 46, 52)

    def __init__(self, nonzero_cells: pa.Table, sizes: set[int]):
        self._filled, self._sizes = nonzero_cells, sizes

    @cached_property
    def _cells(self) -> np.ndarray:
        cells = np.zeros(self._CELLS, np.int64)
        cells[self._filled["cell"].to_numpy()] = self._filled["bits"].to_numpy()
        return cells

    @classmethod
    def of(cls, shingles: DataFrame) -> Broadcast[_ShingleBloomFilter]:
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in cls._BIT_FIELDS
        )
        by_cell = shingles.groupBy(
            col("shingle").bitwiseAND(cls._CELLS - 1).alias("cell")
        )
        nonzero_cells = by_cell.agg(expr(f"bit_or({mask_sql}) AS bits")).toArrow()
        sizes = {row.size for row in shingles.select("size").distinct().collect()}
        return shingles.sparkSession.sparkContext.broadcast(cls(nonzero_cells, sizes))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each shingle that may be in the filter, in word order."""
        candidates = [np.empty((3, 0), np.int64)]
        for size, hashes in _shingle_hashes(words):
            if size in self._sizes:
                cells = self._cells[hashes & (self._CELLS - 1)]
                word_idx = np.arange(len(hashes))
                for shift in self._BIT_FIELDS:
                    hit_idx = np.flatnonzero((cells >> (hashes >> shift & 63)) & 1)
                    cells = cells[hit_idx]
                    word_idx = word_idx[hit_idx]
                    hashes = hashes[hit_idx]
                text_idx = np.searchsorted(words.offsets, word_idx, side="right") - 1
                candidates.append(
                    np.array([text_idx, word_idx, hashes])[
                        :, word_idx + size <= words.offsets[text_idx + 1]
                    ]
                )
        text_idx, word_idx, hashes = np.hstack(candidates)
        order = np.argsort(word_idx, kind="stable")
        return text_idx[order], word_idx[order], hashes[order]
