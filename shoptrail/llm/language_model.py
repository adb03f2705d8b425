"""An unpruned, interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained in Spark.

Text is split on ASCII whitespace, with ASCII letters lowercased and one end token appended. Each text is
left-padded with enough start tokens to give its first word a full context.

Counting takes one shuffle per order, from highest to lowest. N-grams are pre-aggregated before each shuffle and
partitioned by their own hash rather than their context's, so frequent words or phrases do not create hot keys. Each
shard stores its n-grams as a sorted hash array and emits continuation counts for suffixes and successor statistics
for prefixes to the next lower order. Scoring needs no shuffle because workers memory-map the arrays.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, shiftrightunsigned

from shoptrail.llm.arrays import Words, mix, concat_ranges
from shoptrail.llm.documents import text_or_empty
from shoptrail.llm.hash_arrays import ShardedHashMap, group_by_shard
from shoptrail.llm.tasks import (
    map_texts,
    qualify_path,
    read_file,
    write_file_atomically,
)
from shoptrail.workspace import Folder, materialize, release_materialized

NGRAM_ORDER = 3
TOKENS_PER_SHARD = 2**20
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
UNIGRAM_SMOOTHING = 0.1

_END_HASH = 0
_START_ID = 1
_SUMMARY_FILE = "model.json"
_BLOCK_SCHEMA = "shard int, block binary"


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored in a shared `folder`, trained on `n_tokens` tokens of which `n_types` are distinct.

    `discounts` holds three discounts per order, starting at order 1. `root` holds the successor statistics of the
    empty context: the total count and the number of words with a count of 1, 2 and 3+.
    """

    folder: str
    order: int
    shards: int
    n_tokens: int
    n_types: int
    discounts: tuple[tuple[float, float, float], ...] = ()
    root: tuple[int, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        folder = qualify_path(spark, folder)
        return cls(
            **json.loads(read_file(f"{folder}/{_SUMMARY_FILE}")) | {"folder": folder}
        )

    def vocabulary(self) -> ShardedHashMap:
        """Return the map from word hash to word id and count."""
        return ShardedHashMap(f"{self.folder}/words", self.shards, 2)

    def ngrams(self, size: int) -> ShardedHashMap:
        """Return the map of adjusted n-gram counts and, below the highest order, successor statistics (see `root`)."""
        return ShardedHashMap(
            f"{self.folder}/{size}-grams", self.shards, self.width(size)
        )

    def width(self, size: int) -> int:
        return 1 if size == self.order else 5


def train(
    docs: DataFrame,
    folder: str,
    order: int = NGRAM_ORDER,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> NgramModel:
    """Train a new model on all rows, including duplicates. Null or empty text contributes only the end token."""
    spark = docs.sparkSession
    if Folder(spark, str(folder)).has(_SUMMARY_FILE):
        raise FileExistsError(f"{folder} already holds a model")
    texts = docs.select(text_or_empty())
    partial_counts = map_texts(texts, _count_words, "word long, count long")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        drop_shuffles=True,
    )
    n_tokens, n_types = word_counts.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    n_shards = max(
        math.ceil(n_tokens / shard_tokens),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    model = NgramModel(qualify_path(spark, folder), order, n_shards, n_tokens, n_types)

    _store_vocabulary(model, word_counts)
    release_materialized(word_counts)
    _store_ngrams(model, texts)
    count_stats = _counts_of_counts(spark, model)
    model = replace(
        model,
        discounts=tuple(_estimate_discounts(stats[1:5]) for stats in count_stats),
        root=(*count_stats[0][:3], sum(count_stats[0][3:])),
    )
    write_file_atomically(
        f"{model.folder}/{_SUMMARY_FILE}", json.dumps(asdict(model)).encode()
    )
    return model


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return `doc_id, n_tokens, n_known, unigram_score, score, perplexity` for every row, including duplicates.

    `score` is the log10 probability of the text and its end token; out-of-vocabulary words share one unknown token.
    `unigram_score` is a baseline computed from additively smoothed word counts. Null or empty text is scored as
    the end token alone. A model trained on an empty corpus scores every text as 0.
    """
    vocabulary = model.vocabulary()
    tables = [model.ngrams(size) for size in range(1, model.order + 1)]

    def score_batch(batch: pa.RecordBatch) -> dict:
        hashes, offsets = _tokens(batch)
        ids, counts = vocabulary.look_up(hashes)
        unigram_probs = (counts + UNIGRAM_SMOOTHING) / (
            model.n_tokens + UNIGRAM_SMOOTHING * (model.n_types + 1)
        )
        probabilities = _interpolate_probabilities(
            model, tables, *_prepend_start_tokens(ids, offsets, model.order)
        )
        terms = {
            "n_known": np.sign(counts),
            "unigram_score": np.log10(unigram_probs),
            "score": np.log10(probabilities),
        }
        sums = {
            name: np.add.reduceat(values, offsets[:-1])
            for name, values in terms.items()
        }
        return {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets)} | sums

    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    scores = map_texts(
        docs.select(col("doc_id").cast("long"), text_or_empty()), score_batch, schema
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _interpolate_probabilities(
    model: NgramModel,
    tables: list[ShardedHashMap],
    padded_ids: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Return the token probability at each position, interpolating from uniform up to the highest order."""
    probabilities = np.full(len(positions), 1 / (model.n_types + 1))
    hashes, context_stats = (
        np.zeros(len(padded_ids), np.uint64),
        np.array(model.root)[:, None],
    )
    for table, discounts in zip(tables, model.discounts):
        hashes = mix(np.roll(hashes, 1), padded_ids.view(np.uint64))
        ngram_stats = table.look_up(hashes)
        counts = ngram_stats[0, positions]
        total = context_stats[0]
        backoff_mass = sum(
            discount * n_words
            for discount, n_words in zip(discounts, context_stats[1:])
        )
        mass = (
            counts
            - np.array([0, *discounts]).take(counts, mode="clip")
            + backoff_mass * probabilities
        )
        np.divide(mass, total, out=probabilities, where=total > 0)
        context_stats = ngram_stats[1:, positions - 1]
    return probabilities


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offset into it."""
    words = Words.of(batch["text"])
    return np.insert(
        words.hashes(), words.offsets[1:], _END_HASH
    ), words.offsets + np.arange(len(words.offsets))


def _prepend_start_tokens(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with start tokens, returning the padded ids and the new positions of the original ids."""
    positions = concat_ranges(
        offsets[:-1] + (order - 1) * np.arange(1, len(offsets)), np.diff(offsets)
    )
    padded_ids = np.full(positions[-1] + 1, _START_ID)
    padded_ids[positions] = ids
    return padded_ids, positions


def _count_words(batch: pa.RecordBatch) -> dict:
    return dict(
        zip(
            ("word", "count"),
            np.unique(_tokens(batch)[0].view(np.int64), return_counts=True),
        )
    )


def _map_shards(model: NgramModel, df: DataFrame, func) -> DataFrame:
    """Apply `func(shard, table)` to every shard, including empty ones, and return the resulting blocks."""
    all_shards = df.sparkSession.range(model.shards).select(
        col("id").cast("int").alias("shard")
    )
    partitioned = df.unionByName(all_shards, allowMissingColumns=True).repartitionById(
        model.shards, "shard"
    )
    return partitioned.groupBy("shard").applyInArrow(
        lambda key, table: func(key[0].as_py(), table.drop_null()), _BLOCK_SCHEMA
    )


def _store_vocabulary(model: NgramModel, word_counts: DataFrame) -> None:
    def write_shard(shard: int, table: pa.Table) -> pa.Table:
        table = table.sort_by([("count", "descending"), ("word", "ascending")])
        # Assign small ids to frequent words for better compression, without a global sort.
        ids = _START_ID + 1 + shard + model.shards * np.arange(len(table))
        hashes = table["word"].to_numpy().view(np.uint64)
        model.vocabulary().write(
            shard, hashes, np.array([ids, table["count"].to_numpy()]), compact=False
        )
        return _blocks_to_table([])

    shard = shiftright(shiftrightunsigned("word", 32) * model.shards, 32).cast("int")
    _map_shards(model, word_counts.withColumn("shard", shard), write_shard).count()


def _store_ngrams(model: NgramModel, texts: DataFrame) -> None:
    vocabulary = model.vocabulary()

    def count_highest_order(batch: pa.RecordBatch) -> dict:
        hashes, offsets = _tokens(batch)
        padded_ids, positions = _prepend_start_tokens(
            vocabulary.look_up(hashes)[0], offsets, model.order
        )
        ngrams = np.array(
            [
                *(padded_ids[positions - lag] for lag in reversed(range(model.order))),
                np.ones_like(positions),
            ]
        )
        return _blocks_to_table(
            _pack_ngrams(ngrams, model.order, model.shards)
        ).to_batches()[0]

    def make_shard_writer(size: int):
        def write_and_emit_lower_order(shard: int, table: pa.Table) -> pa.Table:
            ngrams = _aggregate_ngrams(
                _unpack_ngrams(table["block"], size + model.width(size)), size
            )
            word_ids, counts = ngrams[:size], ngrams[size]
            model.ngrams(size).write(shard, _hash_ngrams(word_ids), ngrams[size:])
            if size == 1:
                return _blocks_to_table([])
            word_ids = word_ids[:, counts > 0]
            counts = counts[counts > 0]
            suffixes = _pack_ngrams(
                np.vstack([word_ids[1:], np.ones_like(counts)]), size - 1, model.shards
            )
            successor_stats = [
                np.zeros_like(counts),
                counts,
                counts == 1,
                counts == 2,
                counts > 2,
            ]
            return _blocks_to_table(
                suffixes
                + _pack_ngrams(
                    np.vstack([word_ids[:-1], *successor_stats]), size - 1, model.shards
                )
            )

        return write_and_emit_lower_order

    blocks = map_texts(texts, count_highest_order, _BLOCK_SCHEMA)
    for size in range(model.order, 0, -1):
        blocks = _map_shards(model, blocks, make_shard_writer(size))
    blocks.count()


def _hash_ngrams(word_ids: np.ndarray) -> np.ndarray:
    return reduce(mix, (ids.view(np.uint64) for ids in word_ids), 0)


def _aggregate_ngrams(ngrams: np.ndarray, size: int) -> np.ndarray:
    """Group by n-gram and sum the counts. `ngrams` has `size` rows of word ids followed by rows of counts."""
    names = list(map(str, range(len(ngrams))))
    groups = pa.table(list(ngrams), names).group_by(names[:size], use_threads=False)
    sums = groups.aggregate([(name, "sum") for name in names[size:]])
    return np.array(
        [
            sums[name].to_numpy()
            for name in (*names[:size], *(f"{name}_sum" for name in names[size:]))
        ]
    )


def _pack_ngrams(
    ngrams: np.ndarray, size: int, n_shards: int
) -> list[tuple[int, bytes]]:
    """Aggregate n-grams into one compressed block per shard, several times smaller than the equivalent shuffle rows.

    The first word id is sorted and delta-encoded, and all fields are split into byte planes. Each block has a
    two-byte header: the number of fields and the number of planes per field.
    """
    ngrams = _aggregate_ngrams(ngrams, size)
    ngrams = ngrams.take(np.argsort(ngrams[0]), axis=1)
    downcast = ngrams.astype(
        np.min_scalar_type(ngrams.max(initial=0)).newbyteorder("<")
    )
    # Short matches in a byte plane are coincidental and cost more than entropy-coding the bytes.
    zstd_params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, min_match=7, hash_log=6
    )
    compressor = zstandard.ZstdCompressor(compression_params=zstd_params)
    blocks = []
    for shard, indices in group_by_shard(_hash_ngrams(ngrams[:size]), n_shards):
        part = downcast.take(indices, axis=1)
        part[0, 1:] = np.diff(part[0])
        stream = compressor.compressobj(part.nbytes)
        chunks = [bytes([len(part), part.itemsize])]
        for plane in np.ascontiguousarray(
            part[..., None].view(np.uint8).swapaxes(1, 2)
        ).reshape(-1, len(indices)):
            chunks += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        blocks.append((shard, b"".join([*chunks, stream.flush()])))
    return blocks


def _unpack_ngrams(blocks: pa.ChunkedArray, n_fields: int) -> np.ndarray:
    """Decompress the blocks into one n-gram array, zero-filling any trailing fields that a block omits."""
    decompressor = zstandard.ZstdDecompressor()
    parts = [np.empty((n_fields, 0), np.uint8)]
    for block in blocks.to_pylist():
        planes = np.frombuffer(decompressor.decompress(block[2:]), np.uint8).reshape(
            block[0], block[1], -1
        )
        part = np.zeros((n_fields, planes.shape[2]), f"<u{block[1]}")
        part[: block[0], :, None].view(np.uint8)[:] = planes.swapaxes(1, 2)
        np.cumsum(part[0], out=part[0])
        parts.append(part)
    return np.concatenate(parts, axis=1, dtype=np.int64)


def _blocks_to_table(blocks: list[tuple[int, bytes]]) -> pa.Table:
    shard_ids, payloads = zip(*blocks) if blocks else ((), ())
    return pa.table(
        {
            "shard": pa.array(shard_ids, pa.int32()),
            "block": pa.array(payloads, pa.binary()),
        }
    )


def _counts_of_counts(spark: SparkSession, model: NgramModel) -> list[tuple[int, ...]]:
    """Return, for each order, the total count and the number of n-grams with a count of 1, 2, 3, 4 and 5+."""
    fields = ["total", "once", "twice", "three_times", "four_times", "more_often"]

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for size in range(1, model.order + 1):
                values, frequencies = model.ngrams(size).values(shard)
                histogram = [
                    frequencies[np.minimum(values[0], 5) == count].sum()
                    for count in range(1, 6)
                ]
                yield pa.record_batch(
                    [[size], [values[0] @ frequencies], *zip(histogram)],
                    ["size", *fields],
                )

    stats = spark.range(model.shards).mapInArrow(
        summarize_shards, ", ".join(f"{name} long" for name in ["size", *fields])
    )
    return [
        tuple(row[1:]) for row in sorted(stats.groupBy("size").sum(*fields).collect())
    ]


def _estimate_discounts(n: tuple[int, ...]) -> tuple[float, float, float]:
    """Estimate the three discounts from `n`, the number of n-grams with a count of 1, 2, 3 and 4."""
    if not all(n):
        return FALLBACK_DISCOUNTS
    scale = n[0] / (n[0] + 2 * n[1])
    estimates = tuple(
        count - (count + 1) * scale * n[count] / n[count - 1] for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS
