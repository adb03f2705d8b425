"""Store a tokenized corpus as range-coded files of token ids, and read it back.

A token store is a directory of token files plus a Parquet manifest that lists them in order. The manifest is
committed last, so files it does not list are ignored. File layout (all integers are little-endian):

    magic bytes, then counts of documents, distinct ids and blocks        8 bytes, 3 x uint64
    per document: doc id, non-null flag, token count                      int64, uint8, int64
    distinct token ids, most frequent first; blocks encode their ranks    uint32 each
    per block: payload size, payload CRC-32, CRC-32 of the decoded ids    3 x uint32
    CRC-32 of all the above                                               uint32
    block payloads of 2,048 ids each (the last may hold fewer)
"""

from __future__ import annotations

import codecs
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shoptrail.llm.arrays import (
    BATCH_BYTES,
    binary_array,
    lengths_to_offsets,
    slice_by_size,
    split_text_batches,
)
from shoptrail.llm.documents import text_or_empty
from shoptrail.llm.range_coder import BLOCK_SYMBOLS, decode_blocks, encode_blocks
from shoptrail.llm.segments import SegmentCache, id_lists
from shoptrail.llm.tasks import (
    qualify_path,
    read_file,
    ship_library,
    write_file_atomically,
)
from shoptrail.workspace import hash_repartition

TOKENS_PER_FILE = 6 * 2**20

_MAGIC = b"TOKENS01"
_HEADER_STRUCT = struct.Struct("<8s3Q")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_BLOCK_DTYPE = np.dtype([("size", "<u4"), ("bytes_crc", "<u4"), ("ids_crc", "<u4")])
_MANIFEST = "manifest.parquet"
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


class CorruptTokenFile(ValueError):
    """Raised when a token file has an invalid header or fails checksum verification."""


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_json: str | Path,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each row, append `eos_id`, and write the ids in `doc_id` order to files of about `tokens_per_file`.

    Null or empty text produces only `eos_id`, and special token strings are encoded as ordinary text. Null doc ids
    sort last, ties are broken by a hash of the text, and duplicate rows are kept. Fails if the directory already
    contains a store. Task retries are idempotent: they rewrite the same files.
    """
    spark = docs.sparkSession
    ship_library(spark)
    store_dir, definition = qualify_path(spark, store_dir), Path(
        tokenizer_json
    ).read_text("utf-8")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        tokenized = (
            _tokenize(batch, definition, eos_id)
            for batch in split_text_batches(batches, 2 * BATCH_BYTES)
        )
        for file_index, (documents, ids) in enumerate(
            _group_batches_into_files(tokenized, tokens_per_file)
        ):
            name = f"part-{partition_id:06d}-{file_index:04d}.tokens"
            content = serialize_token_file(documents, ids)
            write_file_atomically(f"{store_dir}/{name}", content)
            entry = {
                "file": name,
                "part": partition_id,
                "start_in_part": start,
                "n_tokens": len(ids),
                "n_bytes": len(content),
            }
            yield pa.RecordBatch.from_pylist([entry])
            start += len(ids)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_texts = sorted_texts.withColumn("text", make_valid_utf8("text"))
    manifest = sorted_texts.mapInArrow(
        write_partition,
        "file string, part long, start_in_part long, n_tokens long, n_bytes long",
    )
    manifest.write.parquet(f"{store_dir}/{_MANIFEST}")


def read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each `file` in a store with its `n_tokens`, `n_bytes` and global token offset `start`."""
    files = spark.read.parquet(f"{store_dir}/{_MANIFEST}")
    preceding_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = coalesce(F.sum(F.sum("n_tokens")).over(preceding_partitions), lit(0))
    partition_offsets = files.groupBy("part").agg(start.alias("start"))
    return files.join(partition_offsets, "part").selectExpr(
        "file", "n_tokens", "n_bytes", "start + start_in_part AS start"
    )


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each stored document's `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` is a binary column of little-endian uint32 values. A corrupt file raises `CorruptTokenFile` in the task.
    """
    ship_library(spark)
    store_dir = qualify_path(spark, store_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            file = TokenFile(read_file(f"{store_dir}/{entry['file']}"))
            ids = file.ids()
            offsets = lengths_to_offsets(file.documents["n_tokens"])
            for rows in slice_by_size(4 * file.documents["n_tokens"], BATCH_BYTES):
                documents = file.documents[rows]
                bounds = offsets[rows.start : rows.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": binary_array(
                            ids[bounds[0] : bounds[-1]], 4 * (bounds - bounds[0])
                        ),
                    }
                )

    files = hash_repartition(read_manifest(spark, store_dir), "file")
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def serialize_token_file(documents: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize documents and their concatenated token ids to the token file format. `ids` must be non-empty."""
    ids = ids.astype("<u4", copy=False)
    frequencies = np.bincount(ids)
    alphabet = np.argsort(-frequencies, kind="stable")[
        : np.count_nonzero(frequencies)
    ].astype("<u4")
    ranks = np.zeros(len(frequencies), np.min_scalar_type(len(alphabet)))
    ranks[alphabet] = np.arange(len(alphabet))
    block_size = min(len(ids), BLOCK_SYMBOLS)
    payloads = encode_blocks(
        np.pad(ranks[ids], (0, -len(ids) % block_size)).reshape(-1, block_size),
        len(alphabet),
    )

    blocks = np.array(
        list(zip(map(len, payloads), map(zlib.crc32, payloads), _block_checksums(ids))),
        _BLOCK_DTYPE,
    )
    fixed_header = _HEADER_STRUCT.pack(
        _MAGIC, len(documents), len(alphabet), len(blocks)
    )
    header = b"".join(
        [fixed_header, documents.tobytes(), alphabet.tobytes(), blocks.tobytes()]
    )
    return b"".join([header, zlib.crc32(header).to_bytes(4, "little"), *payloads])


class TokenFile:
    """Reader for one token file. Blocks decode independently, so a corrupt block does not affect the others."""

    def __init__(self, content: bytes):
        if len(content) < _HEADER_STRUCT.size or not content.startswith(_MAGIC):
            raise CorruptTokenFile("this is not a token file")
        counts = _HEADER_STRUCT.unpack_from(content)[1:]
        dtypes = (DOCUMENT_DTYPE, np.dtype("<u4"), _BLOCK_DTYPE)
        end = _HEADER_STRUCT.size + sum(
            count * dtype.itemsize for count, dtype in zip(counts, dtypes)
        )
        if zlib.crc32(content[:end]).to_bytes(4, "little") != content[end : end + 4]:
            raise CorruptTokenFile("the header is damaged")
        layout = np.dtype(
            [("", dtype, (count,)) for count, dtype in zip(counts, dtypes)]
        )
        self.documents, self._alphabet, self.blocks = np.frombuffer(
            content, layout, 1, _HEADER_STRUCT.size
        )[0]
        self._payloads = [
            content[start:stop]
            for start, stop in pairwise(
                end + 4 + lengths_to_offsets(self.blocks["size"])
            )
        ]

    def ids(self, first_block: int = 0, end_block: int | None = None) -> np.ndarray:
        """Decode the token ids of one or more consecutive blocks (all blocks by default)."""
        blocks = self.blocks[first_block:end_block]
        payloads = self._payloads[first_block:end_block]
        _verify_checksums(map(zlib.crc32, payloads), blocks["bytes_crc"], first_block)
        remaining = self.documents["n_tokens"].sum() - first_block * BLOCK_SYMBOLS
        ranks = decode_blocks(
            payloads, min(remaining, BLOCK_SYMBOLS), len(self._alphabet)
        )
        ids = self._alphabet[ranks.ravel()[:remaining]]
        _verify_checksums(_block_checksums(ids), blocks["ids_crc"], first_block)
        return ids


def _block_checksums(ids: np.ndarray) -> list[int]:
    return [
        zlib.crc32(ids[start : start + BLOCK_SYMBOLS])
        for start in range(0, len(ids), BLOCK_SYMBOLS)
    ]


def _verify_checksums(
    actual: Iterable[int], expected: np.ndarray, first_block: int
) -> None:
    for block_index, (actual_crc, expected_crc) in enumerate(
        zip(actual, expected), first_block
    ):
        if actual_crc != expected_crc:
            raise CorruptTokenFile(f"block {block_index} is damaged")


def _group_batches_into_files(
    tokenized: Iterable[tuple[np.ndarray, np.ndarray]], tokens_per_file: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buffer and concatenate (documents, ids) batches, flushing at `tokens_per_file` tokens and at end of input."""
    buffer = []

    def flush() -> tuple[np.ndarray, np.ndarray]:
        documents, ids = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return documents, ids

    for batch in tokenized:
        buffer.append(batch)
        if sum(len(ids) for _, ids in buffer) >= tokens_per_file:
            yield flush()
    if buffer:
        yield flush()


def _tokenize(
    batch: pa.RecordBatch, definition: str, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    encoded = _build_encoder(definition)(batch["text"])
    documents = np.empty(len(batch), DOCUMENT_DTYPE)
    documents["doc_id"], documents["has_id"] = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_valid(),
    )
    documents["n_tokens"] = encoded.value_lengths().to_numpy() + 1
    return documents, np.insert(
        encoded.values.to_numpy().view(np.uint32),
        encoded.offsets.to_numpy()[1:],
        eos_id,
    )


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    pre_tokenizer = tokenizer.pre_tokenizer
    uses_gpt2_pattern = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    only_special_added = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not (uses_gpt2_pattern and only_special_added and tokenizer.normalizer is None):
        return lambda texts: id_lists(map(encode, texts.to_pylist()))

    # Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_to_char = "".join(
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    )
    apply_merges = tokenizer.model.tokenize

    def encode_segment(segment: str) -> list[int]:
        if not _PLAIN_WORD.fullmatch(segment):
            return encode(segment)
        # Fast path: a plain word is a single pre-token, so skip the pre-tokenizer, which costs more than the merges.
        return [
            token.id
            for token in apply_merges(
                codecs.charmap_decode(segment.encode(), "strict", byte_to_char)[0]
            )
        ]

    return SegmentCache(lambda segments: map(encode_segment, segments)).encode
