"""Byte-level BPE encoding and decoding. Rows, including duplicates, are processed independently with no shuffle."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from shoptrail.llm.arrays import BATCH_BYTES, binary_array, slice_by_size
from shoptrail.llm.documents import text_or_empty
from shoptrail.llm.segments import SPLIT_PATTERN, SegmentCache
from shoptrail.llm.tasks import map_texts, ship_library
from shoptrail.llm.transducer import BpeTransducer, Utf8StreamDecoder

_ID_BATCH_SIZE = 2048


class BpeCodec:
    """A BPE codec loaded from a vocabulary file with one base64 token and its rank (the token id) per line.

    The file is read on construction and serialized with the tasks. Each worker compiles the vocabulary once.
    """

    def __init__(self, ranks_file: str | Path):
        self._content = Path(ranks_file).read_bytes()

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id, token_ids` for each full text, without special tokens. Null or empty text has no tokens."""

        def encode_batch(batch: pa.RecordBatch) -> dict:
            return {
                "doc_id": batch["doc_id"],
                "token_ids": _build_encoder(self._content).encode(batch["text"]),
            }

        return map_texts(
            _prepare_texts(docs), encode_batch, "doc_id long, token_ids array<int>"
        )

    def decode(self, tokenized: DataFrame) -> DataFrame:
        """Return `doc_id, text`. Null `token_ids` decode to empty text; unknown ids and invalid UTF-8 to U+FFFD."""

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, ids in (batch.columns for batch in batches):
                for row_slice in slice_by_size(
                    4 * ids.value_lengths().fill_null(0).to_numpy(), BATCH_BYTES
                ):
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids[row_slice],
                            "text": self._decoded(ids[row_slice]),
                        }
                    )

        ship_library(tokenized.sparkSession)
        typed_docs = tokenized.select(col("doc_id").cast("long"), "token_ids")
        return typed_docs.mapInArrow(decode_batches, "doc_id long, text string")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, returning `doc_id, token_ids, decoded, packed_ids`.

        `packed_ids` holds the token ids serialized as little-endian unsigned 32-bit integers.
        """

        def round_trip_batch(batch: pa.RecordBatch) -> dict:
            ids = _build_encoder(self._content).encode(batch["text"])
            packed = binary_array(
                ids.values.to_numpy().astype("<i4", copy=False),
                4 * ids.offsets.to_numpy(),
            )
            return {
                "doc_id": batch["doc_id"],
                "token_ids": ids,
                "decoded": self._decoded(ids),
                "packed_ids": packed,
            }

        schema = "doc_id long, token_ids array<int>, decoded string, packed_ids binary"
        return map_texts(_prepare_texts(docs), round_trip_batch, schema)

    def decode_stream(self, id_chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Decode incrementally, yielding the text completed by each chunk of ids, then flush any buffered bytes."""
        tokens = self._tokens
        decoder = Utf8StreamDecoder()
        for ids in id_chunks:
            yield decoder.feed(
                b"".join(
                    tokens.take(np.asarray(ids, np.int64) + 1, mode="clip").tolist()
                )
            )
        yield decoder.finish()

    def _decoded(self, id_arrays: pa.ListArray) -> pa.Array:
        end_offsets = np.cumsum(id_arrays.value_lengths().fill_null(0))
        rows = np.split(id_arrays.flatten().fill_null(-1).to_numpy(), end_offsets[:-1])
        streams = (
            (row[i : i + _ID_BATCH_SIZE] for i in range(0, len(row), _ID_BATCH_SIZE))
            for row in rows
        )
        return pa.array(
            ("".join(self.decode_stream(stream)) for stream in streams), pa.string()
        )

    @cached_property
    def _tokens(self) -> np.ndarray:
        """Token bytes indexed by id + 1. The first and last entries are sentinels for out-of-range ids."""
        ranks = _parse_ranks(self._content)
        tokens = np.full(max(ranks.values()) + 3, "�".encode(), object)
        for token, rank in ranks.items():
            tokens[rank + 1] = token
        return tokens


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )


def _parse_ranks(content: bytes) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }


@lru_cache(maxsize=1)
def _build_encoder(content: bytes) -> SegmentCache:
    transducer = BpeTransducer(_parse_ranks(content))
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    return SegmentCache(
        lambda segments: (
            transducer.encode(map(str.encode, pretokenize(text))) for text in segments
        )
    )
