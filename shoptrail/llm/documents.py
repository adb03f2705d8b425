"""Column expressions and joins shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    inline,
    isnull,
    lit,
    split,
    struct,
    transform,
    xxhash64,
)

# Regex character class contents for ASCII whitespace: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def split_words(text: Column | str) -> Column:
    return array_remove(split(text, f"[{WHITESPACE_CHARS}]+"), "")


def has_word(text: Column) -> Column:
    return text.rlike(f"[^{WHITESPACE_CHARS}]")


def document_key() -> Column:
    """Return a non-null `document` key that identifies a document and sorts by id, with null ids last."""
    key_fields = [
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
    ]
    return struct(*key_fields).alias("document")


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Return `document, row`, nesting the input columns in `row` to avoid name collisions with internal columns."""
    return docs.select(document_key(), struct("*").alias("row"))


def join_by_document(docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Join `docs` to the much narrower `annotations` on `document`. A shuffle hash join avoids sorting the texts."""
    return docs.join(annotations.hint("shuffle_hash"), "document", how)


def projection_barrier(**columns: Column) -> Column:
    """Select expensive columns through a generator to stop Spark from inlining them into downstream expressions."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]
