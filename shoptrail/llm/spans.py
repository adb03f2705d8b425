"""Helpers for scanners to find, format and redact regex match spans, implemented entirely in Spark SQL.

A span is `start, end, kind`, with zero-based code point offsets and an exclusive end.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    format_string,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from shoptrail.llm.documents import (
    projection_barrier,
    document_key,
    join_by_document,
    wrap_with_document_key,
    let,
    text_or_empty,
)

CONTEXT_CHARS = 48


@dataclass(frozen=True)
class Detector:
    """A rule selecting the leftmost, non-overlapping matches of a Java regex `pattern` that satisfy `accepts`.

    Rejected matches are dropped and their text is not rescanned. `hint` is a cheaper prefilter regex: texts that
    do not match it are skipped, so it must match every text that contains a valid match.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda _: lit(True)
    hint: str | None = None


def find_matches(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return `document, kind, start, end, value` for every accepted match, with its `before` and `after` context.

    Context stops at adjacent matches of the same kind. Spark has no function for the offset of each match, so
    offsets come from a running sum of match and gap lengths; only the matches are shuffled to compute it.
    """

    def extract_matches(detector: Detector) -> Column:
        def build_structs(gaps: Column) -> Column:
            return transform(
                regexp_extract_all("text", lit(detector.pattern), 0),
                lambda value, index: struct(
                    lit(detector.kind).alias("kind"),
                    index.alias("number"),
                    (length(gaps[index]) + length(value)).alias("advance"),
                    when(detector.accepts(value), value).alias("value"),
                    right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                    left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
                ),
            )

        passes_prefilter = col("text").rlike(detector.hint or detector.pattern)
        return when(
            passes_prefilter, let(split("text", detector.pattern), build_structs)
        ).otherwise(array())

    running_window = (
        Window.partitionBy("document", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        docs.select(projection_barrier(document=document_key()), text_or_empty())
        .select("document", inline(concat(*map(extract_matches, detectors))))
        .distinct()
        .withColumn("end", F.sum("advance").over(running_window))
        .filter("value IS NOT NULL")
        .selectExpr(
            "document",
            "kind",
            "end - length(value) AS start",
            "end",
            "value",
            "before",
            "after",
        )
    )


def with_spans(
    docs: DataFrame, matches: DataFrame, kinds: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Add a `spans` array sorted by start and then by order in `kinds`, including `extra_cols` in each span."""
    span = struct("start", "end", "kind", *extra_cols).alias("span")
    ordered = sort_array(
        collect_list(
            struct("start", array_position(lit(list(kinds)), col("kind")), span)
        )
    )
    spans_by_document = matches.groupBy("document").agg(ordered["span"].alias("spans"))
    joined = join_by_document(
        wrap_with_document_key(docs.drop("spans")), spans_by_document, "left"
    )
    return joined.select("row.*", coalesce("spans", array()).alias("spans"))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end`."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with `[KIND]`. Overlapping spans are merged and use the first span's kind."""

    def replace_spans(utf32: Column, ends: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not need to scan the text from the start.
        def slice_text(start: Column, end: Column) -> Column:
            content = substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), content), "UTF-32")

        # A span overlaps no earlier span if and only if all `index` earlier spans end at or before its start.
        def render_gap_and_label(span: Column, index: Column) -> Column:
            label = format_string("[%s]", upper(span.kind))
            return when(
                ends[index] <= span.start,
                concat(slice_text(ends[index], span.start), label),
            )

        suffix = slice_text(element_at(ends, -1), length(text))
        return concat(array_join(transform(spans, render_gap_and_label), ""), suffix)

    sorted_ends = sort_array(array_prepend(spans["end"], 0))
    redacted = let(
        encode(text, "UTF-32"),
        lambda utf32: let(sorted_ends, lambda ends: replace_spans(utf32, ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
