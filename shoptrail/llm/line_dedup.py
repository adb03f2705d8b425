"""Remove duplicate line sequences across the corpus using content-defined chunking.

A rolling hash is computed over consecutive line hashes, and chunks end at its local minima (Bjørner, Blass
and Gurevich, 2010). Boundaries depend only on a few neighbouring lines, so a passage is chunked the same way
regardless of its position. A line that is unique in the corpus cannot belong to a duplicate chunk, so it also acts
as a boundary. A long line forms its own chunk.

Near the ends of a passage, boundaries depend on the surrounding text. A second pass therefore compares adjacent
line pairs that are not contained in a matched chunk. This extends matches to the ends of the passage and detects
passages too short to contain a full chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    get,
    isnull,
    lag,
    lead,
    lit,
    posexplode_outer,
    row_number,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.llm.documents import (
    projection_barrier,
    document_key,
    has_word,
    join_by_document,
    wrap_with_document_key,
    let,
    text_or_empty,
    split_words,
)
from shoptrail.workspace import materialize, release_materialized

ROLLING_LINES = 2
MIN_SINGLE_LINE_WORDS = 50


def remove_duplicate_chunks(
    docs: DataFrame,
    rolling_lines: int = ROLLING_LINES,
    min_single_line_words: int = MIN_SINGLE_LINE_WORDS,
) -> DataFrame:
    """Remove duplicate chunks from each row's `text` and add `n_removed_chunks` and `n_removed_lines`.

    For byte-identical sequences of two or more lines, the first occurrence in the document with the lowest id is
    kept. A single line is deduplicated only if it is a full paragraph of more than `min_single_line_words` words.
    Overlapping matches count as one chunk. Blank lines are not compared, but are removed with an enclosing chunk.
    Text with nothing to remove is unchanged, including null or empty text. Rows with the same id and text are
    treated as one document rather than as duplicates of each other.
    """
    n_removed_lines = aggregate(
        "cuts", lit(0), lambda acc, span: acc + span["end_line"] - span["first_line"]
    )
    row_with_counts = (
        col("row")
        .withField("n_removed_chunks", size("cuts").cast("long"))
        .withField("n_removed_lines", n_removed_lines.cast("long"))
    )
    return (
        _deduplicate_text(docs, rolling_lines, min_single_line_words)
        .select(row_with_counts.alias("row"))
        .select("row.*")
    )


def drop_duplicate_chunks(
    docs: DataFrame,
    rolling_lines: int = ROLLING_LINES,
    min_single_line_words: int = MIN_SINGLE_LINE_WORDS,
) -> DataFrame:
    """Deduplicate like `remove_duplicate_chunks`, but omit the counts and drop rows that lose all their words."""
    deduplicated = _deduplicate_text(docs, rolling_lines, min_single_line_words)
    return deduplicated.filter((size("cuts") == 0) | has_word(col("row.text"))).select(
        "row.*"
    )


def find_duplicate_chunks(
    docs: DataFrame,
    rolling_lines: int = ROLLING_LINES,
    min_single_line_words: int = MIN_SINGLE_LINE_WORDS,
) -> DataFrame:
    """Return `document, first_line, end_line` for each chunk or line pair that also occurs earlier in the corpus.

    Line numbers are zero-based. Matches can overlap, but a match that starts later never ends earlier.
    """
    lines = materialize(
        _assign_chunks(
            _find_duplicate_lines(docs), rolling_lines, min_single_line_words
        ),
        drop_shuffles=True,
    )
    chunk_matches = materialize(
        _find_duplicate_occurrences(_aggregate_chunks(lines)), drop_shuffles=True
    )
    pair_matches = materialize(
        _find_duplicate_occurrences(_unmatched_line_pairs(lines, chunk_matches)),
        drop_shuffles=True,
    )
    release_materialized(lines)
    return chunk_matches.unionByName(pair_matches)


def _deduplicate_text(
    docs: DataFrame, rolling_lines: int, min_single_line_words: int
) -> DataFrame:
    """Return each `row` with its deduplicated text, and the removed line ranges as `cuts`."""
    by_document = find_duplicate_chunks(
        docs, rolling_lines, min_single_line_words
    ).groupBy("document")
    matches = by_document.agg(
        sort_array(collect_list(struct("first_line", "end_line"))).alias("matches")
    )
    removal_ranges = matches.select(
        "document", let(col("matches"), _merge_overlapping_matches).alias("cuts")
    )

    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(col("cuts.end_line"), 0)
        ends = array_append(col("cuts.first_line"), size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    deduplicated_text = array_join(
        let(split("row.text", "\n"), get_remaining_lines), "\n"
    )
    text = when(isnull("cuts"), col("row.text")).otherwise(deduplicated_text)
    return join_by_document(
        wrap_with_document_key(docs), removal_ranges, "left"
    ).select(
        projection_barrier(
            row=col("row").withField("text", text), cuts=coalesce("cuts", array())
        )
    )


def _merge_overlapping_matches(matches: Column) -> Column:
    """Merge overlapping line ranges in a sorted array of matches."""

    def are_disjoint(earlier: Column, later: Column) -> Column:
        return coalesce(earlier["end_line"] <= later["first_line"], lit(True))

    def merge_ranges(first: Column, last: Column) -> Column:
        return first.withField("end_line", last["end_line"])

    start_matches = F.filter(
        matches, lambda match, i: are_disjoint(get(matches, i - 1), match)
    )
    end_matches = F.filter(
        matches, lambda match, i: are_disjoint(match, get(matches, i + 1))
    )
    return zip_with(start_matches, end_matches, merge_ranges)


def _find_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Return non-blank lines whose hash occurs at multiple positions. `ordinal` is the index among non-blank lines."""
    numbered_lines = transform(
        split(text_or_empty(), "\n"),
        lambda line, i: struct(line.alias("line"), i.alias("number")),
    )
    lines = (
        docs.select(
            document_key(),
            F.filter(numbered_lines, lambda entry: has_word(entry["line"])).alias(
                "lines"
            ),
        )
        .select("document", posexplode_outer("lines").alias("ordinal", "entry"))
        .filter("ordinal IS NOT NULL")
        .select("document", "ordinal", "entry.*")
        .withColumns(
            {"line_hash": xxhash64("line"), "place": xxhash64("document", "ordinal")}
        )
    )
    position_bounds = lines.groupBy("line_hash").agg(
        F.min("place").alias("place"), F.max("place").alias("last_place")
    )
    return lines.join(
        position_bounds.filter("place = last_place").hint("shuffle_hash"),
        ["line_hash", "place"],
        "left_anti",
    )


def _assign_chunks(
    lines: DataFrame, rolling_lines: int, min_single_line_words: int
) -> DataFrame:
    """Split each run of consecutive lines into chunks. `chunk` is the line number of the chunk's first line."""
    document_window = Window.partitionBy("document").orderBy("ordinal")
    run_window = Window.partitionBy("document", "run").orderBy("ordinal")

    def lag_hash(offset: int) -> Column:
        return lag("rolling", offset).over(run_window)

    # Cyclic polynomial hash (Buzhash): rotate each line's hash by its offset from the current line.
    rolling_hash = col("line_hash")
    for shift in range(1, rolling_lines):
        prev_hash = lag("line_hash", shift, 0).over(run_window)
        rolling_hash = rolling_hash.bitwiseXOR(
            shiftleft(prev_hash, shift).bitwiseOR(
                shiftrightunsigned(prev_hash, 64 - shift)
            )
        )
    is_after_minimum = (
        (lag_hash(1) < lag_hash(2))
        & (lag_hash(1) <= col("rolling"))
        & lag_hash(-1).isNotNull()
    )
    is_first_or_after_long = lag("is_long", 1, True).over(run_window)
    cumulative_window = run_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        lines.withColumn(
            "repeated_row",
            lag("ordinal", 1, -1).over(document_window) == col("ordinal"),
        )
        .filter("NOT repeated_row")
        .withColumn("is_long", size(split_words("line")) > min_single_line_words)
        .withColumn("run", col("ordinal") - row_number().over(document_window))
        .withColumn("rolling", rolling_hash)
        .withColumn("opens", col("is_long") | is_first_or_after_long | is_after_minimum)
        .withColumn(
            "chunk", F.max(when(col("opens"), col("number"))).over(cumulative_window)
        )
        .withColumn("next", lead(struct("chunk", "number", "line")).over(run_window))
        .withColumn(
            "twin_before",
            when(
                lag("line").over(run_window) == col("line"),
                lag("number").over(run_window),
            ),
        )
        .select("document", "chunk", "number", "line", "is_long", "next", "twin_before")
    )


def _aggregate_chunks(lines: DataFrame) -> DataFrame:
    """Return `document, first_line, end_line, place, content` for chunks with multiple lines or one long line."""
    content = array_join(
        sort_array(collect_list(struct("number", "line")))["line"], "\n"
    )
    is_passage = (count("*") > 1) | bool_or("is_long")
    return (
        lines.groupBy("document", col("chunk").alias("first_line"))
        .agg(
            (F.max("number") + 1).alias("end_line"),
            content.alias("content"),
            is_passage.alias("is_passage"),
        )
        .filter("is_passage")
        .select(
            "document",
            "first_line",
            "end_line",
            col("first_line").alias("place"),
            "content",
        )
    )


def _unmatched_line_pairs(lines: DataFrame, chunk_matches: DataFrame) -> DataFrame:
    """Return adjacent line pairs that are not within the same matched chunk, in the `_aggregate_chunks` schema."""
    matched_chunk_keys = chunk_matches.select(
        "document", col("first_line").alias("within")
    )
    # With three identical lines, the two pairs overlap. Give both the same position so neither counts as a duplicate.
    overlapping_pair_start = when(col("line") == col("next.line"), col("twin_before"))
    return (
        lines.filter("next IS NOT NULL")
        .withColumn("within", when(col("chunk") == col("next.chunk"), col("chunk")))
        .join(
            matched_chunk_keys.hint("shuffle_hash"), ["document", "within"], "left_anti"
        )
        .select(
            "document",
            col("number").alias("first_line"),
            (col("next.number") + 1).alias("end_line"),
            coalesce(overlapping_pair_start, "number").alias("place"),
            concat_ws("\n", "line", "next.line").alias("content"),
        )
    )


def _find_duplicate_occurrences(chunks: DataFrame) -> DataFrame:
    """Return `document, first_line, end_line` for chunks that are not at the earliest `place` of their `content`."""
    # Grouping by content ensures an exact byte match. Joining back on position avoids skew from frequent chunks.
    first_occurrences = chunks.groupBy(xxhash64("content"), "content").agg(
        F.min(struct("document", "place")).alias("at")
    )
    duplicates = chunks.join(
        first_occurrences.select("at.*"), ["document", "place"], "left_anti"
    )
    return duplicates.select("document", "first_line", "end_line")
