"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory with the auxiliary tables, and
processes the full output of the previous stage. All but the last preserve the input columns, including extra ones.
Nulls in columns other than `text` pass through, texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shoptrail.llm import decontamination, line_dedup, plans, quality, simhash
from shoptrail.workspace import materialize, release_materialized


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current row-level quality rules, including null and empty documents."""
    return quality.keep_passing(
        docs, blocked_words=plans.build_corpus_blocklist(spark, sf_dir)
    )


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the copy with the lowest id, and drop documents left with no words.

    `n_chars` is recomputed. Duplicate rows and texts that were already null or empty pass through.
    """
    return line_dedup.drop_duplicate_chunks(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Null and empty texts form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, plans.read_corpus_table(spark, sf_dir, "benchmark")
    )


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, `token_ids`, token count, and digests of the ids and the decoded text.

    Null and empty texts produce no tokens.
    """
    return plans.tokenized(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", repeated_lines),
    ("simhash_near_dedup", near_duplicates),
    ("benchmark_decontamination", benchmark_text),
    ("bpe_encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = plans.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), drop_shuffles=True)
        release_materialized(previous_docs)
    return docs
