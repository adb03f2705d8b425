"""Plans that run each operator on a data directory with default parameters, as `(spark, data_dir)` functions.

A data directory contains the Parquet tables `documents`, `benchmark`, `conversations` and, optionally, `labels`.
Results include digests of large outputs so that runs are cheap to compare. Plans that write data accept an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
)

from shoptrail.llm import (
    chat,
    decontamination,
    language_model,
    line_dedup,
    personal_data,
    quality,
    secret_scan,
    simhash,
)
from shoptrail.llm.bpe import BpeCodec
from shoptrail.llm.segments import tokenizer_file
from shoptrail.llm.spans import Detector, format_spans
from shoptrail.llm.token_files import read_token_store, write_token_store
from shoptrail.plans.common import output_folder
from shoptrail.sources.tables import table_path
from shoptrail.workspace import Folder

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
STORE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
NUM_FOLDS = 10


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def build_corpus_blocklist(spark: SparkSession, data_dir: str) -> quality.Blocklist:
    """Learn abusive words and stems from the labelled documents. Return an empty blocklist if there are no labels."""
    if not Folder(spark, str(data_dir)).has("labels.parquet"):
        return quality.Blocklist()
    return quality.learn_blocklist(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quality ledger and return each document's metrics and whether it passes the current policy."""
    results = quality.apply_policy(_materialize_ledger(spark, data_dir, output_dir))
    results = results.withColumn("base_failed", ~quality.BASE_POLICY.passes())
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def quality_rule_ablations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each rule in each policy version, count the documents and words rejected by that rule alone."""
    return quality.ablations(_materialize_ledger(spark, data_dir, output_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing chunks of lines that occur earlier in the corpus."""
    deduplicated = line_dedup.remove_duplicate_chunks(
        read_corpus_table(spark, data_dir)
    )
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    return tokenized(read_corpus_table(spark, data_dir)).drop("token_ids")


def tokenized(docs: DataFrame) -> DataFrame:
    """Return `doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids` for every row, treating null text as empty."""
    return (
        BpeCodec(tokenizer_file(BPE_RANKS))
        .round_trip(docs)
        .select(
            "doc_id",
            size("token_ids").cast("long").alias("n_tokens"),
            sha2("packed_ids", 256).alias("ids_sha256"),
            sha2("decoded", 256).alias("decoded_sha256"),
            "token_ids",
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = simhash.find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for secrets, treating each source as an owner and each document as a repository."""
    scanned = secret_scan.scan_secrets(read_corpus_table(spark, data_dir))
    return _build_span_report(scanned, secret_scan.BASE_DETECTORS)


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, read it back, and return each document's offset, length and checksum."""
    store_dir = output_folder(spark, output_dir)
    write_token_store(
        read_corpus_table(spark, data_dir),
        store_dir,
        tokenizer_file(STORE_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email and IP addresses, card and phone numbers, and identifiers in similar contexts."""
    scanned = personal_data.find_personal_data(read_corpus_table(spark, data_dir))
    return _build_span_report(scanned, personal_data.SEED_DETECTORS)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a chat transcript in reply order, with quoted text removed."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.detect_contamination(
        read_corpus_table(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a language model on a 90% split and score every document. Documents with a null id are held out."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = coalesce(
        crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(True)
    )
    model = language_model.train(
        docs.filter(~is_held_out), output_folder(spark, output_dir)
    )
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def _materialize_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    path = f"{output_folder(spark, output_dir)}/quality_ledger"
    quality.build_ledger(
        read_corpus_table(spark, data_dir), build_corpus_blocklist(spark, data_dir)
    ).write.parquet(path)
    return spark.read.parquet(path)


def _build_span_report(
    scanned: DataFrame, base_detectors: Sequence[Detector]
) -> DataFrame:
    """Return per-kind counts and a digest of the spans found by `base_detectors`, plus the list of all spans."""

    def filter_spans(*kinds: str):
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    kinds = [detector.kind for detector in base_detectors]
    return scanned.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        to_json("spans").alias("details"),
    )
