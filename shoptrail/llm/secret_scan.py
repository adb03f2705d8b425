"""Detect credentials, and use ownership counts to distinguish likely live secrets from copied examples.

A key copied from documentation appears under many unrelated owners. A leaked key belongs to one owner, however
many of that owner's repositories contain it. Candidates are therefore hashed and counted over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    split,
    when,
)

from shoptrail.llm.documents import document_key
from shoptrail.llm.spans import Detector, find_matches, with_spans
from shoptrail.workspace import materialize

EXAMPLE_OWNER_THRESHOLD = 3
EXAMPLE_REPOSITORY_THRESHOLD = 20

_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|x{6}|0{8}|12345678|abcdefgh"


def _extract_assigned_value(match: Column) -> Column:
    return regexp_replace(match, f"^{_SECRET_ASSIGNMENT_PATTERN}", "")


def _assigns_long_value(match: Column) -> Column:
    return length(_extract_assigned_value(match)) >= 12


def _has_mixed_case_and_digits(value: Column) -> Column:
    return (
        value.rlike("[a-z]")
        & value.rlike("[A-Z]")
        & (regexp_count(value, lit("[0-9]+")) >= 2)
    )


# Matches from these detectors are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        _SECRET_ASSIGNMENT_PATTERN + "[A-Za-z0-9+/_.=-]+",
        _assigns_long_value,
        "[:=]",
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
)
# Vendor-prefixed tokens, passwords in URLs and long random-looking strings. Matches are reported unless they
# are classified as examples or placeholders.
EXTENDED_DETECTORS = (
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_)[A-Za-z0-9_-]{16,}",
        hint="[_-]",
    ),
    Detector("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]{8,}+(?=@)", hint="://"),
    Detector("random", "[A-Za-z0-9+_-]{24,}", _has_mixed_case_and_digits, "[0-9]"),
)


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    example_owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
    example_repository_threshold: int = EXAMPLE_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Add a sorted `spans` array of `start, end, kind, verdict, n_owners, n_repositories` to every row.

    `owner_col` and `repository_col` identify a document's origin; nulls count as a single unknown owner or
    repository. A secret's verdict is

    - `example` if it appears under at least `example_owner_threshold` owners, or under multiple owners in at
      least `example_repository_threshold` repositories;
    - else `placeholder` if it matches the placeholder pattern or has very few distinct characters;
    - else `shared` if it has multiple owners, and `live` if it has only one.

    Null and empty texts have no spans. Duplicate rows do not affect the counts. Secrets are stored only as hashes.
    """
    detectors = (*BASE_DETECTORS, *EXTENDED_DETECTORS)
    secret = when(
        col("kind") == "assign", _extract_assigned_value(col("value"))
    ).otherwise(col("value"))
    is_placeholder = secret.rlike(_PLACEHOLDER_PATTERN) | (
        size(array_distinct(split(secret, ""))) < 5
    )
    candidates = materialize(
        find_matches(docs, detectors).select(
            "document",
            "kind",
            "start",
            "end",
            sha2(secret, 256).alias("secret"),
            is_placeholder.alias("placeholder"),
        )
    )
    origins = docs.select(
        document_key(),
        docs[owner_col].alias("owner"),
        docs[repository_col].alias("repository"),
    )
    ownership = materialize(ownership_counts(candidates.join(origins, "document")))

    has_multiple_owners = col("n_owners") > 1
    is_widespread = has_multiple_owners & (
        col("n_repositories") >= example_repository_threshold
    )
    verdict = (
        when((col("n_owners") >= example_owner_threshold) | is_widespread, "example")
        .when(col("placeholder"), "placeholder")
        .when(has_multiple_owners, "shared")
        .otherwise("live")
    )
    is_base = col("kind").isin([detector.kind for detector in BASE_DETECTORS])
    classified = candidates.join(ownership, "secret").withColumn("verdict", verdict)
    # Suppress `random` matches that a more specific detector has already matched.
    specific_matches = candidates.filter("kind != 'random'").select(
        "document", "end", lit("random").alias("kind")
    )
    findings = classified.filter(is_base | col("verdict").isin("live", "shared"))
    findings = findings.join(specific_matches, ["document", "end", "kind"], "left_anti")
    kinds = [detector.kind for detector in detectors]
    return with_spans(docs, findings, kinds, "verdict", "n_owners", "n_repositories")


def ownership_counts(occurrences: DataFrame) -> DataFrame:
    """Compute `n_owners` and `n_repositories` per `secret` from rows of `secret, owner, repository`.

    Each step is partially aggregated before its shuffle, so large owners and common examples create no hot keys.
    """
    return (
        occurrences.select("secret", "owner", "repository")
        .distinct()
        .groupBy("secret", "owner")
        .count()
        .groupBy("secret")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
