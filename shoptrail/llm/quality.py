"""Document quality rules, with results stored in a ledger table.

Text metrics are expensive, so they are computed once. The ledger stores each document's metrics and one bit per
failed rule. A policy is a bitmask over those bits, so changing policies, comparing them and running rule ablations
never requires rescanning the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.llm.documents import (
    WHITESPACE_CHARS,
    projection_barrier,
    has_word,
    let,
    text_or_empty,
    split_words,
)
from shoptrail.workspace import materialize, release_materialized

# Failure condition for each rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "2 * n_capitals > n_letters",
    "few_letters": "5 * n_letters < 2 * word_chars",
    "stuttering": "10 * n_stutters > 3 * n_words",
    "abusive": "n_blocked >= {min_count} AND {words_per_hit} * n_blocked >= n_words",
}
MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_stutters",
    "n_blocked",
)
PHRASE_WORDS = 5
STEM_LENGTHS = range(4, 13)

_PUNCTUATION = ".,;:!?\"'()"


def rule_mask(*rules: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return rule_mask(*self.rules)

    def passes(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, ("too_short", "repeated_phrases"))
FORM_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "word_length",
        "shouting",
        "few_letters",
        "stuttering",
    ),
)
CURRENT_POLICY = Policy(3, (*FORM_POLICY.rules, "abusive"))
POLICIES = (BASE_POLICY, FORM_POLICY, CURRENT_POLICY)


@dataclass(frozen=True)
class Blocklist:
    """Blocked terms and thresholds for the `abusive` rule.

    A word matches if it is in `words` or starts with one of `stems`. A text is abusive if it has at least
    `min_count` matches and at least one match per `words_per_hit` words.
    """

    words: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()
    min_count: int = 2
    words_per_hit: int = 200

    def lists(self, word: Column) -> Column:
        exact_match = word.isin(*self.words)
        if not self.stems:
            return exact_match
        lengths = sorted(set(map(len, self.stems)))
        prefix_matches = [
            word.substr(1, n).isin(*(stem for stem in self.stems if len(stem) == n))
            for n in lengths
        ]
        # A single lookup at the shortest stem length rules out most words.
        prefilter = word.substr(1, lengths[0]).isin(
            *sorted({stem[: lengths[0]] for stem in self.stems})
        )
        return exact_match | (
            prefilter & reduce(lambda acc, match: acc | match, prefix_matches)
        )


def build_ledger(
    docs: DataFrame, blocked_words: Blocklist | Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, the `MEASUREMENTS` and `failure_bits` for every row, including duplicates, without a shuffle.

    Words are split on ASCII whitespace. Null or empty text has all-zero metrics and fails `too_short`.
    `n_repeat_words` counts words covered by 5-grams that occur at least twice, `n_dup_lines` counts non-blank lines
    that duplicate an earlier line, and `n_stutters` counts words equal to the previous word. `n_blocked` counts
    matches against `blocked_words`, ignoring case and surrounding punctuation. A plain word sequence is treated as
    a `Blocklist` with default thresholds.
    """
    return _evaluate_rules(docs.select("doc_id", "text"), blocked_words).select(
        "row.doc_id", *MEASUREMENTS, "failure_bits"
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add `kept` (whether the row passes the policy), `policy_version` and the comma-separated `failed_rules`."""
    failed_rules = [
        when(col("failure_bits").bitwiseAND(rule_mask(rule)) != 0, rule)
        for rule in policy.rules
    ]
    return ledger.withColumns(
        {
            "kept": policy.passes(),
            "policy_version": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def keep_passing(
    docs: DataFrame,
    policy: Policy = CURRENT_POLICY,
    blocked_words: Blocklist | Sequence[str] = (),
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Each row is evaluated independently, as in `build_ledger`."""
    return _evaluate_rules(docs, blocked_words).filter(policy.passes()).select("row.*")


def ablations(ledger: DataFrame, policies: Sequence[Policy] = POLICIES) -> DataFrame:
    """Compute the impact of each `rule` in each `policy_version` from one aggregation of the ledger by failure bits.

    `n_failing` counts documents that fail the rule. Removing the rule would admit `n_regained` documents, totalling
    `regained_words` words, in addition to the `n_kept` that already pass. `always_with_bits` is the bitmask of the
    other rules failed by every document that fails this one.
    """
    failure_counts = ledger.groupBy("failure_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    policy_rules = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            lit(rule_mask(rule)).cast("long").alias("bit"),
            col("failure_bits").bitwiseAND(policy.mask).alias("failed"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    return (
        failure_counts.select("n_docs", "n_words", inline(array(*policy_rules)))
        .groupBy("policy_version", "rule")
        .agg(
            expr("sum(if(failed = 0, n_docs, 0)) AS n_kept"),
            expr("sum(if(failed & bit != 0, n_docs, 0)) AS n_failing"),
            expr("sum(if(failed = bit, n_docs, 0)) AS n_regained"),
            expr("sum(if(failed = bit, n_words, 0)) AS regained_words"),
            expr(
                "coalesce(bit_and(failed ^ bit) FILTER (WHERE failed & bit != 0), 0) AS always_with_bits"
            ),
        )
    )


def learn_blocked_words(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    max_words: int = 2_000,
    min_documents: int = 3,
    min_precision: float = 0.8,
) -> list[str]:
    """Return the whole words found by `learn_blocklist`, without the stems."""
    return list(
        learn_blocklist(
            docs, labels, sample_size, max_words, min_documents, min_precision
        ).words
    )


def learn_blocklist(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    max_words: int = 2_000,
    min_documents: int = 3,
    min_precision: float = 0.8,
) -> Blocklist:
    """Fit the `abusive` rule by finding words and stems that occur almost exclusively in documents labelled `toxic`.

    A stem is a word prefix. It pools evidence across word forms that are individually too rare, and generalizes to
    unseen forms. Thresholds are tuned to minimize leave-one-out classification error.

    The blocklist is fitted on at most `sample_size` labelled documents, sampled by id hash. It covers all qualifying
    stems and the top `max_words` qualifying words by toxic document frequency. Null labels are ignored, and
    conflicting labels resolve to toxic. Duplicate rows add no evidence.
    """

    def meets_thresholds(n_toxic: Column, toxic_uses: Column, uses: Column) -> Column:
        return (n_toxic >= min_documents) & (
            try_divide(toxic_uses, uses) >= min_precision
        )

    sample = materialize(
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_size)
    )
    if sample.select("toxic").distinct().count() < 2:
        return Blocklist()
    occurrences = _explode_term_occurrences(
        docs.select("doc_id", "text").join(broadcast(sample), "doc_id").distinct(),
        meets_thresholds,
    )
    toxic, own_uses, n_toxic, toxic_uses, uses = map(
        col, ("toxic", "own_uses", "n_toxic", "toxic_uses", "uses")
    )
    qualifying_terms = (
        occurrences.filter(meets_thresholds(n_toxic, toxic_uses, uses))
        .select("term.*", "n_toxic")
        .distinct()
    )
    terms = sorted(
        qualifying_terms.collect(), key=lambda term: (-term.n_toxic, term.text)
    )
    words = [term.text for term in terms if not term.is_stem][:max_words]
    stems = {term.text for term in terms if term.is_stem}
    minimal_stems = sorted(
        stem for stem in stems if not any(stem[:n] in stems for n in range(len(stem)))
    )

    leave_one_out_counts = (
        occurrences.filter(
            meets_thresholds(
                n_toxic - toxic, toxic_uses - toxic * own_uses, uses - own_uses
            )
        )
        .select("document", "toxic", "n_words", "word", "count")
        .distinct()
        .groupBy("document", "toxic", "n_words")
        .agg(F.sum("count"))
        .drop("document")
        .collect()
    )
    release_materialized(sample, occurrences)
    return Blocklist(
        tuple(words), tuple(minimal_stems), *_tune_thresholds(leave_one_out_counts)
    )


def _explode_term_occurrences(
    labelled_docs: DataFrame,
    meets_thresholds: Callable[[Column, Column, Column], Column],
) -> DataFrame:
    """Return one row per `document`, distinct `word` and candidate `term` (the word itself or one of its stems).

    Each row is one occurrence of the term. `uses` counts all its occurrences, `toxic_uses` those in toxic documents,
    and `own_uses` those in the current document. `n_toxic` is the number of toxic documents containing the term.
    """
    normalized_words = transform(split_words(text_or_empty()), _normalize_word)
    word_counts = materialize(
        labelled_docs.select(
            xxhash64("doc_id", "text").alias("document"),
            "toxic",
            projection_barrier(words=normalized_words),
        )
        .select(
            "document",
            "toxic",
            size("words").alias("n_words"),
            explode("words").alias("word"),
        )
        .filter("word != ''")
        .groupBy("document", "toxic", "n_words", "word")
        .count()
    )

    def build_term(text: Column, is_stem: bool) -> Column:
        return struct(text.alias("text"), lit(is_stem).alias("is_stem"))

    word, toxic_uses, uses = map(col, ("word", "toxic_uses", "uses"))
    stems = [
        when(length(word) >= n, build_term(word.substr(1, n), True))
        for n in STEM_LENGTHS
    ]
    word_terms = (
        word_counts.groupBy("word")
        .agg(F.sum("toxic").alias("toxic_uses"), count("*").alias("uses"))
        .withColumn("term", explode(array(build_term(word, False), *stems)))
        .filter("term IS NOT NULL")
    )
    # Prune on best-case precision: leaving out a non-toxic document removes at most one occurrence per word form.
    candidate_terms = (
        word_terms.groupBy("term")
        .agg(
            F.sum(toxic_uses).alias("toxic_uses"),
            F.sum(uses).alias("uses"),
            count_if(uses > toxic_uses).alias("harmless_forms"),
        )
        .filter(meets_thresholds(toxic_uses, toxic_uses, uses - col("harmless_forms")))
    )
    candidate_terms = materialize(candidate_terms.drop("harmless_forms"))
    term_lookup = materialize(
        word_terms.select("word", "term").join(candidate_terms, "term")
    )
    doc_terms = word_counts.join(term_lookup, "word")
    toxic_doc_counts = (
        doc_terms.filter("toxic = 1")
        .groupBy("term")
        .agg(count_distinct("document").alias("n_toxic"))
    )
    doc_terms = doc_terms.withColumn(
        "own_uses", count("*").over(Window.partitionBy("document", "term"))
    )
    occurrences = materialize(doc_terms.join(broadcast(toxic_doc_counts), "term"))
    release_materialized(word_counts, candidate_terms, term_lookup)
    return occurrences


def _tune_thresholds(counts: Sequence[tuple[int, int, int]]) -> tuple[int, int]:
    """Grid-search `min_count, words_per_hit` on `toxic, n_words, n_blocked` rows, breaking ties toward the defaults."""

    def cost(thresholds: tuple[int, int]) -> tuple[int, int, int]:
        min_count, words_per_hit = thresholds
        errors = sum(
            toxic != (n >= min_count and words_per_hit * n >= n_words)
            for toxic, n_words, n in counts
        )
        return (
            errors,
            abs(min_count - Blocklist.min_count),
            abs(words_per_hit - Blocklist.words_per_hit),
        )

    return min(product(range(1, 9), (25 << step for step in range(12))), key=cost)


def _evaluate_rules(
    docs: DataFrame, blocked_words: Blocklist | Sequence[str]
) -> DataFrame:
    """Return each input row as a `row` struct, with its metrics and `failure_bits`."""
    blocklist = (
        blocked_words
        if isinstance(blocked_words, Blocklist)
        else Blocklist(tuple(blocked_words))
    )
    tokenized_docs = docs.select(
        struct("*").alias("row"),
        text_or_empty(),
        projection_barrier(
            words=split_words(text_or_empty()),
            lines=F.filter(split(text_or_empty(), "\n"), has_word),
        ),
    )
    words = col("words")
    word_chars = length(concat_ws("", "words"))
    blocked = (
        F.filter(transform(words, _normalize_word), blocklist.lists)
        if blocklist.words or blocklist.stems
        else array()
    )
    metrics = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_phrase_words(words),
        "n_lines": size("lines"),
        "n_letters": word_chars
        - regexp_count("text", lit(rf"[^a-z{WHITESPACE_CHARS}\p{{L}}\p{{M}}]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_blocked": size(blocked),
    }
    rules = {
        rule: condition.format_map(vars(blocklist)) for rule, condition in RULES.items()
    }
    bits = [
        when(expr(condition), rule_mask(rule)).otherwise(0).cast("long")
        for rule, condition in rules.items()
    ]
    doc_metrics = tokenized_docs.select(
        "row",
        projection_barrier(
            **{name: metrics[name].cast("long") for name in MEASUREMENTS}
        ),
    )
    return doc_metrics.withColumn(
        "failure_bits", reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    )


def _normalize_word(word: Column) -> Column:
    return btrim(lower(word), lit(_PUNCTUATION))


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by repeated phrases. Sorting makes duplicate phrases adjacent in O(n log n)."""

    def find_duplicate_starts(sorted_phrases: Column) -> Column:
        def has_duplicate(phrase: Column, i: Column) -> Column:
            return phrase["text"].isin(
                get(sorted_phrases, i - 1)["text"], get(sorted_phrases, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_phrases, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(PHRASE_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, n: acc + n)

    def build_phrase(start: Column) -> Column:
        text = concat_ws(
            " ", *(get(words, start + offset) for offset in range(PHRASE_WORDS))
        )
        return struct(text.alias("text"), start.alias("start"))

    candidates = transform(_candidate_phrase_starts(words), build_phrase)
    return when(
        size(words) > PHRASE_WORDS,
        let(let(sort_array(candidates), find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _candidate_phrase_starts(words: Column) -> Column:
    """Return the start indices of phrases with duplicate hashes, without building the phrase strings.

    The result includes every repeated phrase, plus rare false positives from hash collisions.
    """
    n_phrases = size(words) - PHRASE_WORDS + 1

    def hash_phrases(word_hashes: Column) -> Column:
        shifted = (
            F.slice(word_hashes, offset + 1, n_phrases)
            for offset in range(PHRASE_WORDS)
        )
        return transform(arrays_zip(*shifted), lambda phrase: F.hash(phrase))

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def has_duplicate_hash(entry: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                shiftright(get(sorted_entries, i + offset), 32) for offset in (-1, 1)
            )
            return shiftright(entry, 32).isin(prev_hash, next_hash)

        return transform(
            F.filter(sorted_entries, has_duplicate_hash),
            lambda entry: entry.bitwiseAND(2**31 - 1).cast("int"),
        )

    def find_candidates(hashes: Column) -> Column:
        # Pack each hash and its start index into one long, since longs sort much faster than structs.
        packed = transform(
            hashes,
            lambda phrase_hash, start: shiftleft(phrase_hash.cast("long"), 32) + start,
        )
        return when(
            size(array_distinct(hashes)) < n_phrases,
            let(sort_array(packed), find_duplicate_starts),
        )

    word_hashes = transform(words, lambda word: F.hash(word))
    return coalesce(let(let(word_hashes, hash_phrases), find_candidates), array())
