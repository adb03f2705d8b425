"""Detect personal data (PII) by its format where known, and otherwise by its surrounding context.

Matches of known formats are the seeds. The words around identifier-like values are patterns, and patterns and
values form a bipartite graph. A pattern is trusted if most of the values it extracts are accepted, and a value is
accepted if a trusted pattern extracts it. The two scores are updated alternately until no new values are accepted,
as in Snowball (Agichtein and Gravano, 2000). Confidence decays with each hop from the seeds, which limits
semantic drift.

Values of unknown format are unlabelled rather than negative examples. A pattern is therefore also trusted if it has
high lift: seeds are far more common among its values than among all other values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    forall,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from shoptrail.llm.documents import projection_barrier, let
from shoptrail.llm.spans import Detector, find_matches, with_spans
from shoptrail.workspace import materialize, release_materialized

MIN_SUPPORT = 3
MIN_CONFIDENCE = 0.7
CONFIDENCE_DECAY = 0.9
# When seeds are rare, even an order-number pattern with a few incidental seeds would exceed the true base rate.
MIN_BASE_RATE = 0.1
WILSON_Z_SCORE = 2


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), is_valid)


# The lookbehinds and possessive quantifiers do not affect the matches. They prevent quadratic backtracking and
# stack overflows on long character runs.
SEED_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)
# Candidate identifiers: a token containing an @ or digits, plus any digit groups that follow it.
_CANDIDATE_DETECTOR = Detector(
    "candidate",
    r"(?<![\w@+./-])(?=[A-Za-z_+./(-]{0,64}+[0-9@])"
    r"[+(]?[\w@]++(?:[./+-][\w@]++|(?<=[0-9])\)?\x20?\(?[0-9]++(?![\w@]))*+",
    lambda value: length(value).between(6, 128)
    & (value.contains("@") | (length(_extract_digits(value)) >= 5)),
    "[0-9@]",
)


def find_personal_data(
    docs: DataFrame,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add a sorted `spans` array of `start, end, kind, confidence` to every row.

    Seeds have kind `email`, `ip`, `card` or `phone` and confidence 1, and may overlap each other. Values discovered
    by patterns are labelled `likely_email` and so on, after the seed kind with the strongest evidence. They are
    tagged everywhere they occur in the corpus, except where they overlap a seed.

    A pattern needs `min_support` distinct accepted values, so duplicate texts and rows add no evidence.
    Unlabelled values lower a pattern's confidence, so a span's confidence can be below `min_confidence` when its
    pattern is trusted based on lift. Ties between kinds resolve to the last alphabetically. Null and empty texts
    have no spans.
    """
    mentions = materialize(
        _drop_overlapping_candidates(
            find_matches(docs, (*SEED_DETECTORS, _CANDIDATE_DETECTOR))
        )
    )
    seeds = mentions.filter("kind != 'candidate'").withColumn("confidence", lit(1.0))
    accepted = bootstrap(_pattern_edges(mentions), seeds, min_support, min_confidence)
    discovered = (
        mentions.filter("kind = 'candidate'").drop("kind").join(accepted, "value")
    )
    discovered = discovered.withColumn("kind", concat(lit("likely_"), "kind"))
    return with_spans(
        docs,
        seeds.unionByName(discovered),
        [detector.kind for detector in SEED_DETECTORS],
        "confidence",
    )


def bootstrap(
    edges: DataFrame,
    seeds: DataFrame,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Propagate `value, kind` seeds over distinct `pattern, value` edges; return accepted `value, kind, confidence`."""
    edges = materialize(edges)
    accepted = materialize(
        seeds.groupBy("value").agg(
            F.max("kind").alias("kind"), lit(1.0).alias("confidence")
        )
    )
    high_lift_patterns = materialize(
        score_lift(edges, accepted).filter(
            col("lift_score") * CONFIDENCE_DECAY >= min_confidence
        )
    )
    is_trusted = (col("confidence") >= min_confidence) | col("lift_score").isNotNull()
    while True:
        scores = score_patterns(edges, accepted).withColumn(
            "confidence", col("confidence") * CONFIDENCE_DECAY
        )
        supported_patterns = scores.filter(col("support") >= min_support)
        trusted_patterns = materialize(
            supported_patterns.join(high_lift_patterns, "pattern", "left").filter(
                is_trusted
            )
        )
        new_values = materialize(
            edges.join(accepted, "value", "left_anti")
            .join(trusted_patterns, "pattern")
            .groupBy("value")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
            .select("value", "best.kind", "best.confidence")
        )
        release_materialized(trusted_patterns)
        if new_values.isEmpty():
            release_materialized(edges, high_lift_patterns, new_values)
            return accepted
        accepted = accepted.unionByName(new_values)


def score_patterns(edges: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return each `pattern` with its dominant `kind`, `support` (number of accepted values) and `confidence`.

    Confidence is the mean over all values the pattern extracts, smoothed by adding one unlabelled value.
    """
    # Decimal sums are order-independent, so scores at the threshold do not depend on partitioning.
    confidence_sum = F.sum(col("confidence").cast("decimal(8, 6)"))
    return (
        edges.join(accepted, "value", "left")
        .groupBy("pattern", "kind")
        .agg(
            count("*").alias("extracted"),
            count("confidence").alias("support"),
            confidence_sum.alias("mass"),
        )
        .groupBy("pattern")
        .agg(
            F.max(struct("mass", "kind"))["kind"].alias("kind"),
            F.sum("support").alias("support"),
            (F.sum("mass").cast("double") / (F.sum("extracted") + 1)).alias(
                "confidence"
            ),
        )
    )


def score_lift(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Compute `lift_score`, defined as 1 - base odds / pattern odds, for each `pattern` that extracts a seed.

    The pattern's seed rate is the lower bound of the Wilson score interval. The base rate is measured over the
    values it does not extract. The score is the maximum over each kind separately and all kinds combined.
    `seeds` must have one row per `value`.
    """

    def count_seed_hits(values: DataFrame, *keys: str) -> DataFrame:
        counts_by_kind = (
            values.join(seeds, "value", "left").groupBy(*keys, "kind").count()
        )
        kind_hits = when(
            col("kind").isNotNull(), struct("kind", col("count").alias("hits"))
        )
        combined_hits = struct(
            lit("").alias("kind"), F.sum(kind_hits["hits"]).alias("hits")
        )
        kinds = array_append(collect_list(kind_hits), combined_hits)
        totals = counts_by_kind.groupBy(*keys).agg(
            F.sum("count").alias("strings"), kinds.alias("kinds")
        )
        return totals.select(*keys, "strings", inline("kinds")).filter("hits > 0")

    global_counts = count_seed_hits(edges.select("value").distinct()).toDF(
        "all_strings", "kind", "all_hits"
    )
    hits = col("hits")
    n = col("strings")
    z = WILSON_Z_SCORE
    seed_rate = (hits + z**2 / 2 - z * sqrt(hits * (1 - hits / n) + z**2 / 4)) / (
        n + z**2
    )
    base_rate = greatest(
        try_divide(col("all_hits") - hits, col("all_strings") - n), lit(MIN_BASE_RATE)
    )
    score = 1 - try_divide(base_rate * (1 - seed_rate), seed_rate * (1 - base_rate))
    pattern_counts = count_seed_hits(edges, "pattern").join(
        broadcast(global_counts), "kind"
    )
    return pattern_counts.groupBy("pattern").agg(F.max(score).alias("lift_score"))


def _drop_overlapping_candidates(matches: DataFrame) -> DataFrame:
    """Drop candidates that overlap a seed, keeping all seeds."""
    is_seed = col("kind") != "candidate"
    document_window = Window.partitionBy("document")
    max_seed_end = F.max(when(is_seed, col("end"))).over(
        document_window.orderBy("start")
    )
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        document_window.orderBy(desc("start"))
    )
    overlaps_seed = coalesce(
        (max_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    return (
        matches.withColumn("free", is_seed | ~overlaps_seed).filter("free").drop("free")
    )


def _pattern_edges(mentions: DataFrame) -> DataFrame:
    """Return distinct `pattern, value` edges. A pattern is two context tokens before, around or after the value."""

    def tokenize(context_col: str) -> Column:
        return regexp_extract_all(lower(context_col), lit(r"[\p{L}\p{M}]+:?"), 0)

    placeholder = lit("_")
    far_left, left = (try_element_at("before", lit(index)) for index in (-2, -1))
    right, far_right = (try_element_at("after", lit(index)) for index in (1, 2))
    templates = [
        (far_left, left, placeholder),
        (left, placeholder, right),
        (placeholder, right, far_right),
    ]
    patterns = [
        concat(first, lit(" "), second, lit(" "), third)
        for first, second, third in templates
    ]
    # A label such as "phone:" is specific enough to be a single-token pattern.
    label_pattern = when(left.endswith(":"), concat(left, lit(" _")))
    return (
        mentions.select(
            "value",
            projection_barrier(before=tokenize("before"), after=tokenize("after")),
        )
        .select(
            explode(array_compact(array(*patterns, label_pattern))).alias("pattern"),
            "value",
        )
        .distinct()
    )
