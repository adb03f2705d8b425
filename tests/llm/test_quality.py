"""Tests for quality rules, policies, ablations and the learned blocklist."""

from collections import Counter

from pyspark.sql.functions import avg, col

from shoptrail.llm import plans, quality
from tests.support import bag

BLOCKED_WORDS = ["blockhead", "nitwit"]


def test_ablations_match_leave_one_rule_out_results(spark):
    entries = [(bits, 10 + bits) for bits in (0, 0, 1, 1, 2, 6, 6, 14, 256, 257)]
    ledger_df = spark.createDataFrame(entries, "failure_bits long, n_words long")
    actual = {
        (row.policy_version, row.rule): row
        for row in quality.ablations(ledger_df).collect()
    }
    for policy in quality.POLICIES:
        passing = Counter(entry for entry in entries if not entry[0] & policy.mask)
        for rule in policy.rules:
            bit = quality.rule_mask(rule)
            recovered = (
                Counter(entry for entry in entries if not entry[0] & policy.mask & ~bit)
                - passing
            )
            n_failed = sum(bool(bits & bit) for bits, _ in entries)
            n_words = sum(n for _, n in recovered.elements())
            assert actual[policy.version, rule][2:6] == (
                passing.total(),
                n_failed,
                recovered.total(),
                n_words,
            )
    assert actual[3, "symbols"].always_with_bits == quality.rule_mask(
        "repeated_phrases"
    )
    assert quality.ablations(ledger_df.limit(0)).isEmpty()


def test_filter_decisions_match_held_out_labels(spark, shop_dir):
    large_dir = shop_dir.replace("sf0.01", "sf0.1")
    docs_df = plans.read_corpus_table(spark, large_dir)
    labels_df = plans.read_corpus_table(spark, large_dir, "labels")
    blocklist = quality.learn_blocked_words(docs_df, labels_df.filter("doc_id % 3 > 0"))
    held_out_df = labels_df.filter("doc_id % 3 = 0")
    result_df = quality.apply_policy(
        quality.build_ledger(
            docs_df.join(held_out_df, "doc_id", "left_semi"), blocklist
        )
    )
    result_df = result_df.filter(quality.BASE_POLICY.passes()).join(
        held_out_df, "doc_id"
    )
    counts = bag(
        result_df.selectExpr(
            "if(quality = 0, 'junk', if(toxic = 1, 'toxic', 'clean'))", "kept"
        )
    )
    pass_rates = {
        label: counts[label, True] / (counts[label, True] + counts[label, False])
        for label, _ in counts
    }
    assert (
        pass_rates["clean"] > 0.99
        and pass_rates["junk"] < 0.01
        and pass_rates["toxic"] < 0.1
    )


def test_blocklist_from_small_label_set_generalizes_to_another_corpus(spark, shop_dir):
    large_dir = shop_dir.replace("sf0.01", "sf0.1")
    docs_df = plans.read_corpus_table(spark, large_dir)
    labels_df = plans.read_corpus_table(spark, large_dir, "labels")
    ledger_df = quality.build_ledger(
        docs_df.join(labels_df, "doc_id", "left_semi"),
        plans.build_corpus_blocklist(spark, shop_dir),
    )
    result_df = (
        quality.apply_policy(ledger_df)
        .filter(quality.FORM_POLICY.passes())
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        result_df.groupBy("toxic").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] > 0.99 and pass_rates[1] < 0.02
