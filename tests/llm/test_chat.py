"""Linking quotations and ordering replies. All messages are made up for the tests."""

import random

from shoptrail.llm.chat import format_conversations, thread_messages


def messages(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr(
        "*", "'extra' AS rank", "'extra' AS message", "'extra' AS thread"
    )


def collect_threaded_turns(spark, texts):
    threaded_df = thread_messages(
        messages(spark, [(1, turn, "user", text) for turn, text in enumerate(texts)])
    )
    return (
        threaded_df.orderBy("position")
        .select("turn", "parent_turn", "depth", "linked_by_quote", "text")
        .collect()
    )


def test_threads_replies_under_quoted_messages_and_strips_quotes(spark):
    assert collect_threaded_turns(
        spark,
        [
            "The build fails on Mondays. Does anyone know why?",
            "Clear the cache first.",
            "On Monday, Ada wrote:\r\n> does ANYONE know\r\n>why ?\r\n\r\nThe clock is wrong; 2 > 1.",
            "> > The build fails on Mondays.\n> Clear the cache first.\nThat helped.\n> never said\nThanks:",
            "Good.",
        ],
    ) == [
        (0, None, 0, False, "The build fails on Mondays. Does anyone know why?"),
        (1, 0, 1, True, "Clear the cache first."),
        (3, 1, 2, True, "That helped.\nThanks:"),
        (4, 3, 3, False, "Good."),
        (2, 0, 1, True, "The clock is wrong; 2 > 1."),
    ]


def test_parent_is_most_quoted_earlier_message_with_ties_broken_by_recency(spark):
    texts = [
        "Apples are red.",
        "Lemons are tan.",
        "Ok.",
        "> Apples are red.\n> Ok.\n> Said only later.\nA",
    ]
    actual = collect_threaded_turns(
        spark, [*texts, "> Lemons are tan. Apples are red.\nB", "Said only later."]
    )
    assert {row.turn: row.parent_turn for row in actual if row.linked_by_quote} == {
        3: 0,
        4: 1,
    }


def test_format_conversations_handles_edge_cases(spark):
    rows = [(1, 0, "system", "Be brief.")] * 2 + [
        (1, None, None, "Last"),
        (1, 5, "assistant", None),
    ]
    rows += [(None, 0, "user", "> Be brief.\nOne"), (None, 1, "user", "Two")]
    rows += [(2, 3, "user", "Tie"), (2, 3, "tool", "Tie")]
    transcripts = format_conversations(
        messages(spark, rows), "%s: %s|", part_messages=2
    )
    actual = {
        (row.conv_id, row.part): (row.n_messages, row.n_quoting, row.text)
        for row in transcripts.collect()
    }
    assert sorted(actual.pop((2, 0))[2].split("|")) == ["", "tool: Tie", "user: Tie"]
    assert actual == {
        (1, 0): (2, 0, "system: Be brief.|"),
        (1, 1): (1, 0, "user: Last|"),
        (None, 0): (2, 0, "user: One|user: Two|"),
    }
    assert format_conversations(messages(spark, [])).collect() == []
