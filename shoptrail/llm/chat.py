"""Convert threads in which replies quote earlier messages into clean chat transcripts.

A quote identifies a reply's parent message but is otherwise duplicate text. Quoted sentences are hashed and
joined to the messages where they first appeared, messages are ordered by the resulting reply tree, and
the quotes are stripped.

Messages have `conv_id, turn, role, text`; other columns are ignored. No step collects a whole conversation, or all
replies to one message, in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    format_string,
    get,
    inline,
    isnull,
    lag,
    length,
    lit,
    log2,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shoptrail.llm.documents import projection_barrier, let, text_or_empty
from shoptrail.operators.ranking import rank_all
from shoptrail.workspace import materialize, release_materialized

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
MESSAGES_PER_PART = 256
DEFAULT_ROLE = "user"

_MESSAGES_PER_BLOCK = 512
_QUOTE_MARKER_PATTERN = r"(?md)(?:^|\G)[\x20\t]*+>[\x20\t]*+"
_SAME_QUOTE_LEVEL_PATTERN = r"(?md)^(>*+).++(?:\n\1(?!>).++)*+"
_SENTENCE_END_PATTERN = r"[.!?]\s"
# A line such as "On Monday, Ada wrote:" in English, German, French or Spanish, and the quoted lines after it.
_QUOTE_HEADER_PATTERN = (
    r"(?=.{0,200}:[\x20\t]*+$).*\b(?:wrote|writes|schrieb|a écrit|escribió).*+\n\s*+"
)
_QUOTE_BLOCK_PATTERN = rf"(?md)^(?:{_QUOTE_HEADER_PATTERN})?(?:[\x20\t]*+>.*+\n*+)++"


def format_conversations(
    messages: DataFrame,
    template: str = CHAT_TEMPLATE,
    part_messages: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Render `thread_messages` output as transcripts: `conv_id, part, n_messages, n_quoting, messages, text`.

    `template` takes a message's role and text. Conversations longer than `part_messages` are split into parts,
    numbered from 0. Messages that are empty after quote stripping are listed in `messages` but omitted from `text`.
    """
    message_struct = struct("position", "depth", "turn", "parent_turn", "role", "text")
    non_empty = F.filter("messages", lambda message: message.text != "")
    rendered = transform(
        non_empty, lambda message: format_string(template, message.role, message.text)
    )
    return (
        thread_messages(messages)
        .groupBy("conv_id", floor(col("position") / part_messages).alias("part"))
        .agg(
            count("*").alias("n_messages"),
            count_if("linked_by_quote").alias("n_quoting"),
            sort_array(collect_list(message_struct)).alias("messages"),
        )
        .withColumn("text", array_join(rendered, ""))
    )


def thread_messages(messages: DataFrame) -> DataFrame:
    """Return each message's `conv_id, position, depth, turn, parent_turn, linked_by_quote, role` and unquoted `text`.

    A message's parent is the earlier message in its conversation that it quotes most at its outermost quote level,
    with ties going to the later one. Otherwise the parent is inferred from nested quotes in other messages, falling
    back to the previous message. `position` is the zero-based depth-first index, with siblings ordered by turn.

    Duplicate rows are dropped. Messages with the same turn are ordered by content hash, and null turns sort last.
    Null `conv_id`s form one conversation, a null role becomes `DEFAULT_ROLE`, and null text is treated as empty.
    """
    role = coalesce("role", lit(DEFAULT_ROLE))
    text = replace(text_or_empty(), lit("\r\n"), lit("\n"))
    message_key = struct(
        isnull("turn").alias("unplaced"),
        "turn",
        xxhash64(role, text).alias("content_hash"),
    )
    keyed = messages.select(
        projection_barrier(
            thread=struct("conv_id"), message=message_key, role=role, text=text
        )
    )

    ranked = materialize(
        rank_all(keyed.select("thread", "message").distinct(), ["thread"], ["message"])
    )
    parents = ranked.selectExpr("thread", "message AS parent", "rank AS parent_rank")
    edges = _infer_parents_from_quotes(keyed)
    previous = ranked.selectExpr("thread", "message AS previous", "rank + 1 AS rank")
    tree = materialize(
        ranked.join(previous, ["thread", "rank"], "left")
        .join(edges.join(parents, ["thread", "parent"]), ["thread", "message"], "left")
        .selectExpr(
            "thread",
            "message",
            "rank",
            "coalesce(parent_rank, rank - 1) AS parent_rank",
            "coalesce(parent, previous).turn AS parent_turn",
            "parent IS NOT NULL AS linked_by_quote",
        ),
        drop_shuffles=True,
    )
    release_materialized(ranked, edges)
    positions = tree.join(
        _compute_depth_first_order(tree.select("thread", "rank", "parent_rank")),
        ["thread", "rank"],
    )
    unquoted = keyed.withColumn("text", strip_quotes(col("text"))).dropDuplicates(
        ["thread", "message"]
    )
    return unquoted.join(positions, ["thread", "message"]).select(
        "thread.conv_id",
        "position",
        "depth",
        "message.turn",
        "parent_turn",
        "linked_by_quote",
        "role",
        "text",
    )


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines, their attribution headers, and leading and trailing whitespace."""
    return btrim(regexp_replace(text, _QUOTE_BLOCK_PATTERN, ""), lit(" \t\n"))


def _hash_sentences(keyed_messages: DataFrame) -> DataFrame:
    """Return each sentence's quote `level`, and the `size` and hash of its lowercased letters and digits.

    Hashing normalised sentences lets a quote match even if it was re-wrapped or covers only part of a paragraph.
    """
    passages = regexp_extract_all(
        regexp_replace("text", _QUOTE_MARKER_PATTERN, ">"),
        lit(_SAME_QUOTE_LEVEL_PATTERN),
        0,
    )
    normalised = transform(
        split(lower("passage"), _SENTENCE_END_PATTERN),
        lambda part: regexp_replace(part, r"[^\p{L}\p{N}]+", ""),
    )
    return (
        keyed_messages.select("thread", "message", explode(passages).alias("passage"))
        .withColumn("level", length(regexp_extract("passage", "^>*", 0)))
        .select("thread", "message", "level", explode(normalised).alias("sentence"))
        .filter("sentence != ''")
        .selectExpr(
            "thread",
            "message",
            "level",
            "length(sentence) AS size",
            "xxhash64(sentence) AS sentence",
        )
    )


def _infer_parents_from_quotes(keyed_messages: DataFrame) -> DataFrame:
    """Return `thread, message, parent` for each message whose parent can be inferred from quotes."""
    sentences = materialize(_hash_sentences(keyed_messages))
    origins = (
        sentences.filter("level = 0")
        .groupBy("thread", "sentence")
        .agg(F.min("message").alias("origin"))
    )
    origins = materialize(origins, drop_shuffles=True)
    quote_sources = (
        # Materializing both sides lets Spark split the skewed partition of a heavily quoted sentence.
        sentences.filter("level > 0")
        .join(origins, ["thread", "sentence"])
        .filter("origin < message")
        .distinct()
        .groupBy("thread", "message", "level", "origin")
        .agg(F.sum("size").alias("size"))
        .groupBy("thread", "message", "level")
        .agg(F.max(struct("size", "origin"))["origin"].alias("parent"))
    )
    # Each quote level is the parent of its enclosing level; the outermost is the parent of the message itself.
    level_window = Window.partitionBy("thread", "message").orderBy("level")
    candidates = quote_sources.select(
        "thread",
        coalesce(lag("parent").over(level_window), "message").alias("reply"),
        (-row_number().over(level_window)).alias("directness"),
        "parent",
    )
    best_parent = F.max(struct("directness", "parent"))["parent"]
    edges = (
        candidates.filter("parent < reply")
        .groupBy("thread", col("reply").alias("message"))
        .agg(best_parent.alias("parent"))
    )
    edges = materialize(edges, drop_shuffles=True)
    release_materialized(sentences, origins)
    return edges


def _compute_depth_first_order(tree: DataFrame) -> DataFrame:
    """Compute the `position` and `depth` of each `thread, rank` from its `parent_rank` (0 for the root).

    An Euler tour enters and exits each message. Each step points to its predecessor (`behind`), and pointer jumping
    computes prefix sums over the tour in O(log n) rounds (Tarjan and Vishkin, 1985). A first pass within blocks of
    messages resolves all but long conversations, so only those need the iterative self-joins.
    """
    block_sums = materialize(_pointer_jump_within_blocks(_build_euler_tour(tree)))
    tour = block_sums.filter("is_long").drop("is_long")
    while not (unresolved_steps := tour.filter("behind IS NOT NULL")).isEmpty():
        predecessors = tour.toDF(
            "thread", "behind", "further", "entered_before", "descent_before"
        )
        updated_steps = unresolved_steps.join(
            predecessors, ["thread", "behind"]
        ).selectExpr(
            "thread",
            "step",
            "further",
            "entered + entered_before",
            "descent + descent_before",
        )
        previous_tour = tour
        tour = materialize(tour.filter("behind IS NULL").union(updated_steps))
        release_materialized(previous_tour)
    entry_steps = (
        block_sums.filter("NOT is_long")
        .drop("is_long")
        .union(tour)
        .filter("step % 2 = 0")
    )
    return entry_steps.selectExpr(
        "thread",
        "step div 2 AS rank",
        "entered - 1 AS position",
        "descent - 1 AS depth",
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Return `thread, step, behind, entered, descent`. Step `2 * rank` enters a message; `2 * rank + 1` exits it."""
    siblings = materialize(
        rank_all(
            tree.withColumnRenamed("rank", "node"), ["thread", "parent_rank"], ["node"]
        )
    )
    previous_siblings = siblings.selectExpr(
        "thread", "parent_rank", "rank + 1 AS rank", "node AS elder"
    )
    last_children = siblings.groupBy("thread", col("parent_rank").alias("node")).agg(
        F.max("node").alias("youngest")
    )
    return (
        siblings.join(previous_siblings, ["thread", "parent_rank", "rank"], "left")
        .join(last_children, ["thread", "node"], "left")
        .selectExpr(
            "thread",
            """stack(2, 2 * node, coalesce(2 * elder + 1, 2 * nullif(parent_rank, 0)), 1L, 1L,
                        2 * node + 1, coalesce(2 * youngest + 1, 2 * node), 0L, -1L
               ) AS (step, behind, entered, descent)""",
        )
    )


def _pointer_jump_within_blocks(tour: DataFrame) -> DataFrame:
    """Compute each step's prefix sums from where the tour entered its block. `is_long` flags threads with a full block."""

    def run_jump_round(steps: Column, _: Column) -> Column:
        def jump_pointer(step: Column) -> Column:
            def merge_predecessor(predecessor: Column) -> Column:
                sums = (
                    (step[name] + predecessor[name]).alias(name)
                    for name in ("entered", "descent")
                )
                merged = struct(
                    step["step"].alias("step"),
                    predecessor["behind"].alias("behind"),
                    *sums,
                )
                return when(predecessor.isNull(), step).otherwise(merged)

            return let(
                get(steps, (step["behind"] - col("first_step")).try_cast("int")),
                merge_predecessor,
            )

        return transform(steps, jump_pointer)

    rounds = sequence(lit(1), ceil(log2(size("steps"))))
    is_long = (col("block") > 0) | (size("steps") == 2 * _MESSAGES_PER_BLOCK)
    return (
        tour.groupBy(
            "thread", expr(f"(step div 2 - 1) div {_MESSAGES_PER_BLOCK}").alias("block")
        )
        .agg(
            F.min("step").alias("first_step"),
            sort_array(
                collect_list(struct("step", "behind", "entered", "descent"))
            ).alias("steps"),
        )
        .select(
            "thread",
            is_long.alias("is_long"),
            inline(aggregate(rounds, "steps", run_jump_round)),
        )
    )
