"""Predict from a session's opening window whether it will place an order later."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    log1p,
    struct,
    when,
)

from shoptrail.analytics.sessions import first_known_user
from shoptrail.analytics.steps import VISIT_SORT_COLUMNS, session_visits
from shoptrail.functions.accounts import age_group, segment_label
from shoptrail.functions.times import (
    start_of_day,
    period_index,
    add_seconds,
    seconds_between,
)
from shoptrail.models.classifier import predict_probability
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.actions import is_kind, filter_session_actions
from shoptrail.workspace import materialize

_ACTION_KINDS = ("search", "click", "order", "pay")


def session_order_propensity(
    actions: DataFrame, users: DataFrame, cutoff: date, opening_seconds: int = 60
) -> DataFrame:
    """Score sessions starting on or after `cutoff`, labelled with whether they ordered after the opening window.

    The model is trained only on actions before `cutoff`. Its features are the pages and action kinds in the
    opening window, the account's attributes, and the outcomes of the account's earlier sessions.
    """
    openings = materialize(
        _summarize_session_openings(actions, cutoff, opening_seconds)
    )
    examples = _with_features(
        join_lookup(_with_user_history(openings), users, ["user_id"], "left")
    )
    train = examples.filter("past")
    test = examples.filter("NOT past")
    scored = predict_probability(
        train, test, "ordered_later", penalty=10.0, standardize=False
    )
    return scored.select("session_id", "ordered_later", "score")


def _summarize_session_openings(
    actions: DataFrame, cutoff: date, opening_seconds: int
) -> DataFrame:
    """Aggregate each session's opening window into one row. Training (`past`) sessions are truncated at the cutoff."""
    action_time = col("action_time")
    before_cutoff = action_time < start_of_day(lit(cutoff))
    started_before_cutoff = bool_or(before_cutoff)
    last_order_time = when(
        started_before_cutoff,
        F.max(when(is_kind("order") & before_cutoff, action_time)),
    ).otherwise(F.max(when(is_kind("order"), action_time)))
    opening_end = add_seconds(F.min(action_time), opening_seconds)
    period = period_index("started_at", opening_seconds)
    sessions = (
        filter_session_actions(actions)
        .groupBy("session_id")
        .agg(
            F.min(action_time).alias("started_at"),
            started_before_cutoff.alias("past"),
            coalesce(last_order_time > opening_end, lit(False)).alias("ordered_later"),
        )
        # Adding the period to the join key spreads a very long session across tasks to avoid skew.
        .withColumn("period", explode(array(period, period + 1)))
    )
    elapsed = seconds_between("started_at", action_time)
    return (
        session_visits(actions, "user_id", "action_kind")
        .withColumn("period", period_index(action_time, opening_seconds))
        .join(sessions, ["session_id", "period"])
        .filter((elapsed <= opening_seconds) & (before_cutoff | ~col("past")))
        .groupBy("session_id", "past", "ordered_later")
        .agg(
            first_known_user().alias("user_id"),
            collect_set("page_id").alias("pages"),
            F.max(struct(*VISIT_SORT_COLUMNS))["page_id"].alias("last_page"),
            (F.max(elapsed) / opening_seconds).alias("active_share"),
            *(
                log1p(F.sum(is_kind(kind).cast("int") * col("copies"))).alias(kind)
                for kind in _ACTION_KINDS
            ),
        )
    )


def _with_user_history(openings: DataFrame) -> DataFrame:
    """Add log-scaled counts of the user's other training sessions that did and did not order later."""
    converted = expr("int(past AND ordered_later)")
    unconverted = expr("int(past AND NOT ordered_later)")
    history = (
        openings.filter("past AND user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.sum(converted).alias("bought"), F.sum(unconverted).alias("browsed"))
    )
    return (
        join_lookup(openings, history, ["user_id"], "left")
        .withColumns(
            {
                "bought": log1p(col("bought") - converted),
                "browsed": log1p(col("browsed") - unconverted),
            }
        )
        .fillna(0.0, ["bought", "browsed"])
    )


def _with_features(examples: DataFrame) -> DataFrame:
    categorical_features = {
        "last_page": col("last_page"),
        "gender": segment_label("gender"),
        "trade": segment_label("professional"),
        "age": age_group(col("age")),
    }
    tokens = concat(
        col("pages").cast("array<string>"),
        array(
            *(
                concat_ws("=", lit(name), value)
                for name, value in categorical_features.items()
            )
        ),
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="token_flags", numFeatures=2**13, binary=True
    )
    numeric_cols = ["active_share", "bought", "browsed", *_ACTION_KINDS]
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "token_flags"], outputCol="features"
    )
    return assembler.transform(
        hashing_tf.transform(examples.withColumn("tokens", tokens))
    )
