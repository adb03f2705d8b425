"""Incrementally update a page flow's transition counts from the action stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.analytics.pages import (
    TRANSITION_KEYS,
    Flow,
    filter_flow_transitions,
    total_dwell_ms,
)
from shoptrail.analytics.steps import (
    VISIT_SORT_COLUMNS,
    with_next_visit_split,
    split_skewed_visits,
    build_weighted_transitions,
)
from shoptrail.functions.times import day_of
from shoptrail.operators.sequences import SkewSplit, time_slice
from shoptrail.sinks.incremental import AppendTable, TotalsTable
from shoptrail.sources.actions import normalize_actions, filter_session_actions
from shoptrail.streaming.job import StreamJob
from shoptrail.workspace import cached

_VISIT_SCHEMA = "struct<action_time: timestamp, page_id: long>"


class PageTransitionStats(StreamJob):
    """Maintain the daily count and average duration of each page transition in a flow.

    Visits are ordered by event time within a session, so an arbitrarily late row may invalidate a counted transition.
    Each batch therefore counts the surrounding transitions with and without its rows and commits the delta.
    Instead of rereading whole sessions, it reads only the affected time slices and the other slices' boundary visits.
    """

    inputs = ("user_visit_action",)

    def __init__(self, spark: SparkSession, folder: str, flow: Flow):
        super().__init__(spark, folder)
        self.flow = flow
        slice_schema = "session_id string, slice long"
        visit_schema = "action_time timestamp, page_id long"
        self.visits = AppendTable(
            spark,
            self.path("visits"),
            f"day date, {slice_schema}",
            visit_schema,
            index="session_id, slice",
        )
        self.slice_ends = TotalsTable(
            spark,
            self.path("slice_ends"),
            keys=slice_schema,
            values=f"head {_VISIT_SCHEMA}, tail {_VISIT_SCHEMA}",
            merge={"head": F.min, "tail": F.max},
            index="session_id",
        )
        self.hops = TotalsTable(
            spark,
            self.path("hops"),
            keys="day date, from_page long, to_page long",
            values="hop_count long, total_ms decimal(38, 0)",
        )

    def writers(self, raw_actions: DataFrame) -> dict[str, DataStreamWriter]:
        actions = normalize_actions(raw_actions).select(
            "session_id", *VISIT_SORT_COLUMNS
        )
        return {"actions": actions.writeStream.foreachBatch(self.update)}

    def update(self, actions: DataFrame, batch_id: int) -> None:
        affected_slices = (
            _placed(filter_session_actions(actions))
            .select(*self.visits.keys)
            .distinct()
        )
        with cached(actions), cached(affected_slices), cached(
            self._surroundings(affected_slices, batch_id)
        ) as stored_visits:
            combined_df = actions.withColumn("known", lit(False)).unionByName(
                stored_visits, allowMissingColumns=True
            )
            visits = split_skewed_visits(combined_df, "known")
            # Cache non-skewed sessions separately so they stay partitioned by session and avoid another shuffle.
            with cached(visits.whole), cached(visits.outsized):
                new_visits = visits.each(lambda df: _placed(df.filter("NOT known")))
                self.visits.commit(new_visits.together(), batch_id)
                self.hops.commit(self._hop_changes(visits), batch_id)
                self.slice_ends.commit(new_visits.each(self._ends).together(), batch_id)

    def _surroundings(self, slices: DataFrame, batch_id: int) -> DataFrame:
        """Return stored visits, flagged `known`, including all that could be adjacent to a visit in `slices`."""
        slice_visits = self.visits.lookup(slices, before=batch_id)
        boundaries = self.slice_ends.lookup(
            slices.select("session_id"), before=batch_id
        )
        boundary_visits = boundaries.select("session_id", inline(array("head", "tail")))
        return (
            slice_visits.select("session_id", *VISIT_SORT_COLUMNS)
            .union(boundary_visits)
            .withColumn("known", lit(True))
        )

    def _ends(self, visits: DataFrame) -> DataFrame:
        visit = struct(*VISIT_SORT_COLUMNS)
        return visits.groupBy(*self.slice_ends.keys).agg(
            F.min(visit).alias("head"), F.max(visit).alias("tail")
        )

    def _hop_changes(self, visits: SkewSplit) -> DataFrame:
        # Spurious transitions caused by skipped or duplicated stored visits appear with both signs and cancel out.
        signed_visits = visits.each(
            lambda df: df.withColumn(
                "sign", expr("explode(IF(known, array(-1, 1), array(1)))")
            )
        )
        visits_with_next = with_next_visit_split(
            signed_visits, ["session_id", "sign"], ties=["known"]
        )
        return (
            filter_flow_transitions(
                build_weighted_transitions(visits_with_next.together()), self.flow
            )
            .withColumn("moves", col("moves") * col("sign"))
            .groupBy(day_of("action_time").alias("day"), *TRANSITION_KEYS)
            .agg(F.sum("moves").alias("hop_count"), total_dwell_ms().alias("total_ms"))
        )

    def result(self) -> DataFrame:
        return self.hops.read().selectExpr(
            *self.hops.keys, "hop_count", "total_ms div hop_count AS avg_hop_ms"
        )


def _placed(visits: DataFrame) -> DataFrame:
    return visits.withColumns(
        {"day": day_of("action_time"), "slice": time_slice("action_time")}
    )
