"""Compare two versions of the four standard reports, metric by metric."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

METRIC_KEYS = ["report", "place", "metric"]


class StandardReports(NamedTuple):
    top_categories: DataFrame
    top_category_sessions: DataFrame
    page_flow_conversion: DataFrame
    page_avg_dwell: DataFrame


def unpivot_reports(reports: StandardReports) -> DataFrame:
    """Unpivot the reports to long format: `report, place, metric, id, value`.

    `place` is the row key: a category rank, a category and session rank such as `2-10`, a page transition, or a
    page id. For rankings, `id` is the category or session at that rank.
    """
    categories, sessions, rates, dwell_times = reports
    sessions = sessions.join(
        categories.select("category_id", col("rank").alias("category_rank")),
        "category_id",
    )
    rank_key = concat_ws("-", "category_rank", "rank")
    null_id = lit(None)
    return (
        _unpivot_metrics(
            "top_categories",
            categories,
            categories["rank"],
            categories["category_id"],
            "click_count",
            "order_count",
            "pay_count",
        )
        .union(
            _unpivot_metrics(
                "top_category_sessions",
                sessions,
                rank_key,
                sessions["session_id"],
                "click_count",
            )
        )
        .union(
            _unpivot_metrics(
                "page_flow_conversion",
                rates,
                rates["hop"],
                null_id,
                "hop_count",
                "visit_count",
                "rate",
            )
        )
        .union(
            _unpivot_metrics(
                "page_avg_dwell",
                dwell_times,
                dwell_times["page_id"],
                null_id,
                "dwell_count",
                "avg_dwell_ms",
            )
        )
    )


def compare_reports(
    all_traffic: StandardReports, human_traffic: StandardReports
) -> DataFrame:
    """Full outer join both versions into `all_id, all_value, human_id, human_value`, with nulls for a missing side."""
    left = unpivot_reports(all_traffic).toDF(*METRIC_KEYS, "all_id", "all_value")
    return left.join(
        unpivot_reports(human_traffic).toDF(*METRIC_KEYS, "human_id", "human_value"),
        METRIC_KEYS,
        "full",
    )


def _unpivot_metrics(
    report_name: str, df: DataFrame, row_key: Column, entity_id: Column, *metrics: str
) -> DataFrame:
    values = (col(metric).cast("double") for metric in metrics)
    wide_df = df.select(
        row_key.cast("string").alias("place"),
        entity_id.cast("string").alias("id"),
        *values,
    )
    long_df = wide_df.unpivot(["place", "id"], list(metrics), "metric", "value")
    return long_df.withColumn("report", lit(report_name)).select(
        *METRIC_KEYS, "id", "value"
    )
