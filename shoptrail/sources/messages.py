"""The ad-click wire format: `<epoch milliseconds> <area> <city> <user_id> <ad_id>`.

A message is a valid click if, after trimming trailing spaces, it splits on single spaces into at least five
fields and the first is 1 to 13 ASCII digits. The other fields are strings and may be empty; extra fields are
ignored. All functions support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    rtrim,
    size,
    split,
    split_part,
    timestamp_millis,
    unix_millis,
    when,
)

from shoptrail.functions.times import day_of

TEXT_FIELDS = ("area", "city", "user_id", "ad_id")
CLICK_KEY_COLUMNS = ("clicked_at", *TEXT_FIELDS)
CLICK_SCHEMA = (
    "record_id long, arrived_at timestamp, clicked_at timestamp, day date, "
    "area string, city string, user_id string, ad_id string"
)
REJECT_SCHEMA = "record_id long, arrived_at timestamp, message string, field_count int, reason string"

_CLICK_PATTERN = r"\A[0-9]{1,13} [^ ]*+ [^ ]*+ [^ ]*+ ++[^ ]"


def is_click(message: Column) -> Column:
    return message.isNotNull() & message.rlike(_CLICK_PATTERN)


def extract_click_user_id(message: Column) -> Column:
    """Extract the user id from a click message, or return null if the message is malformed."""
    return when(
        is_click(message),
        split_part(message, lit(" "), lit(CLICK_KEY_COLUMNS.index("user_id") + 1)),
    )


def _parse_click_fields(
    records: DataFrame, click_message: Column, *passthrough_cols: str
) -> DataFrame:
    clicked_at = timestamp_millis(get("fields", 0).try_cast("long"))
    return records.withColumn(
        "fields", split(click_message, " ", len(CLICK_KEY_COLUMNS) + 1)
    ).select(
        "record_id",
        "arrived_at",
        clicked_at.alias("clicked_at"),
        day_of(clicked_at).alias("day"),
        *(
            get("fields", position).alias(name)
            for position, name in enumerate(TEXT_FIELDS, start=1)
        ),
        *passthrough_cols,
    )


def parse_ad_clicks(records: DataFrame) -> DataFrame:
    """Parse valid clicks into `CLICK_SCHEMA`, dropping malformed records."""
    message = col("message")
    return _parse_click_fields(records.filter(is_click(message)), message)


def parse_ad_records(records: DataFrame) -> DataFrame:
    """Like `parse_ad_clicks`, but retain malformed records with null click fields."""
    message = col("message")
    return _parse_click_fields(records, when(is_click(message), message))


def _rejection_columns(message: Column) -> dict[str, Column]:
    trimmed = rtrim(message)
    field_count = when(trimmed != "", size(split(trimmed, " "))).otherwise(0)
    has_too_few_fields = field_count < len(CLICK_KEY_COLUMNS)
    reason = (
        when(field_count == 0, "empty")
        .when(has_too_few_fields, "too_few_fields")
        .otherwise("bad_timestamp")
    )
    return {"message": message, "field_count": field_count, "reason": reason}


def rejected_messages(records: DataFrame) -> DataFrame:
    """Return malformed records with their original message, `field_count` and rejection `reason`."""
    message = col("message")
    return (
        records.filter(~is_click(message))
        .select("record_id", "arrived_at", message)
        .withColumns(_rejection_columns(message))
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Set each record's `status` to `click` or `rejected` and populate the corresponding columns."""
    message = col("message")
    is_valid = col("status") == "click"
    rejection_cols = {
        name: when(~is_valid, column)
        for name, column in _rejection_columns(message).items()
    }
    status_df = records.withColumn(
        "status", when(is_click(message), "click").otherwise("rejected")
    )
    classified_df = status_df.withColumns(
        rejection_cols | {"click_message": when(is_valid, message)}
    )
    return _parse_click_fields(
        classified_df, col("click_message"), *rejection_cols, "status"
    )


def encode_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Serialize each click to the wire format in a `value` column."""
    return clicks.select(
        concat_ws(" ", unix_millis("clicked_at"), *TEXT_FIELDS).alias("value")
    )
