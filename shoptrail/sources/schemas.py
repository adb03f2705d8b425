"""Explicit schemas for all input tables. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Action log tables for the main site and the mobile site.
ACTION_LOGS = ("user_visit_action", "mobile_visit_action")

_ACTION_SCHEMA = _struct(
    action_date=StringType(),
    user_id=LongType(),
    session_id=StringType(),
    page_id=LongType(),
    action_time=StringType(),
    search_keyword=StringType(),
    click_category_id=LongType(),
    click_product_id=LongType(),
    order_category_ids=StringType(),
    order_product_ids=StringType(),
    pay_category_ids=StringType(),
    pay_product_ids=StringType(),
    city_id=LongType(),
)
SCHEMAS = {
    **dict.fromkeys(ACTION_LOGS, _ACTION_SCHEMA),
    "ads_log": _struct(
        record_id=LongType(), arrived_at=TimestampType(), message=StringType()
    ),
    "user_info": _struct(
        user_id=LongType(),
        username=StringType(),
        full_name=StringType(),
        age=IntegerType(),
        professional=StringType(),
        gender=StringType(),
    ),
    "product_info": _struct(
        product_id=LongType(), product_name=StringType(), extend_info=StringType()
    ),
    "city_info": _struct(city_id=LongType(), city_name=StringType(), area=StringType()),
    "banned_users": _struct(user_id=StringType()),
    "job_conditions": _struct(condition_id=LongType(), params=StringType()),
    "session_reviews": _struct(
        review_id=LongType(), session_id=StringType(), looks_automated=BooleanType()
    ),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise `SchemaError` unless `actual_schema` has every declared column of `table` with the expected type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
