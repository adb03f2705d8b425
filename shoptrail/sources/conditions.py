"""Report conditions: a JSON object with the keys `startDate`, `endDate` and `targetPageFlow`."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, get, lit, size, when

from shoptrail.functions.text import blank_to_null
from shoptrail.sources.actions import is_blank

_JSON_FIELD_NAMES = {
    "start_date": "startDate",
    "end_date": "endDate",
    "page_flow": "targetPageFlow",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class Conditions:
    """A set of report conditions. Missing or blank fields are None."""

    start_date: str | None = None
    end_date: str | None = None
    page_flow: str | None = None

    @classmethod
    def from_json(cls, text: str) -> Conditions:
        payload = json.loads(text, parse_int=str, parse_float=str)
        if not isinstance(payload, dict):
            raise ValueError("conditions must be a JSON object")
        values = {}
        for field, json_key in _JSON_FIELD_NAMES.items():
            value = payload.get(json_key)
            if value is not None and not isinstance(value, str):
                raise ValueError(f"{json_key} must be text")
            values[field] = None if is_blank(value) else value
        return cls(**values)

    def flow(self) -> list[int | None]:
        """Return the flow's page ids. Entries that are not canonical decimal ids become None and match no page."""
        if self.page_flow is None:
            raise ValueError("conditions lack a targetPageFlow")
        return [_parse_page_id(entry) for entry in self.page_flow.split(",")]


def _parse_page_id(entry: str) -> int | None:
    is_decimal = re.fullmatch("0|-?[1-9][0-9]{0,18}", entry)
    return int(entry) if is_decimal and -(2**63) <= int(entry) < 2**63 else None


def parse_saved_conditions(conditions_df: DataFrame) -> DataFrame:
    """Parse a table of conditions into `condition_id, readable, start_date, end_date, page_flow`."""
    fields_ddl = ", ".join(
        f"{json_key}: string" for json_key in _JSON_FIELD_NAMES.values()
    )
    # Wrap the object in an array so that trailing text causes a parse error instead of being ignored.
    json_array = concat(lit("["), "params", lit("]"))
    objects = F.from_json(
        json_array, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )
    is_single_object = col("params").rlike(r"(?s)\A\s*\{.*\}\s*\z") & (
        size(objects) == 1
    )
    return conditions_df.withColumn(
        "parsed", when(is_single_object, get(objects, 0))
    ).select(
        "condition_id",
        col("parsed").isNotNull().alias("readable"),
        *(
            blank_to_null(col("parsed")[json_key]).alias(field)
            for field, json_key in _JSON_FIELD_NAMES.items()
        ),
    )
