"""Column expressions that derive segment labels from account attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, trim, when

UNKNOWN = "unknown"


def segment_label(column: Column | str) -> Column:
    """Trim and lowercase a string, returning "unknown" if the result is null or empty."""
    return coalesce(nullif(lower(trim(column)), lit("")), lit(UNKNOWN))


def age_group(age: Column) -> Column:
    """Bucket an age into a decade label such as "30", or "unknown" if it is not between 1 and 119."""
    return when(age.between(1, 119), (age - age % 10).cast("string")).otherwise(UNKNOWN)
