"""Console output for previews and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

PREVIEW_ROWS = 100
PREVIEW_WIDTH = 60


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> StreamingQuery | None:
    """Show the first rows of a DataFrame. For a stream, do so for each micro-batch and return the query."""
    if df.isStreaming:
        return df.writeStream.start(
            format="console", outputMode="update", numRows=num_rows
        )
    df.show(num_rows, truncate=PREVIEW_WIDTH)
    return None


def print_lines(df: DataFrame, template: str) -> None:
    """Print each row using a `str.format` template, fetching one partition at a time."""
    for row in df.toLocalIterator():
        print(template.format(**row.asDict()))
