"""Dealing the rows of large tables to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks share ``rows``; for a stored table the count comes from its files' footers."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, 1 + rows.count() // ROWS_PER_TASK)
