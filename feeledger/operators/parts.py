"""Dealing the rows of a large table to tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: So many payments are summed up in one task without it using more than a few hundred megabytes.
TASK_ROWS = 2_500_000


def parts_for(table: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """How many parts ``table`` is to be dealt to, so that each has about ``task_rows`` rows at most.

    A larger table gets more parts, not larger ones, and a small one enough for every core.  Counting
    the rows of a stored table reads only the footers of its files.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // task_rows))
