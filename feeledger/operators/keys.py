"""Key lookups of a small frame against a large stored table.

A left anti- or semi-join can only broadcast its right side, so checking a small batch
against a huge table would shuffle the huge table.  Turning the question around keeps the
huge table in place: the stored keys are semi-joined with the batch's distinct keys (a small
right side that AQE broadcasts when its measured size allows), which scans the stored column
once, and only the few stored keys that match ever meet the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored_matches(stored: DataFrame, probe: DataFrame, key: str) -> DataFrame:
    """Rows of ``stored`` whose ``key`` occurs among the non-null keys of ``probe``."""
    wanted = probe.select(key).where(F.col(key).isNotNull()).distinct()
    return stored.join(wanted, key, "left_semi")


def without_stored(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of a small ``rows`` frame whose ``key`` does not occur in the large ``stored``."""
    known = stored_matches(stored.select(key), rows, key).distinct()
    return rows.join(known, key, "left_anti")
