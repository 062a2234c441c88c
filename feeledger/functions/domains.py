"""Canonical spellings of the closed value domains, compared ignoring case but never trimmed.

Stored and typed values arrive in any case (``ds``, ``OPEN``, ``upi``).  A value is mapped to
its canonical spelling when it equals one ignoring case; anything else, including a value with
surrounding spaces, becomes null.  The mapping is a ``CASE`` over ``lower(c)`` and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feeledger.schema import PAYMENT_METHODS, PRODUCTS, ROLES, STATUSES


def canonical(column: Column | str, values: Iterable[str]) -> Column:
    """The member of ``values`` that ``column`` equals ignoring case, else null."""
    c = F.col(column) if isinstance(column, str) else column
    lowered = F.lower(c)
    result = None
    for value in values:
        test = lowered == F.lit(value.lower())
        result = F.when(test, F.lit(value)) if result is None else result.when(test, F.lit(value))
    return result.otherwise(F.lit(None).cast("string"))


def canonical_product(column: Column | str) -> Column:
    """Product in its upper-case spelling (``ds`` -> ``DS``), else null."""
    return canonical(column, PRODUCTS)


def canonical_status(column: Column | str) -> Column:
    """Status in its lower-case spelling (``Open`` -> ``open``), else null."""
    return canonical(column, STATUSES)


def canonical_method(column: Column | str) -> Column:
    """Payment channel as ``Cash``, ``UPI`` or ``Card``, else null."""
    return canonical(column, PAYMENT_METHODS)


def canonical_role(column: Column | str) -> Column:
    """Role as ``Super Admin`` or ``Admin``, else null."""
    return canonical(column, ROLES)


def is_open(column: Column | str) -> Column:
    """True when the status equals ``open`` ignoring case; false for null."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.lower(c) == F.lit("open"), F.lit(False))
