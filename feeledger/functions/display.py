"""Display strings for amounts and percentages, built from native Spark functions.

``format_number`` on a double rounds from the double's exact binary value, half-even on ties
of that value, which is how Python's ``format(x, ',.1f')`` rounds too.  On a decimal it
formats the exact decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE = "₹"


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def rupees(amount: Column | str) -> Column:
    """``₹1,234.50`` for an exact amount; a negative shows as ``₹-1,234.50``."""
    return F.concat(F.lit(RUPEE), F.format_number(_col(amount).cast("decimal(38,2)"), 2))


def percent_text(pct: Column | str) -> Column:
    """``63.2%``: one decimal, no thousands separator."""
    return F.concat(F.regexp_replace(F.format_number(_col(pct).cast("double"), 1), ",", ""), F.lit("%"))


def selector_label(sale_id: Column | str, name: Column | str, pending: Column | str) -> Column:
    """``ID 7 - Teriya Ranka - ₹5,000.0 Pending``; null when the name or amount is null."""
    return F.concat(
        F.lit("ID "),
        _col(sale_id).cast("string"),
        F.lit(" - "),
        _col(name),
        F.lit(" - "),
        F.lit(RUPEE),
        F.format_number(_col(pending).cast("double"), 1),
        F.lit(" Pending"),
    )
