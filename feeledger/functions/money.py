"""Exact money arithmetic: half-up rounding to paise, range checks and the pending share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feeledger.schema import MAX_AMOUNT, MONEY


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def round_paise(column: Column | str) -> Column:
    """Round a decimal half-up to two places (``F.round`` is half-up on decimals)."""
    return F.round(_col(column), 2)


def exceeds_money_range(column: Column | str) -> Column:
    """True when the amount, rounded half-up to paise, does not fit DECIMAL(12,2)."""
    return F.abs(round_paise(column)) > F.lit(MAX_AMOUNT)


def to_money(column: Column | str, what: str) -> Column:
    """Cast to DECIMAL(12,2), failing the job instead of wrapping, nulling or rounding.

    The explicit check keeps the behaviour independent of the session's ANSI setting.
    """
    c = _col(column)
    return F.when(
        F.abs(c) > F.lit(MAX_AMOUNT),
        F.raise_error(F.concat(F.lit(f"{what} does not fit decimal(12,2): "), c.cast("string"))),
    ).otherwise(c.cast(MONEY))


def pending_pct(pending: Column | str, gross: Column | str) -> Column:
    """Pending as a percentage of gross, as a double; 0.0 unless gross is positive."""
    p, g = _col(pending), _col(gross)
    return (
        F.when(g > 0, p.cast("double") / g.cast("double") * F.lit(100.0))
        .otherwise(F.lit(0.0))
        .cast("double")
    )


def zero_if_null(column: Column | str, dtype: str = "decimal(22,2)") -> Column:
    """A sum that is 0.00 when there was nothing to add."""
    return F.coalesce(_col(column), F.lit(0).cast(dtype)).cast(dtype)
