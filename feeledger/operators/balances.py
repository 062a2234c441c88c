"""What every sale has received and still owes.

Payments are the source of truth.  A sale's received amount is the sum of all its payments
(zero, negative, back-dated and double-entered ones included), recomputed from the payments
every time and never incremented; pending is gross minus received and may be negative or
null.  Status is carried as stored and never derived from the balance.

Plan shape: payments are aggregated per ``sale_id`` first (partial aggregation on the map
side, so a sale with millions of instalments costs one row per task before the shuffle), then
left-joined to sales.  Catalyst never moves an aggregate below a join on its own, so the
aggregate-first order is written out here.  When a query uses no balance column, Catalyst
drops the join to the per-sale aggregate entirely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.functions.money import to_money, zero_if_null
from feeledger.schema import LEDGER_COLUMNS, TOTAL

# The ledger as plain SQL over the stored tables, for checking with another engine.
LEDGER_SQL = """
SELECT s.sale_id, s.branch_id, s.date, s.name, s.mobile_number, s.product_name, s.gross_sales,
       CAST(COALESCE(p.paid, 0) AS DECIMAL(12,2)) AS received_amount,
       CAST(s.gross_sales - COALESCE(p.paid, 0) AS DECIMAL(12,2)) AS pending_amount,
       s.status
FROM customer_sales s
LEFT JOIN (SELECT sale_id, SUM(amount_paid) AS paid FROM payment_splits
           WHERE sale_id IS NOT NULL GROUP BY sale_id) p
  ON s.sale_id = p.sale_id
"""

# Balances counting payments dated on or before the last day of the default period.
BALANCES_AS_OF_SQL = """
SELECT s.sale_id, CAST(COALESCE(p.paid, 0) AS DECIMAL(22,2)) AS received_as_of,
       CAST(s.gross_sales - COALESCE(p.paid, 0) AS DECIMAL(22,2)) AS pending_as_of
FROM customer_sales s
LEFT JOIN (SELECT sale_id, SUM(amount_paid) AS paid FROM payment_splits
           WHERE payment_date <= DATE '2027-12-31' GROUP BY sale_id) p
  ON s.sale_id = p.sale_id
"""

# The ledger over the stored payments plus every distinct feed payment not stored yet.
LEDGER_WITH_FEED_SQL = LEDGER_SQL.replace(
    "FROM payment_splits",
    """FROM (SELECT sale_id, amount_paid FROM payment_splits
                 UNION ALL
                 SELECT sale_id, amount_paid FROM
                   (SELECT DISTINCT payment_id, sale_id, amount_paid FROM payment_feed) f
                 WHERE payment_id NOT IN (SELECT payment_id FROM payment_splits)) all_payments""",
)


def paid_per_sale(payments: DataFrame, alias: str = "paid") -> DataFrame:
    """``sale_id`` and the exact sum of its non-null amounts (null when all are null)."""
    return (
        payments.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(F.sum("amount_paid").alias(alias))
    )


def pending_column(gross: Column | str = "gross_sales", received: Column | str = "received_amount") -> Column:
    """Gross minus received as DECIMAL(12,2); null when gross is null, never clamped."""
    g = F.col(gross) if isinstance(gross, str) else gross
    r = F.col(received) if isinstance(received, str) else received
    return to_money(g - r, "pending_amount")


def with_received_amount(sales: DataFrame, paid: DataFrame) -> DataFrame:
    """Attach ``received_amount`` from a per-sale paid total: 0.00 when the sale has none."""
    received = to_money(F.coalesce(F.col("paid"), F.lit(0)), "received_amount")
    return sales.join(paid, "sale_id", "left").withColumn("received_amount", received).drop("paid")


def with_pending_amount(df: DataFrame) -> DataFrame:
    """Attach ``pending_amount`` = gross minus received (null with a null gross, never clamped)."""
    return df.withColumn("pending_amount", pending_column())


def with_balances(sales: DataFrame, paid: DataFrame) -> DataFrame:
    """The ledger columns of ``sales`` given a per-sale paid total."""
    return with_pending_amount(with_received_amount(sales, paid)).select(*LEDGER_COLUMNS)


def build_ledger(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Every sale with its eight stored columns plus received and pending amounts.

    A received total outside DECIMAL(12,2) fails the job rather than wrapping or nulling.
    """
    return with_balances(sales, paid_per_sale(payments))


def refresh_balances(sales: DataFrame, payments: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """The ledger after new sales and payments, with the number of payments behind each balance.

    ``previous`` is an earlier result.  A sale that it holds over as many payments as there are
    now keeps what it had received; any other sale, new ones included, gets it from all of its
    payments.  All other columns are those that the sale has now.  So it does not matter in which
    order sales and payments came, or whether an earlier refresh failed.  Payments are summed and
    counted per sale before they meet anything else, and payments with a null or unknown sale
    change nothing.
    """
    counted = (
        payments.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(F.sum("amount_paid").alias("paid"), F.count(F.lit(1)).alias("n"))
    )
    joined = sales.join(counted, "sale_id", "left").withColumn("payments_count", F.coalesce("n", F.lit(0)).cast("bigint"))
    received = to_money(F.coalesce("paid", F.lit(0)), "received_amount")
    if previous is not None:
        kept = previous.select("sale_id", F.col("received_amount").alias("kept"), F.col("payments_count").alias("kept_count"))
        joined = joined.join(kept, "sale_id", "left")
        received = F.when(F.col("kept_count") == F.col("payments_count"), F.col("kept")).otherwise(received)
    return with_pending_amount(joined.withColumn("received_amount", received)).select(*LEDGER_COLUMNS, "payments_count")


def balances_as_of(sales: DataFrame, payments: DataFrame, day: dt.date) -> DataFrame:
    """Each sale's received and pending amounts counting only payments dated on or before ``day``.

    Payments without a date never count.  Amounts stay exact at DECIMAL(22,2).
    """
    counted = payments.where(F.col("payment_date") <= F.lit(day))
    paid = paid_per_sale(counted, "received_as_of")
    return (
        sales.select("sale_id", "gross_sales")
        .join(paid, "sale_id", "left")
        .select(
            "sale_id",
            zero_if_null("received_as_of").alias("received_as_of"),
            (F.col("gross_sales") - zero_if_null("received_as_of")).cast(TOTAL).alias("pending_as_of"),
        )
    )
