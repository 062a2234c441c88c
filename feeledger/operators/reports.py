"""The fixed report catalogue: fifteen questions about sales, branches and payments.

Reports are unscoped: pass them the output of :func:`access.restrict_to_scope` to limit
them to one user.  Most reports have an equivalent SQL text beside them that states the same result
over the stored tables, for checking against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.functions.domains import is_open
from feeledger.operators.balances import LEDGER_SQL, paid_per_sale, with_balances
from feeledger.schema import LEDGER_COLUMNS, PAYMENT_COLUMNS, TOTAL

_LEDGER = f"({LEDGER_SQL})"

ALL_SALES_SQL = f"SELECT * FROM {_LEDGER} l"
ALL_BRANCHES_SQL = "SELECT branch_id, branch_name, branch_admin_name FROM branches"
ALL_PAYMENTS_SQL = "SELECT payment_id, sale_id, payment_date, amount_paid, payment_method FROM payment_splits"
OPEN_SALES_SQL = f"SELECT * FROM {_LEDGER} l WHERE lower(status) = 'open'"
TOTAL_GROSS_SQL = "SELECT CAST(SUM(gross_sales) AS DECIMAL(22,2)) AS total_gross_sales FROM customer_sales"
TOTAL_RECEIVED_SQL = (
    f"SELECT CAST(SUM(received_amount) AS DECIMAL(22,2)) AS total_received_amount FROM {_LEDGER} l"
)
TOTAL_PENDING_SQL = (
    f"SELECT CAST(SUM(gross_sales - received_amount) AS DECIMAL(22,2)) AS total_pending_amount FROM {_LEDGER} l"
)
# Mean in exact integer arithmetic (millionths of a rupee), rounded half-up to six places.
AVERAGE_GROSS_SQL = """
WITH t AS (SELECT CAST(SUM(gross_sales * 100) AS HUGEINT) * 10000 AS a, COUNT(gross_sales) AS b
           FROM customer_sales)
SELECT CASE WHEN b = 0 THEN NULL
            ELSE CAST(CAST(sign(a) * ((2 * abs(a) + b) // (2 * b)) AS DECIMAL(38,0))
                      * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(16,6)) END AS avg_gross_sales
FROM t
"""
HIGH_PENDING_SQL = f"SELECT * FROM {_LEDGER} l WHERE pending_amount > 5000"
TOP_SALES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY gross_sales DESC NULLS LAST, sale_id) AS INTEGER) AS rank, l.*
FROM {_LEDGER} l
ORDER BY gross_sales DESC NULLS LAST, sale_id
LIMIT 3
"""
TOP_BRANCH_SQL = """
SELECT branch_name, CAST(SUM(gross) AS DECIMAL(22,2)) AS total
FROM (SELECT branch_id, SUM(gross_sales) AS gross FROM customer_sales GROUP BY branch_id) s JOIN branches USING (branch_id)
GROUP BY branch_name ORDER BY total DESC NULLS LAST, branch_name LIMIT 1
"""


def all_sales(ledger: DataFrame) -> DataFrame:
    """Report 1: every sale with all ten ledger columns."""
    return ledger.select(*LEDGER_COLUMNS)


def all_branches(branches: DataFrame) -> DataFrame:
    """Report 2: every branch as stored, namesakes included."""
    return branches.select("branch_id", "branch_name", "branch_admin_name")


def all_payments(payments: DataFrame) -> DataFrame:
    """Report 3: every stored payment as stored."""
    return payments.select(*PAYMENT_COLUMNS)


def open_sales(ledger: DataFrame) -> DataFrame:
    """Report 4: sales whose status is open ignoring case, whatever they still owe."""
    return ledger.where(is_open("status")).select(*LEDGER_COLUMNS)


def total_gross(sales: DataFrame) -> DataFrame:
    """Report 5: total gross over all sales; null when no gross is known."""
    return sales.agg(F.sum("gross_sales").cast(TOTAL).alias("total_gross_sales"))


def total_received(ledger: DataFrame) -> DataFrame:
    """Report 6: total received over all sales."""
    return ledger.agg(F.sum("received_amount").cast(TOTAL).alias("total_received_amount"))


def total_pending(ledger: DataFrame) -> DataFrame:
    """Report 7: sum of per-sale pending amounts (sales with a null gross are skipped)."""
    return ledger.agg(F.sum("pending_amount").cast(TOTAL).alias("total_pending_amount"))


def average_gross(sales: DataFrame) -> DataFrame:
    """Report 8: mean of the known gross amounts, DECIMAL(16,6) rounded half-up."""
    return sales.agg(F.avg("gross_sales").cast("decimal(16,6)").alias("avg_gross_sales"))


def sales_with_branch(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Report 9: sale details with their branch's name; branchless sales drop out."""
    return sales.join(branches.select("branch_id", "branch_name"), "branch_id", "inner").select(
        "sale_id", "branch_name", "date", "name", "product_name", "gross_sales"
    )


def paid_per_sale_report(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Report 10: every sale with the total of its payments, null when it has none."""
    paid = paid_per_sale(payments, "total_paid_splits")
    return sales.select("sale_id", "name").join(paid, "sale_id", "left").select(
        "sale_id", "name", F.col("total_paid_splits").cast(TOTAL).alias("total_paid_splits")
    )


def gross_by_branch(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Report 11: total gross per exact branch name; namesake branches merge.

    Sales are summed per ``branch_id`` before the join, so only one row per branch and task
    is shuffled, however many sales there are.
    """
    per_branch = (
        sales.where(F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(F.sum("gross_sales").alias("total_sales"))
    )
    named = per_branch.join(branches.select("branch_id", "branch_name"), "branch_id", "inner")
    return named.groupBy("branch_name").agg(F.sum("total_sales").cast(TOTAL).alias("total_sales"))


def sale_payment_methods(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Report 12: each sale with every distinct payment method used to pay it."""
    methods = payments.where(F.col("sale_id").isNotNull()).select("sale_id", "payment_method").distinct()
    return methods.join(sales.select("sale_id", "name"), "sale_id", "inner").select(
        "sale_id", "name", "payment_method"
    )


def high_pending(ledger: DataFrame, threshold: float | int = 5000) -> DataFrame:
    """Report 13: sales whose pending amount is strictly above ``threshold``."""
    return ledger.where(F.col("pending_amount") > F.lit(threshold)).select(*LEDGER_COLUMNS)


def top_sales(ledger: DataFrame, k: int = 3) -> DataFrame:
    """Report 14: the ``k`` largest sales by gross, ties to the lower ``sale_id``, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a top-k (``TakeOrderedAndProject``): each task keeps its
    best ``k`` rows and no global sort of the ledger happens.
    """
    order = [F.col("gross_sales").desc_nulls_last(), F.col("sale_id").asc()]
    best = ledger.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *LEDGER_COLUMNS)


def top_sales_from_tables(sales: DataFrame, payments: DataFrame, k: int = 3) -> DataFrame:
    """Report 14 straight from the stored tables: the order uses stored columns only, so the
    ``k`` sales are picked first and only their payments are summed.

    The top-k of the sales table is a ``TakeOrderedAndProject``; the payments are semi-joined
    with those ``k`` ids (a tiny side), so no aggregation of the whole payment table and no
    shuffle of it happen, however large it is.
    """
    order = [F.col("gross_sales").desc_nulls_last(), F.col("sale_id").asc()]
    best = sales.orderBy(*order).limit(k)
    paid = paid_per_sale(payments.join(best.select("sale_id"), "sale_id", "left_semi"))
    return top_sales(with_balances(best, paid), k)


def top_branch(sales: DataFrame, branches: DataFrame, k: int = 1) -> DataFrame:
    """Report 15: the ``k`` branch names with the highest total gross."""
    totals = gross_by_branch(sales, branches).withColumnRenamed("total_sales", "total")
    return totals.orderBy(F.col("total").desc_nulls_last(), F.col("branch_name").asc()).limit(k)
