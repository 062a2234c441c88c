"""Each branch's own copy of its sales and payments.

The copies lie in one folder per branch, ``sales/branch=<id>`` and ``payments/branch=<id>``, so
access can be granted by folder.  An export replaces the folders of an earlier one, partition by
partition.  Sales are split by branch and, where a branch has many, over several files and tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions.money import zero_if_null
from feeledger.operators import balances
from feeledger.schema import LEDGER, LEDGER_COLUMNS, PAYMENT_COLUMNS, PAYMENTS
from feeledger.sources.store import exists, fresh_dir
from feeledger.sources.tables import Tables

# What each branch's copy holds: its sales, the payments of those sales, and what they received.
BRANCH_BOOKS_SQL = f"""
SELECT b.branch_id, COUNT(l.sale_id) AS sales_count, COALESCE(SUM(p.n), 0)::BIGINT AS payments_count,
       CAST(COALESCE(SUM(l.received_amount), 0) AS DECIMAL(22,2)) AS received_total
FROM branches b
LEFT JOIN ({balances.LEDGER_SQL}) l ON l.branch_id = b.branch_id
LEFT JOIN (SELECT sale_id, COUNT(*) AS n FROM payment_splits GROUP BY sale_id) p ON p.sale_id = l.sale_id
GROUP BY b.branch_id
"""


def _replace(rows: DataFrame, branches: DataFrame, columns: list[str], out_dir: str) -> None:
    """Write ``rows`` by their column ``branch``, replacing the copy of every one of ``branches``.

    Every copy also holds one row of nulls: a write replaces only partitions that it has rows for,
    and what a branch had before must go even when it has nothing now.
    """
    every = rows.select("branch", *columns).unionByName(branches, allowMissingColumns=True)
    every.hint("rebalance", F.col("branch")).write.partitionBy("branch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(out_dir)


def read_copies(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The copies of all branches, with the column ``branch``; ``table`` is ``sales`` or ``payments``."""
    schema, key = {"sales": (LEDGER, "sale_id"), "payments": (PAYMENTS, "payment_id")}[table]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    return spark.read.schema(f"{fields}, branch long").parquet(f"{out_dir.rstrip('/')}/{table}").where(F.col(key).isNotNull())


def export_books(branches: DataFrame, sales: DataFrame, payments: DataFrame, out_dir: str) -> DataFrame:
    """Copy each branch's sales, with balances, and their payments; returns what every copy holds.

    A sale belongs to the branch with its ``branch_id``; sales of no known branch go nowhere, and
    neither do payments of no exported sale.  A branch that is no longer in ``branches`` but was
    exported before loses its copy.
    """
    spark, out_dir = branches.sparkSession, out_dir.rstrip("/")
    current = branches.select(F.col("branch_id").alias("branch")).where("branch is not null").distinct()
    folders = current
    if exists(spark, f"{out_dir}/sales"):
        folders = current.unionByName(spark.read.schema("branch long").parquet(f"{out_dir}/sales").select("branch")).distinct().checkpoint()
    ledger = balances.build_ledger(sales, payments).withColumn("branch", F.col("branch_id")).join(current, "branch", "left_semi")
    _replace(ledger, folders, LEDGER_COLUMNS, f"{out_dir}/sales")

    owner = sales.select("sale_id", F.col("branch_id").alias("branch")).join(current, "branch", "left_semi")
    _replace(payments.select(*PAYMENT_COLUMNS).join(owner, "sale_id"), folders, PAYMENT_COLUMNS, f"{out_dir}/payments")

    sold = read_copies(spark, out_dir, "sales").groupBy("branch").agg(F.count("sale_id").alias("sales"), F.sum("received_amount").alias("received"))
    paid = read_copies(spark, out_dir, "payments").groupBy("branch").agg(F.count("payment_id").alias("payments"))
    held = current.join(sold, "branch", "left").join(paid, "branch", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return held.select(
        F.col("branch").alias("branch_id"),
        count("sales").alias("sales_count"),
        count("payments").alias("payments_count"),
        zero_if_null("received").alias("received_total"),
    )


def export_branch_books(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Give every branch its own copy of its sales and payments; returns what each copy holds."""
    t = Tables(spark, root)
    return export_books(t.branches, t.sales, t.payments, out_dir or fresh_dir(spark, "branch-books"))
