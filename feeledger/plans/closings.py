"""Dated versions of the ledger, one for each day that payments arrived.

The opening version covers the stored payments and holds every sale.  Every arrival day of the feed adds
a version, made from the one before it, that holds only the sales paid on that day.  A day's ledger is the
opening one with the newest balance that each sale has by then, so days cost what was paid on them.
Versions are numbered by their date, never change, and are resumed after the last complete one.
What arrives later belongs to a later day, so a closed day stays closed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from feeledger.functions.money import to_money
from feeledger.operators import balances
from feeledger.operators.keys import stored_matches, without_stored
from feeledger.schema import LEDGER, LEDGER_COLUMNS, MONEY, TOTAL
from feeledger.sources.store import completed_versions, fresh_dir, read_version, version_path, write_version
from feeledger.sources.tables import Tables

OPENING, _FIRST_DAY = 0, dt.date(1970, 1, 1)
#: A sale paid on a day: its balances at the close, and ``paid``, by which they changed.
CHANGES = StructType(
    [
        StructField("sale_id", LongType()),
        StructField("branch_id", LongType()),
        StructField("received_amount", MONEY),
        StructField("pending_amount", MONEY),
        StructField("paid", TOTAL),
    ]
)


def version_of(day: dt.date) -> int:
    return (day - _FIRST_DAY).days


def arrived_sums(feed: DataFrame, payments: DataFrame) -> DataFrame:
    """(arrival_day, sale_id, paid): what each sale got on each arrival day, every new payment once."""
    fresh = without_stored(feed.dropDuplicates(["payment_id"]), payments, "payment_id")
    return fresh.groupBy(F.to_date("arrived_at").alias("arrival_day"), "sale_id").agg(F.sum("amount_paid").alias("paid"))


def arrival_days(feed: DataFrame) -> list[dt.date]:
    return [r.day for r in feed.select(F.to_date("arrived_at").alias("day")).distinct().orderBy("day").collect()]


def _changes_dir(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/changes"


def _changes(spark: SparkSession, store_dir: str, versions: list[int]) -> DataFrame:
    """The changes of the given days, with their version ``v``."""
    schema, folder = StructType([*CHANGES.fields, StructField("v", IntegerType())]), _changes_dir(store_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*[version_path(folder, v) for v in versions])


def _newest(changes: DataFrame) -> DataFrame:
    """(sale_id, newest): what each sale had received after its last change."""
    return changes.groupBy("sale_id").agg(F.max_by("received_amount", "v").alias("newest"))


def _arrived(sales: DataFrame, payments: DataFrame, feed: DataFrame, opening: DataFrame) -> DataFrame:
    """What known sales got on each arrival day, beside their opening balance, stored by day."""
    opened = opening.select("sale_id", "branch_id", "gross_sales", F.col("received_amount").alias("opened"))
    paid = arrived_sums(feed, payments).where("paid != 0").join(opened, "sale_id")
    paid.hint("rebalance", F.col("arrival_day")).write.partitionBy("arrival_day").parquet(folder := fresh_dir(sales.sparkSession, "arrived"))
    return sales.sparkSession.read.schema(paid.schema).parquet(folder)


def _close_day(arrived: DataFrame, store_dir: str, version: int) -> None:
    """Write the balances of the sales paid on a day, worked out from the versions before it."""
    spark = arrived.sparkSession
    earlier = [v for v in completed_versions(spark, _changes_dir(store_dir)) if v < version]
    before = _newest(stored_matches(_changes(spark, store_dir, earlier), arrived, "sale_id"))
    received = to_money(F.coalesce("newest", "opened") + F.col("paid"), "received_amount")
    rows = arrived.join(before, "sale_id", "left").withColumn("received_amount", received)
    write_version(balances.with_pending_amount(rows).select(*CHANGES.fieldNames()), _changes_dir(store_dir), version)


def close_days(sales: DataFrame, payments: DataFrame, feed: DataFrame, store_dir: str) -> DataFrame:
    """Write the ledger at the close of every arrival day; returns each branch's balances then.

    A branch is listed for every day, also one without payments; sales without a branch are one group.
    Payments of a null or unknown sale change nothing.
    """
    spark = sales.sparkSession
    write_version(balances.build_ledger(sales, payments), store_dir, OPENING)
    opening = read_version(spark, store_dir, OPENING, LEDGER)
    days = arrival_days(feed)
    if not days:
        return spark.createDataFrame([], "arrival_day date, branch_id long, received_total decimal(22,2), pending_total decimal(22,2)")
    closed = completed_versions(spark, _changes_dir(store_dir))
    if to_close := [day for day in days if version_of(day) not in closed]:
        arrived = _arrived(sales, payments, feed, opening)
        for day in to_close:
            _close_day(arrived.where(F.col("arrival_day") == F.lit(day)), store_dir, version_of(day))
    return _branch_totals(opening, _changes(spark, store_dir, [version_of(day) for day in days]), days)


def _branch_totals(opening: DataFrame, changes: DataFrame, days: list[dt.date]) -> DataFrame:
    """Each branch's balances at the close of every day: the opening ones and all changes up to it."""
    opened = opening.groupBy("branch_id").agg(F.sum("received_amount").alias("received"), F.sum("pending_amount").alias("pending"))
    daily = changes.groupBy(F.date_add(F.lit(_FIRST_DAY), F.col("v")).alias("day"), F.col("branch_id").alias("branch")).agg(
        F.sum("paid").alias("paid"), F.sum(F.when(F.col("pending_amount").isNotNull(), F.col("paid"))).alias("settled")
    )
    every = opened.withColumn("arrival_day", F.explode(F.lit(days)))
    every = every.join(daily, (F.col("arrival_day") == F.col("day")) & F.col("branch_id").eqNullSafe(F.col("branch")), "left")
    so_far = Window.partitionBy("branch_id").orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, 0)
    return every.select(
        "arrival_day",
        "branch_id",
        (F.col("received") + F.sum(F.coalesce("paid", F.lit(0))).over(so_far)).cast(TOTAL).alias("received_total"),
        (F.col("pending") - F.sum(F.coalesce("settled", F.lit(0))).over(so_far)).cast(TOTAL).alias("pending_total"),
    )


def ledger_on(spark: SparkSession, store_dir: str, day: dt.date) -> DataFrame:
    """The ledger at the close of an arrival day."""
    version = version_of(day)
    earlier = [v for v in completed_versions(spark, _changes_dir(store_dir)) if v < version]
    newest = _newest(_changes(spark, store_dir, [*earlier, version]))
    rows = read_version(spark, store_dir, OPENING, LEDGER).join(newest, "sale_id", "left")
    return balances.with_pending_amount(rows.withColumn("received_amount", F.coalesce("newest", "received_amount"))).select(*LEDGER_COLUMNS)


def daily_branch_closing(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Close the books once per arrival day of the feed: each branch's received and pending totals."""
    t = Tables(spark, root)
    return close_days(t.sales, t.payments, t.feed, store_dir or fresh_dir(spark, "closings"))


# ---- history --------------------------------------------------------------------------------


def balance_history(sales: DataFrame, payments: DataFrame, feed: DataFrame) -> DataFrame:
    """Every balance a sale has had, with the arrival days from which and until which it held.

    ``valid_from`` is null for the opening balance and ``valid_to`` while a balance is current.  A day
    on which payments cancel out starts no new row.  Only days on which a sale was paid are looked at,
    so the work does not grow with the number of days.
    """
    opening = balances.build_ledger(sales, payments).select("sale_id", "gross_sales", F.lit(None).cast("date").alias("valid_from"), F.col("received_amount").alias("paid"))
    changes = arrived_sums(feed, payments).where("paid != 0").join(sales.select("sale_id", "gross_sales"), "sale_id")
    rows = opening.unionByName(changes.withColumnRenamed("arrival_day", "valid_from"))
    in_order = Window.partitionBy("sale_id").orderBy(F.col("valid_from").asc_nulls_first())
    received = F.sum("paid").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("valid_to", F.lead("valid_from").over(in_order)).withColumn("received_amount", to_money(received, "received_amount"))
    return balances.with_pending_amount(rows).select("sale_id", "valid_from", "valid_to", "received_amount", "pending_amount")


def _held(day: Column, before: bool = False) -> Column:
    """Whether a balance held at the close of ``day``, or just before that day."""
    began, ended = (F.col("valid_from") < day, F.col("valid_to") >= day) if before else (F.col("valid_from") <= day, F.col("valid_to") > day)
    return (F.col("valid_from").isNull() | began) & (F.col("valid_to").isNull() | ended)


def balances_on(history: DataFrame, day: dt.date) -> DataFrame:
    """Every sale's balances at the close of ``day``."""
    return history.where(_held(F.lit(day))).select("sale_id", "received_amount", "pending_amount")


def owed_before(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Each feed payment of a known sale with what the sale had received and owed before its arrival day."""
    own = feed.dropDuplicates(["payment_id"]).withColumn("arrival_day", F.to_date("arrived_at"))
    return own.join(history, "sale_id").where(_held(F.col("arrival_day"), before=True)).drop("arrival_day", "valid_from", "valid_to")


def sale_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every balance that a sale has had as a table, and return it as written."""
    t, out_dir = Tables(spark, root), out_dir or fresh_dir(spark, "history")
    history = balance_history(t.sales, t.payments, t.feed)
    history.write.parquet(out_dir)
    return spark.read.schema(history.schema).parquet(out_dir)


# Closing balances per arrival day and branch, every day worked out by itself.
DAILY_BRANCH_CLOSING_SQL = """
WITH fed AS (
  SELECT DISTINCT payment_id, sale_id, amount_paid, CAST(arrived_at AS DATE) AS arrival_day
  FROM payment_feed WHERE payment_id NOT IN (SELECT payment_id FROM payment_splits)),
days AS (SELECT DISTINCT CAST(arrived_at AS DATE) AS arrival_day FROM payment_feed),
paid AS (
  SELECT d.arrival_day, f.sale_id, SUM(f.amount_paid) AS amount
  FROM days d JOIN fed f ON f.arrival_day <= d.arrival_day GROUP BY ALL),
opening AS (SELECT sale_id, SUM(amount_paid) AS amount FROM payment_splits GROUP BY sale_id)
SELECT d.arrival_day, s.branch_id,
  CAST(SUM(COALESCE(o.amount, 0) + COALESCE(p.amount, 0)) AS DECIMAL(22,2)) AS received_total,
  CAST(SUM(s.gross_sales - COALESCE(o.amount, 0) - COALESCE(p.amount, 0)) AS DECIMAL(22,2)) AS pending_total
FROM days d CROSS JOIN customer_sales s
LEFT JOIN opening o ON o.sale_id = s.sale_id
LEFT JOIN paid p ON p.sale_id = s.sale_id AND p.arrival_day = d.arrival_day
GROUP BY ALL
"""

# Runs of equal balances over the closing versions, each version worked out by itself.
SALE_HISTORY_SQL = """
WITH fed AS (
  SELECT DISTINCT payment_id, sale_id, amount_paid, CAST(arrived_at AS DATE) AS day
  FROM payment_feed WHERE payment_id NOT IN (SELECT payment_id FROM payment_splits)),
days AS (SELECT DISTINCT CAST(arrived_at AS DATE) AS day FROM payment_feed UNION ALL SELECT DATE '0001-01-01'),
daily AS (SELECT sale_id, day, SUM(amount_paid) AS amount FROM fed GROUP BY ALL),
opening AS (SELECT sale_id, SUM(amount_paid) AS amount FROM payment_splits GROUP BY sale_id),
versions AS (
  SELECT s.sale_id, s.gross_sales, d.day,
    COALESCE(o.amount, 0) + SUM(COALESCE(p.amount, 0)) OVER (PARTITION BY s.sale_id ORDER BY d.day) AS received
  FROM customer_sales s CROSS JOIN days d
  LEFT JOIN opening o ON o.sale_id = s.sale_id
  LEFT JOIN daily p ON p.sale_id = s.sale_id AND p.day = d.day),
starts AS (
  SELECT *, lag(received) OVER (PARTITION BY sale_id ORDER BY day) IS DISTINCT FROM received AS starts FROM versions)
SELECT sale_id, NULLIF(day, DATE '0001-01-01') AS valid_from, lead(day) OVER (PARTITION BY sale_id ORDER BY day) AS valid_to,
  CAST(received AS DECIMAL(12,2)) AS received_amount, CAST(gross_sales - received AS DECIMAL(12,2)) AS pending_amount
FROM starts WHERE starts
"""
