"""Runnable streaming jobs: consume the payment feed under ``root`` and return the outcome.

Each job reads the feed files as a stream, processes everything available (``availableNow``)
and returns its maintained result.  Given the same ``work_dir`` a later run resumes from the
checkpoint in it, consuming only files that arrived since.  ``max_files_per_trigger`` bounds
the size of each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeledger.operators import balances
from feeledger.sources.store import fresh_dir
from feeledger.sources.tables import Tables
from feeledger.streaming import feed


def _work(spark: SparkSession, work_dir: str | None, job: str) -> str:
    return (work_dir or fresh_dir(spark, job)).rstrip("/")


def stream_balances(
    spark: SparkSession, root: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sale balances kept current from the feed; returns the newest ledger."""
    t = Tables(spark, root)
    work = _work(spark, work_dir, "stream-balances")
    stream = feed.read_feed_stream(spark, t.feed_files(), max_files_per_trigger)
    query = feed.stream_balances(spark, stream, t.sales, t.payments, work, f"{work}/checkpoint")
    query.awaitTermination()
    return feed.current_ledger(spark, work, t.sales, t.payments)


def stream_branch_collections(
    spark: SparkSession, root: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running feed collections per branch; returns the newest totals."""
    t = Tables(spark, root)
    work = _work(spark, work_dir, "stream-branch-collections")
    stream = feed.read_feed_stream(spark, t.feed_files(), max_files_per_trigger)
    query = feed.stream_branch_collections(spark, stream, t.sales, work, f"{work}/checkpoint")
    query.awaitTermination()
    return feed.current_totals(spark, work, feed.BRANCH_TOTALS)


def feed_daily_totals(
    spark: SparkSession, root: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Feed payments per arrival day and channel; returns the newest totals."""
    t = Tables(spark, root)
    work = _work(spark, work_dir, "feed-daily-totals")
    stream = feed.read_feed_stream(spark, t.feed_files(), max_files_per_trigger)
    query = feed.feed_daily_totals(spark, stream, work, f"{work}/checkpoint")
    query.awaitTermination()
    return feed.current_totals(spark, work, feed.DAILY_TOTALS)


def settled_sales(
    spark: SparkSession, root: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sales that the feed has paid off, each once, with the day and what they had received by then."""
    t = Tables(spark, root)
    work = _work(spark, work_dir, "settled-sales")
    stream = feed.read_feed_stream(spark, t.feed_files(), max_files_per_trigger)
    query = feed.track_sale_days(spark, stream, t.payments, work, f"{work}/checkpoint")
    query.awaitTermination()
    return feed.settled_sales(balances.build_ledger(t.sales, t.payments), feed.current_totals(spark, work, feed.SALE_DAYS))


# First arrival day at whose close a sale that owed money before the feed owes none.
SETTLED_SALES_SQL = f"""
WITH fed AS (
  SELECT DISTINCT payment_id, sale_id, amount_paid, CAST(arrived_at AS DATE) AS day
  FROM payment_feed WHERE payment_id NOT IN (SELECT payment_id FROM payment_splits)),
closes AS (
  SELECT l.sale_id, l.gross_sales, f.day, l.received_amount + (
    SELECT COALESCE(SUM(g.amount_paid), 0) FROM fed g WHERE g.sale_id = l.sale_id AND g.day <= f.day) AS received
  FROM ({balances.LEDGER_SQL}) l JOIN (SELECT DISTINCT sale_id, day FROM fed) f ON f.sale_id = l.sale_id
  WHERE l.pending_amount > 0)
SELECT sale_id, MIN(day) AS settled_on, CAST(arg_min(received, day) AS DECIMAL(12,2)) AS received_amount
FROM closes WHERE received >= gross_sales GROUP BY sale_id
"""

# Running feed totals per branch of the paid sale, each payment_id once.
STREAM_BRANCH_COLLECTIONS_SQL = """
SELECT s.branch_id, COUNT(*) AS payments_count, CAST(SUM(f.amount_paid) AS DECIMAL(22,2)) AS amount_total
FROM (SELECT DISTINCT payment_id, sale_id, amount_paid FROM payment_feed) f
JOIN customer_sales s ON f.sale_id = s.sale_id
GROUP BY s.branch_id
"""

# Feed payments per arrival day and canonical channel, each payment_id once.
FEED_DAILY_TOTALS_SQL = """
SELECT CAST(arrived_at AS DATE) AS arrival_day,
       CASE lower(payment_method) WHEN 'cash' THEN 'Cash' WHEN 'upi' THEN 'UPI' WHEN 'card' THEN 'Card' END
         AS payment_method,
       COUNT(*) AS payments_count, CAST(SUM(amount_paid) AS DECIMAL(22,2)) AS amount_total
FROM (SELECT DISTINCT payment_id, payment_method, amount_paid, arrived_at FROM payment_feed) f
GROUP BY 1, 2
"""
