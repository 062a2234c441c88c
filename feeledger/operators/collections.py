"""Collection and balance analysis over the ledger and the payment log.

Aggregations are written so that the rows crossing the network are partial sums: payments are
summed per sale (or per sale and channel) before they meet the sales table, which keeps a sale
with an outsized number of instalments from landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.functions.domains import canonical_method, canonical_product, is_open
from feeledger.functions.money import pending_pct, to_money, zero_if_null
from feeledger.operators.balances import LEDGER_SQL
from feeledger.schema import TOTAL

# Largest number of payments of one sale handled by one task when computing running
# balances: the order of a sale's payments is cut into runs of at most this many rows.
RUN_LENGTH = 1 << 20

BALANCE_FIGURES = ["gross_total", "received_total", "pending_total"]

_LEDGER = f"({LEDGER_SQL})"
_PCT = "CASE WHEN g > 0 THEN CAST(p AS DOUBLE) / CAST(g AS DOUBLE) * 100 ELSE 0.0 END"
_SUMS = """CAST(COALESCE(SUM(l.gross_sales), 0) AS DECIMAL(22,2)) AS g,
           CAST(COALESCE(SUM(l.received_amount), 0) AS DECIMAL(22,2)) AS r,
           CAST(COALESCE(SUM(l.pending_amount), 0) AS DECIMAL(22,2)) AS p"""
_PRODUCT = """CASE lower(product_name) WHEN 'ai' THEN 'AI' WHEN 'ds' THEN 'DS' WHEN 'da' THEN 'DA'
  WHEN 'ba' THEN 'BA' WHEN 'fsd' THEN 'FSD' WHEN 'sql' THEN 'SQL' WHEN 'ml' THEN 'ML' END"""
_METHOD = "CASE lower(payment_method) WHEN 'cash' THEN 'Cash' WHEN 'upi' THEN 'UPI' WHEN 'card' THEN 'Card' END"

# Figures per branch id, zeros for branches without sales.
BRANCH_BALANCES_SQL = f"""
SELECT branch_id, branch_name, sales_count, g AS gross_total, r AS received_total, p AS pending_total,
       {_PCT} AS pending_pct
FROM (SELECT b.branch_id, b.branch_name, COUNT(l.sale_id) AS sales_count, {_SUMS}
      FROM branches b LEFT JOIN {_LEDGER} l ON l.branch_id = b.branch_id
      GROUP BY b.branch_id, b.branch_name) t
"""

# Figures per canonical product.
PRODUCT_BALANCES_SQL = f"""
SELECT product_name, sales_count, g AS gross_total, r AS received_total, p AS pending_total, {_PCT} AS pending_pct
FROM (SELECT {_PRODUCT} AS product_name, COUNT(*) AS sales_count, {_SUMS} FROM {_LEDGER} l GROUP BY 1) t
"""

OVERPAID_SALES_SQL = f"""
SELECT sale_id, branch_id, status, gross_sales, received_amount,
       CAST(received_amount - gross_sales AS DECIMAL(12,2)) AS overpaid_by
FROM {_LEDGER} l WHERE pending_amount < 0
"""

FULLY_PAID_OPEN_SALES_SQL = f"""
SELECT sale_id, branch_id, gross_sales, received_amount, pending_amount
FROM {_LEDGER} l WHERE lower(status) = 'open' AND pending_amount <= 0
"""

UNPAID_SALES_SQL = """
SELECT sale_id, branch_id, date, gross_sales, status FROM customer_sales s
WHERE NOT EXISTS (SELECT 1 FROM payment_splits p WHERE p.sale_id = s.sale_id AND p.amount_paid IS NOT NULL)
"""

BACKDATED_PAYMENTS_SQL = """
SELECT p.payment_id, p.sale_id, p.payment_date, s.date AS sale_date,
       CAST(s.date - p.payment_date AS INTEGER) AS days_early
FROM payment_splits p JOIN customer_sales s ON p.sale_id = s.sale_id
WHERE p.payment_date < s.date
"""

MONTHLY_COLLECTIONS_SQL = f"""
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, {_METHOD} AS payment_method,
       COUNT(*) AS payments_count, CAST(SUM(amount_paid) AS DECIMAL(22,2)) AS amount_total
FROM payment_splits GROUP BY 1, 2
"""

MONTHLY_ENROLMENTS_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, branch_id,
       COUNT(*) AS sales_count, CAST(SUM(gross_sales) AS DECIMAL(22,2)) AS gross_total
FROM customer_sales GROUP BY 1, 2
"""

BRANCH_METHOD_MIX_SQL = f"""
SELECT s.branch_id, {_METHOD} AS payment_method, COUNT(*) AS payments_count,
       CAST(SUM(p.amount_paid) AS DECIMAL(22,2)) AS amount_total
FROM payment_splits p JOIN customer_sales s ON p.sale_id = s.sale_id
GROUP BY 1, 2
"""

PAYMENT_RUNNING_BALANCE_SQL = """
SELECT payment_id, sale_id, payment_date, amount_paid,
       CAST(received AS DECIMAL(22,2)) AS received_to_date,
       CAST(gross_sales - received AS DECIMAL(22,2)) AS pending_after
FROM (SELECT p.payment_id, p.sale_id, p.payment_date, p.amount_paid, s.gross_sales,
             COALESCE(SUM(p.amount_paid) OVER (PARTITION BY p.sale_id
                 ORDER BY p.payment_date ASC NULLS FIRST, p.payment_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS received
      FROM payment_splits p JOIN customer_sales s ON p.sale_id = s.sale_id) t
"""

TOP_PENDING_BY_BRANCH_SQL = f"""
SELECT branch_id, rank, sale_id, pending_amount
FROM (SELECT branch_id, sale_id, pending_amount,
             CAST(row_number() OVER (PARTITION BY branch_id ORDER BY pending_amount DESC, sale_id) AS INTEGER) AS rank
      FROM {_LEDGER} l WHERE branch_id IS NOT NULL AND pending_amount IS NOT NULL) t
WHERE rank <= 10
"""


def _ledger_sums() -> list:
    return [
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("gross_sales").alias("gross_total"),
        F.sum("received_amount").alias("received_total"),
        F.sum("pending_amount").alias("pending_total"),
    ]


def _finish_figures() -> list:
    return [
        *[zero_if_null(c).alias(c) for c in BALANCE_FIGURES],
        pending_pct(zero_if_null("pending_total"), zero_if_null("gross_total")).alias("pending_pct"),
    ]


def branch_balances(ledger: DataFrame, branches: DataFrame) -> DataFrame:
    """Gross, received, pending and pending share for every branch, by ``branch_id``.

    Branches without sales get zeros; sales without a known branch appear nowhere.
    """
    per_branch = ledger.where(F.col("branch_id").isNotNull()).groupBy("branch_id").agg(*_ledger_sums())
    joined = branches.select("branch_id", "branch_name").join(per_branch, "branch_id", "left")
    return joined.select(
        "branch_id",
        "branch_name",
        F.coalesce("sales_count", F.lit(0)).cast("bigint").alias("sales_count"),
        *_finish_figures(),
    )


def product_balances(ledger: DataFrame) -> DataFrame:
    """The same figures per canonical product; unknown and null products form one null group."""
    grouped = ledger.groupBy(canonical_product("product_name").alias("product_name")).agg(*_ledger_sums())
    return grouped.select("product_name", "sales_count", *_finish_figures())


def overpaid_sales(ledger: DataFrame) -> DataFrame:
    """Sales that have received more than their gross, with the excess."""
    return ledger.where(F.col("pending_amount") < 0).select(
        "sale_id",
        "branch_id",
        "status",
        "gross_sales",
        "received_amount",
        to_money(F.col("received_amount") - F.col("gross_sales"), "overpaid_by").alias("overpaid_by"),
    )


def fully_paid_open_sales(ledger: DataFrame) -> DataFrame:
    """Open sales that owe nothing more: nothing ever closes them."""
    owes_nothing = F.col("pending_amount").isNotNull() & (F.col("pending_amount") <= 0)
    return ledger.where(is_open("status") & owes_nothing).select(
        "sale_id", "branch_id", "gross_sales", "received_amount", "pending_amount"
    )


def unpaid_sales(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Sales without any payment carrying an amount.

    The paying sale ids are de-duplicated first (partial aggregation), so the anti-join never
    sees more than one row per sale from the payment side.
    """
    paying = (
        payments.where(F.col("sale_id").isNotNull() & F.col("amount_paid").isNotNull())
        .select("sale_id")
        .distinct()
    )
    return sales.join(paying, "sale_id", "left_anti").select(
        "sale_id", "branch_id", "date", "gross_sales", "status"
    )


def backdated_payments(payments: DataFrame, sales: DataFrame) -> DataFrame:
    """Payments dated before the joining date of the sale they pay.

    Distinct (sale, payment day) pairs are compared with the sales first, so a sale with a
    huge number of payments contributes one row per day; only the back-dated pairs are joined
    back to the payment rows.
    """
    dated = payments.where(F.col("payment_date").isNotNull() & F.col("sale_id").isNotNull())
    sale_dates = sales.where(F.col("date").isNotNull()).select("sale_id", F.col("date").alias("sale_date"))
    days = dated.select("sale_id", "payment_date").distinct()
    early = days.join(sale_dates, "sale_id", "inner").where(F.col("payment_date") < F.col("sale_date"))
    joined = dated.join(early, ["sale_id", "payment_date"], "inner")
    return joined.select(
        "payment_id",
        "sale_id",
        "payment_date",
        "sale_date",
        F.datediff("sale_date", "payment_date").cast("int").alias("days_early"),
    )


def _amount_figures() -> list:
    return [
        F.count(F.lit(1)).alias("payments_count"),
        F.sum("amount_paid").cast(TOTAL).alias("amount_total"),
    ]


def monthly_collections(payments: DataFrame) -> DataFrame:
    """Money collected per calendar month of payment and canonical channel."""
    return payments.groupBy(
        F.trunc("payment_date", "month").alias("month"),
        canonical_method("payment_method").alias("payment_method"),
    ).agg(*_amount_figures())


def monthly_enrolments(sales: DataFrame) -> DataFrame:
    """Sales made per calendar month of joining and stored ``branch_id``, with their gross."""
    return sales.groupBy(F.trunc("date", "month").alias("month"), "branch_id").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("gross_sales").cast(TOTAL).alias("gross_total"),
    )


def branch_method_mix(payments: DataFrame, sales: DataFrame) -> DataFrame:
    """Money collected per branch and canonical channel, through the sales paid.

    Payments are first reduced to one row per (sale, channel): count, sum and a count of
    non-null amounts (so an all-null group still sums to null).  Only those partial rows are
    joined to sales and regrouped by branch.
    """
    per_sale = (
        payments.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id", canonical_method("payment_method").alias("payment_method"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount_paid").alias("amount"),
        )
    )
    with_branch = per_sale.join(sales.select("sale_id", "branch_id"), "sale_id", "inner")
    return with_branch.groupBy("branch_id", "payment_method").agg(
        F.sum("n").cast("bigint").alias("payments_count"),
        F.sum("amount").cast(TOTAL).alias("amount_total"),
    )


def _running_columns(received, gross) -> list:
    return [
        "payment_id",
        "sale_id",
        "payment_date",
        "amount_paid",
        received.cast(TOTAL).alias("received_to_date"),
        (gross - received).cast(TOTAL).alias("pending_after"),
    ]


def payment_running_balance(payments: DataFrame, sales: DataFrame, run_length: int = RUN_LENGTH) -> DataFrame:
    """Statement of account: after each payment, what its sale has received and still owes.

    Order within a sale: payment date ascending with null dates first, then ``payment_id``.
    Payments are cut into runs keyed by (sale, payment day, ``payment_id // run_length``); each
    run is contiguous in that order and holds at most ``run_length`` payments, so a sale with very
    many is spread over many tasks.  A window inside each run gives the in-run sum; one row per
    run gets its offset from a window over the sale's runs; their sum is the balance.
    """
    day = F.coalesce(F.unix_date("payment_date").cast("bigint"), F.lit(-(1 << 40)).cast("bigint"))
    rows = payments.where(F.col("sale_id").isNotNull()).select(
        "payment_id",
        "sale_id",
        "payment_date",
        "amount_paid",
        day.alias("day_key"),
        F.floor(F.col("payment_id") / F.lit(run_length)).cast("bigint").alias("run_key"),
    )
    run_keys = ["sale_id", "day_key", "run_key"]
    in_run = Window.partitionBy(*run_keys).orderBy("payment_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = rows.groupBy(*run_keys).agg(F.sum("amount_paid").alias("run_total"))
    runs = runs.join(sales.select("sale_id", "gross_sales"), "sale_id", "inner")
    before = Window.partitionBy("sale_id").orderBy("day_key", "run_key").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("offset", F.coalesce(F.sum("run_total").over(before), F.lit(0)))
    rows = rows.withColumn("in_run", F.coalesce(F.sum("amount_paid").over(in_run), F.lit(0)))
    joined = rows.join(runs.select(*run_keys, "offset", "gross_sales"), run_keys, "inner")
    return joined.select(*_running_columns(F.col("offset") + F.col("in_run"), F.col("gross_sales")))


def top_pending_by_branch(ledger: DataFrame, k: int = 10) -> DataFrame:
    """For each branch, the ``k`` sales that still owe the most, ties to the lower ``sale_id``.

    ``row_number() <= k`` plans with a partial group limit before the shuffle, so each task
    sends at most ``k`` rows per branch, however large a branch is.
    """
    order = Window.partitionBy("branch_id").orderBy(F.col("pending_amount").desc(), F.col("sale_id").asc())
    candidates = ledger.where(F.col("branch_id").isNotNull() & F.col("pending_amount").isNotNull())
    ranked = candidates.select(
        "branch_id", "sale_id", "pending_amount", F.row_number().over(order).cast("int").alias("rank")
    )
    return ranked.where(F.col("rank") <= k).select("branch_id", "rank", "sale_id", "pending_amount")


def fee_quantiles_by_product(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the fee per canonical product.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it aggregates
    partially on the map side; its rank error is at most ``n / accuracy``.
    """
    known = sales.where(F.col("gross_sales").isNotNull()).select(
        canonical_product("product_name").alias("product_name"), "gross_sales"
    )
    grouped = known.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("gross_sales", [0.5, 0.9], accuracy).alias("q"),
    )
    return grouped.select(
        "product_name",
        "n",
        F.col("q")[0].cast("decimal(12,2)").alias("median_gross"),
        F.col("q")[1].cast("decimal(12,2)").alias("p90_gross"),
    )


# Age buckets of money still owed, by days from the joining date to the reporting day.
AGE_BUCKETS = [(0, 90, "0-90 days"), (91, 180, "91-180 days"), (181, 365, "181-365 days")]
OLDEST_BUCKET = "over 365 days"
UNDATED_BUCKET = "no date"


def _age_bucket(days: Column) -> Column:
    bucket = F.when(days.isNull(), F.lit(UNDATED_BUCKET))
    for low, high, label in AGE_BUCKETS:
        bucket = bucket.when(days.between(low, high), F.lit(label))
    return bucket.otherwise(F.lit(OLDEST_BUCKET))


def owing_on(sales: DataFrame, payments: DataFrame, day: dt.date) -> DataFrame:
    """Sales that had joined by ``day`` and still owed money then, with the date last paid.

    Payments after ``day`` or without a date do not count.  Payments are summed and dated per
    sale in one pass before they meet the sales.
    """
    paid = (
        payments.where((F.col("payment_date") <= F.lit(day)) & F.col("sale_id").isNotNull() & F.col("amount_paid").isNotNull())
        .groupBy("sale_id")
        .agg(F.sum("amount_paid").alias("paid"), F.max("payment_date").alias("last_payment_date"))
    )
    joined = sales.where(F.col("date").isNull() | (F.col("date") <= F.lit(day))).join(paid, "sale_id", "left")
    pending = (F.col("gross_sales") - zero_if_null("paid")).cast(TOTAL)
    return joined.select("sale_id", "branch_id", "date", pending.alias("pending_amount"), "last_payment_date").where("pending_amount > 0")


def receivables_ageing(sales: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Money owed on ``as_of`` per branch and age: the days from a sale's joining date, whatever its status."""
    days = F.datediff(F.lit(as_of), F.col("date"))
    return owing_on(sales, payments, as_of).groupBy("branch_id", _age_bucket(days).alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("pending_amount").cast(TOTAL).alias("pending_total"),
    )


def collection_rate_by_cohort(ledger: DataFrame) -> DataFrame:
    """How well each intake pays: per joining month, gross, received and the share collected.

    The share is taken over sales whose gross amount is known.
    """
    against_gross = F.when(F.col("gross_sales").isNotNull(), F.col("received_amount"))
    grouped = ledger.groupBy(F.trunc("date", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("gross_sales").alias("gross_total"),
        F.sum("received_amount").alias("received_total"),
        F.sum(against_gross).alias("received_of_gross"),
    )
    gross, received = zero_if_null("gross_total"), zero_if_null("received_total")
    return grouped.select(
        "cohort_month",
        "sales_count",
        gross.alias("gross_total"),
        received.alias("received_total"),
        pending_pct(zero_if_null("received_of_gross"), gross).alias("collected_pct"),
    )


# Sales owing money on 2027-12-31 with the date last paid.
OWING_ON_LAST_DAY_SQL = """
SELECT s.sale_id, s.branch_id, s.date, p.last_payment_date,
       CAST(s.gross_sales - COALESCE(p.paid, 0) AS DECIMAL(22,2)) AS pending_amount
FROM customer_sales s
LEFT JOIN (SELECT sale_id, SUM(amount_paid) AS paid, MAX(payment_date) AS last_payment_date FROM payment_splits
           WHERE payment_date <= DATE '2027-12-31' AND amount_paid IS NOT NULL GROUP BY sale_id) p ON s.sale_id = p.sale_id
WHERE (s.date IS NULL OR s.date <= DATE '2027-12-31') AND s.gross_sales - COALESCE(p.paid, 0) > 0
"""

# Money owed per branch and age on 2027-12-31.
RECEIVABLES_AGEING_SQL = f"""
SELECT branch_id, age_bucket, COUNT(*) AS sales_count, CAST(SUM(pending_amount) AS DECIMAL(22,2)) AS pending_total
FROM (SELECT branch_id, pending_amount,
             CASE WHEN date IS NULL THEN 'no date'
                  WHEN DATE '2027-12-31' - date <= 90 THEN '0-90 days'
                  WHEN DATE '2027-12-31' - date <= 180 THEN '91-180 days'
                  WHEN DATE '2027-12-31' - date <= 365 THEN '181-365 days'
                  ELSE 'over 365 days' END AS age_bucket
      FROM ({OWING_ON_LAST_DAY_SQL}) l) t
GROUP BY 1, 2
"""

# Gross, received and share collected per joining month.
COLLECTION_RATE_BY_COHORT_SQL = f"""
SELECT cohort_month, sales_count, g AS gross_total, r AS received_total,
       CASE WHEN g > 0 THEN CAST(k AS DOUBLE) / CAST(g AS DOUBLE) * 100 ELSE 0.0 END AS collected_pct
FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS cohort_month, COUNT(*) AS sales_count,
             CAST(COALESCE(SUM(gross_sales), 0) AS DECIMAL(22,2)) AS g,
             CAST(COALESCE(SUM(received_amount), 0) AS DECIMAL(22,2)) AS r,
             COALESCE(SUM(received_amount) FILTER (gross_sales IS NOT NULL), 0) AS k
      FROM {_LEDGER} l GROUP BY 1) t
"""


def stalled_collections(sales: DataFrame, payments: DataFrame, as_of: dt.date, days: int = 60) -> DataFrame:
    """Sales owing money on ``as_of`` whose last payment, or joining date when never paid, lies more
    than ``days`` days before it: the follow-up list for collections.

    Sales without any date to measure from are left out.
    """
    since = F.datediff(F.lit(as_of), F.coalesce(F.col("last_payment_date"), F.col("date")))
    owing = owing_on(sales, payments, as_of).withColumn("days_since", since.cast("int"))
    return owing.where(F.col("days_since") > F.lit(days)).select(
        "sale_id", "branch_id", "pending_amount", "last_payment_date", "days_since"
    )


# Sales owing money on 2027-12-31 with no payment in the 60 days before.
STALLED_COLLECTIONS_SQL = f"""
SELECT sale_id, branch_id, pending_amount, last_payment_date,
       CAST(DATE '2027-12-31' - COALESCE(last_payment_date, date) AS INTEGER) AS days_since
FROM ({OWING_ON_LAST_DAY_SQL}) l
WHERE DATE '2027-12-31' - COALESCE(last_payment_date, date) > 60
"""
