"""Post a business day, and publish its reports.

What came in since the last posting becomes part of the books in one go: the payment feed, then the
submitted sales, then the submitted payments, each checked against what the earlier ones left.  A
store keeps what postings added to the stored tables::

    postings/<id>/feed_payments      payments taken from the feed
    postings/<id>/sale_outcomes      every submitted sale, entered or refused with its reason
    postings/<id>/payment_outcomes   every submitted payment, likewise
    postings/<id>/ledger             the ledger over everything posted so far
    posted                           the record of complete postings, written last

Readers go by the record alone, so they see a posting as a whole or not at all.  Every step is
written once.  A posting that was stopped is resumed by running it again: it keeps the steps that
were completed, and one whose id is in the record already changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from feeledger.operators import access, balances, dashboard, entry, reports
from feeledger.plans import jobs
from feeledger.schema import ENTRY_DAY, HEAD_OFFICE, LEDGER, PAYMENT_COLUMNS, PAYMENTS, SALE_COLUMNS, SALES
from feeledger.sources.store import fresh_dir, latest_version, read_latest, read_version, version_path, write_next_version
from feeledger.sources.tables import Tables

POSTING_DAY = dt.date(2028, 1, 31)

_OUTCOME = [StructField("row_no", LongType()), StructField("reason", StringType())]
SALE_OUTCOMES = StructType(_OUTCOME + SALES.fields)
PAYMENT_OUTCOMES = StructType(_OUTCOME + PAYMENTS.fields)
POSTED = StructType([StructField("postings", ArrayType(StringType()))])

CONTROL = StructType(
    [StructField("report_no", IntegerType()), StructField("rows_count", LongType()), StructField("control_total", DecimalType(28, 6))]
)


def _once(spark: SparkSession, rows: Callable[[], DataFrame], step_dir: str, schema: StructType) -> DataFrame:
    """What a step wrote, now or when it was first completed; an unfinished attempt is passed over."""
    if latest_version(spark, step_dir) is None:
        write_next_version(rows(), step_dir)
    return read_latest(spark, step_dir, schema)


class Books:
    """The stored tables with everything that complete postings added, as of when this was made."""

    def __init__(self, tables: Tables, store_dir: str):
        self.tables, self.spark, self.store = tables, tables.spark, store_dir.rstrip("/")
        record = read_latest(self.spark, f"{self.store}/posted", POSTED).first()
        self.postings: list[str] = record.postings if record else []

    def _added(self, step: str, schema: StructType) -> DataFrame:
        """What a step wrote in all postings, read as one table."""
        steps = [f"{self.store}/postings/{p}/{step}" for p in self.postings]
        paths = [version_path(s, latest_version(self.spark, s)) for s in steps]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    @property
    def sales(self) -> DataFrame:
        entered = entry.accepted_sales(self._added("sale_outcomes", SALE_OUTCOMES))
        return self.tables.sales.select(*SALE_COLUMNS).unionByName(entered)

    @property
    def payments(self) -> DataFrame:
        entered = entry.accepted_payments(self._added("payment_outcomes", PAYMENT_OUTCOMES))
        fed = self._added("feed_payments", PAYMENTS)
        return self.tables.payments.select(*PAYMENT_COLUMNS).unionByName(fed).unionByName(entered)

    @property
    def ledger(self) -> DataFrame:
        """The ledger that the last posting published, or that of the stored tables before any."""
        if not self.postings:
            return balances.build_ledger(self.tables.sales, self.tables.payments)
        return read_latest(self.spark, f"{self.store}/postings/{self.postings[-1]}/ledger", LEDGER)

    def refused(self, posting: str) -> tuple[DataFrame, DataFrame]:
        """The submitted sales and payments that a posting refused, as row number and reason."""
        at = f"{self.store}/postings/{posting}"
        outcomes = (read_latest(self.spark, f"{at}/{s}", t) for s, t in (("sale_outcomes", SALE_OUTCOMES), ("payment_outcomes", PAYMENT_OUTCOMES)))
        sales, payments = (o.where("reason is not null").select("row_no", "reason") for o in outcomes)
        return sales, payments


def post(tables: Tables, store_dir: str, posting: str, user_id: int = HEAD_OFFICE, as_of: dt.date = POSTING_DAY) -> Books:
    """Post what ``tables`` brings in, under the id ``posting``; returns the books after it.

    Batches are entered for the user's scope.  For a user who sees nothing only the feed counts.
    """
    spark, books = tables.spark, Books(tables, store_dir)
    if posting in books.postings:
        return books
    at, scope = f"{books.store}/postings/{posting}", access.scope_of(tables.users, user_id)

    fed = _once(spark, lambda: jobs.new_feed_payments(tables.feed, books.payments), f"{at}/feed_payments", PAYMENTS)
    payments = books.payments.unionByName(fed)
    sold = _once(
        spark,
        lambda: entry.sale_outcomes(tables.sale_batch, books.sales, tables.branches, scope, as_of),
        f"{at}/sale_outcomes",
        SALE_OUTCOMES,
    )
    sales = books.sales.unionByName(entry.accepted_sales(sold))
    paid = _once(
        spark,
        lambda: entry.payment_outcomes(tables.payment_batch, payments, sales, scope, as_of),
        f"{at}/payment_outcomes",
        PAYMENT_OUTCOMES,
    )
    payments = payments.unionByName(entry.accepted_payments(paid))
    _once(spark, lambda: balances.build_ledger(sales, payments).sortWithinPartitions("date"), f"{at}/ledger", LEDGER)
    write_next_version(spark.createDataFrame([([*books.postings, posting],)], POSTED).coalesce(1), f"{books.store}/posted")
    return Books(tables, store_dir)


def post_business_day(
    spark: SparkSession,
    root: str,
    store_dir: str | None = None,
    user_id: int = HEAD_OFFICE,
    as_of: dt.date = POSTING_DAY,
    posting: str | None = None,
) -> DataFrame:
    """Post the feed and both batches under ``root``; returns the new current ledger.

    ``posting`` names these inputs, by default after the day.  Run it again with the same id and
    store to resume a stopped run.
    """
    return post(Tables(spark, root), store_dir or fresh_dir(spark, "books"), posting or as_of.isoformat(), user_id, as_of).ledger


# ---- publishing -------------------------------------------------------------------------


def current_reports(books: Books) -> dict[int, tuple[str, DataFrame, str | None]]:
    """The fifteen reports over one state: number, name, rows and the column that its control total adds up."""
    sales, payments, ledger, branches = books.sales, books.payments, books.ledger, books.tables.branches
    return {
        1: ("all_sales", reports.all_sales(ledger), "pending_amount"),
        2: ("all_branches", reports.all_branches(branches), None),
        3: ("all_payments", reports.all_payments(payments), "amount_paid"),
        4: ("open_sales", reports.open_sales(ledger), "pending_amount"),
        5: ("total_gross", reports.total_gross(ledger), "total_gross_sales"),
        6: ("total_received", reports.total_received(ledger), "total_received_amount"),
        7: ("total_pending", reports.total_pending(ledger), "total_pending_amount"),
        8: ("average_gross", reports.average_gross(ledger), "avg_gross_sales"),
        9: ("sales_with_branch", reports.sales_with_branch(ledger, branches), "gross_sales"),
        10: ("paid_per_sale", reports.paid_per_sale_report(sales, payments), "total_paid_splits"),
        11: ("gross_by_branch", reports.gross_by_branch(ledger, branches), "total_sales"),
        12: ("sale_payment_methods", reports.sale_payment_methods(sales, payments), None),
        13: ("high_pending", reports.high_pending(ledger), "pending_amount"),
        14: ("top_sales", reports.top_sales(ledger), "pending_amount"),
        15: ("top_branch", reports.top_branch(ledger, branches), "total"),
    }


def write_reports(books: Books, out_dir: str) -> DataFrame:
    """Write every report and every user's dashboard as tables below ``out_dir``; returns the control rows.

    Rows are counted and totals added up while a report is written, so none is read again.  The
    control table is written last: a publication that has one is complete.
    """
    spark, controls = books.spark, []
    for number, (name, rows, column) in current_reports(books).items():
        seen = Observation(name)
        total = F.sum(column) if column else F.max(F.lit(None))
        observed = rows.observe(seen, F.count(F.lit(1)).alias("rows"), total.cast("decimal(28,6)").alias("total"))
        observed.write.parquet(f"{out_dir}/{name}")
        controls.append((number, seen.get["rows"], seen.get["total"]))
    figures = dashboard.dashboard_by_user(books.ledger, books.tables.branches, books.tables.users)
    figures.write.parquet(f"{out_dir}/dashboard_by_user")
    version = write_next_version(spark.createDataFrame(controls, CONTROL).coalesce(1), f"{out_dir}/control")
    return read_version(spark, f"{out_dir}/control", version, CONTROL)


def publish_reports(spark: SparkSession, root: str, store_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Post the day unless that was done, then publish all reports and dashboards from its state."""
    books = post(Tables(spark, root), store_dir or fresh_dir(spark, "books"), POSTING_DAY.isoformat())
    return write_reports(books, (out_dir or fresh_dir(spark, "reports")).rstrip("/"))


# The enlarged tables after posting feed, sales and payments for head office on the default day.
_ON_DAY = (f"DATE '{ENTRY_DAY.isoformat()}'", f"DATE '{POSTING_DAY.isoformat()}'")
_POSTED_TABLES = f"""
sold AS ({jobs.INGEST_SALES_SQL.replace(*_ON_DAY)}),
sales_now AS (
  SELECT {", ".join(SALE_COLUMNS)} FROM customer_sales UNION ALL
  SELECT {", ".join(SALE_COLUMNS)} FROM sold WHERE reason IS NULL),
fed_now AS (
  SELECT {", ".join(PAYMENT_COLUMNS)} FROM payment_splits UNION ALL
  SELECT DISTINCT {", ".join(PAYMENT_COLUMNS)} FROM payment_feed WHERE payment_id NOT IN (SELECT payment_id FROM payment_splits)),
paid AS ({jobs.INGEST_PAYMENTS_SQL.replace(*_ON_DAY).replace("customer_sales", "sales_now").replace("payment_splits", "fed_now")}),
payments_now AS (
  SELECT * FROM fed_now UNION ALL
  SELECT {", ".join(PAYMENT_COLUMNS)} FROM paid WHERE reason IS NULL),
ledger_now AS ({balances.LEDGER_SQL.replace("customer_sales", "sales_now").replace("payment_splits", "payments_now")})
"""
POSTED_LEDGER_SQL = f"WITH {_POSTED_TABLES} SELECT * FROM ledger_now"


def _control(number: int, rows: str, column: str = "NULL") -> str:
    return f"SELECT {number} AS report_no, COUNT(*) AS rows_count, CAST(SUM({column}) AS DECIMAL(28,6)) AS control_total FROM ({rows}) r"


_BRANCH_SALES = "ledger_now l JOIN branches b ON l.branch_id = b.branch_id"
_NAME_TOTALS = f"SELECT branch_name, SUM(gross_sales) AS total FROM {_BRANCH_SALES} GROUP BY branch_name"
# Rows and control total of each report over the posted tables.
REPORT_CONTROLS_SQL = f"WITH {_POSTED_TABLES} " + " UNION ALL ".join(
    [
        _control(1, "FROM ledger_now", "pending_amount"),
        _control(2, "FROM branches"),
        _control(3, "FROM payments_now", "amount_paid"),
        _control(4, "FROM ledger_now WHERE lower(status) = 'open'", "pending_amount"),
        _control(5, "SELECT SUM(gross_sales) AS x FROM ledger_now", "x"),
        _control(6, "SELECT SUM(received_amount) AS x FROM ledger_now", "x"),
        _control(7, "SELECT SUM(pending_amount) AS x FROM ledger_now", "x"),
        _control(8, reports.AVERAGE_GROSS_SQL.replace("customer_sales", "ledger_now"), "avg_gross_sales"),
        _control(9, f"SELECT gross_sales FROM {_BRANCH_SALES}", "gross_sales"),
        _control(10, "SELECT SUM(p.amount_paid) AS x FROM sales_now s LEFT JOIN payments_now p ON s.sale_id = p.sale_id GROUP BY s.sale_id", "x"),
        _control(11, _NAME_TOTALS, "total"),
        _control(12, "SELECT DISTINCT s.sale_id, p.payment_method FROM sales_now s JOIN payments_now p ON s.sale_id = p.sale_id"),
        _control(13, "FROM ledger_now WHERE pending_amount > 5000", "pending_amount"),
        _control(14, "FROM ledger_now ORDER BY gross_sales DESC NULLS LAST, sale_id LIMIT 3", "pending_amount"),
        _control(15, f"{_NAME_TOTALS} ORDER BY total DESC NULLS LAST, branch_name LIMIT 1", "total"),
    ]
)
