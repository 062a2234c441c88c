"""Read-only jobs: each reads the stored tables under ``root`` and returns one lazy result.

``root`` holds one Parquet dataset per table (see :mod:`feeledger.sources.tables`).  Nothing
runs until the caller acts on the returned frame, so Catalyst sees the whole plan: filters
reach the Parquet scans and unused columns are never read.  Jobs that take a user act for
that user's scope; ``user_id`` 1 is the head-office account by convention.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators import access, balances, collections, dashboard, entry, matching, outlook, quality, reports
from feeledger.operators.keys import without_stored
from feeledger.schema import DEFAULT_END, DEFAULT_START, HEAD_OFFICE, LEDGER, PAYMENT_FEED
from feeledger.sources.store import latest_version, read_latest
from feeledger.sources.tables import Tables


def _ledger(t: Tables, ledger_dir: str | None = None) -> DataFrame:
    """The ledger kept at ``ledger_dir``, or derived from the tables.

    The folder may hold one built ledger or the versions of a maintained one; of those only the
    newest completed version is read.
    """
    if ledger_dir:
        maintained = latest_version(t.spark, ledger_dir) is not None
        return read_latest(t.spark, ledger_dir, LEDGER) if maintained else t.spark.read.schema(LEDGER).parquet(ledger_dir)
    return balances.build_ledger(t.sales, t.payments)


# ---- access -----------------------------------------------------------------------------


def user_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Each user's role, branch and branch label."""
    t = Tables(spark, root)
    return access.user_scopes(t.users, t.branches)


def branch_names(spark: SparkSession, root: str) -> DataFrame:
    """Branch names offered as choices, as stored and not de-duplicated."""
    return Tables(spark, root).branches.select("branch_name")


def visible_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every (user, sale) pair the user may see."""
    t = Tables(spark, root)
    return access.visible_sales(t.users, t.sales)


# ---- ledger filters ---------------------------------------------------------------------


def sales_in_period(
    spark: SparkSession, root: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
, ledger_dir: str | None = None) -> DataFrame:
    """Ledger rows whose joining date lies in ``[start, end]``."""
    return dashboard.sales_in_period(_ledger(Tables(spark, root), ledger_dir), start, end)


def sales_for_branch(spark: SparkSession, root: str, name: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """Ledger rows of the branches named ``name`` ignoring case, or all rows."""
    t = Tables(spark, root)
    return dashboard.sales_for_branch(_ledger(t, ledger_dir), t.branches, name)


def sales_for_product(spark: SparkSession, root: str, product: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """Ledger rows of one product ignoring case, or all rows."""
    return dashboard.sales_for_product(_ledger(Tables(spark, root), ledger_dir), product)


def resolve_branch_ids(spark: SparkSession, root: str, user_id: int = HEAD_OFFICE) -> DataFrame:
    """Branch id of each submitted sale's typed branch name, within the user's scope."""
    t = Tables(spark, root)
    return entry.resolve_branch_ids(t.sale_batch, t.branches, access.scope_of(t.users, user_id))


# ---- dashboard --------------------------------------------------------------------------


def dashboard_listing(
    spark: SparkSession,
    root: str,
    user_id: int = HEAD_OFFICE,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    branch: str | None = None,
    product: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """The dashboard's sale listing for one user and filter choice."""
    t = Tables(spark, root)
    scope = access.scope_of(t.users, user_id)
    return dashboard.dashboard_listing(_ledger(t, ledger_dir), t.branches, scope, start, end, branch, product)


def dashboard_summary(
    spark: SparkSession,
    root: str,
    user_id: int = HEAD_OFFICE,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    branch: str | None = None,
    product: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """The dashboard's four figures for one user and filter choice."""
    listing = dashboard_listing(spark, root, user_id, start, end, branch, product, ledger_dir)
    return dashboard.financial_summary(listing)


def dashboard_summary_text(
    spark: SparkSession,
    root: str,
    user_id: int = HEAD_OFFICE,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    branch: str | None = None,
    product: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """The dashboard's four figures as display strings."""
    return dashboard.summary_text(dashboard_summary(spark, root, user_id, start, end, branch, product, ledger_dir))


def dashboard_by_user(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Default dashboard figures for every user under their own scope."""
    t = Tables(spark, root)
    return dashboard.dashboard_by_user(_ledger(t, ledger_dir), t.branches, t.users)


def dashboard_filter_grid(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Dashboard figures for every branch and product choice over the default period."""
    t = Tables(spark, root)
    return dashboard.dashboard_filter_grid(_ledger(t, ledger_dir), t.branches)


def payment_entry_choices(spark: SparkSession, root: str, user_id: int = HEAD_OFFICE, ledger_dir: str | None = None) -> DataFrame:
    """Open sales the user may post a payment to, with selector labels."""
    t = Tables(spark, root)
    return entry.payment_entry_choices(_ledger(t, ledger_dir), access.scope_of(t.users, user_id))


# ---- balances and collections -------------------------------------------------------------


def branch_balances(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Gross, received, pending and pending share per branch."""
    t = Tables(spark, root)
    return collections.branch_balances(_ledger(t, ledger_dir), t.branches)


def product_balances(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Gross, received, pending and pending share per product."""
    return collections.product_balances(_ledger(Tables(spark, root), ledger_dir))


def overpaid_sales(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Sales that received more than their gross."""
    return collections.overpaid_sales(_ledger(Tables(spark, root), ledger_dir))


def fully_paid_open_sales(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Open sales that owe nothing more."""
    return collections.fully_paid_open_sales(_ledger(Tables(spark, root), ledger_dir))


def unpaid_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales without any payment amount."""
    t = Tables(spark, root)
    return collections.unpaid_sales(t.sales, t.payments)


def backdated_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments dated before their sale's joining date."""
    t = Tables(spark, root)
    return collections.backdated_payments(t.payments, t.sales)


def monthly_collections(spark: SparkSession, root: str) -> DataFrame:
    """Money collected per month of payment and channel."""
    return collections.monthly_collections(Tables(spark, root).payments)


def monthly_enrolments(spark: SparkSession, root: str) -> DataFrame:
    """Sales per month of joining and branch."""
    return collections.monthly_enrolments(Tables(spark, root).sales)


def branch_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Money collected per branch and channel."""
    t = Tables(spark, root)
    return collections.branch_method_mix(t.payments, t.sales)


def payment_running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Statement of account after each payment."""
    t = Tables(spark, root)
    return collections.payment_running_balance(t.payments, t.sales)


def top_pending_by_branch(spark: SparkSession, root: str, k: int = 10, ledger_dir: str | None = None) -> DataFrame:
    """The ``k`` sales owing the most in each branch."""
    return collections.top_pending_by_branch(_ledger(Tables(spark, root), ledger_dir), k)


def balances_as_of(spark: SparkSession, root: str, day: dt.date = DEFAULT_END) -> DataFrame:
    """Balances counting only payments dated on or before ``day``."""
    t = Tables(spark, root)
    return balances.balances_as_of(t.sales, t.payments, day)


def fee_quantiles_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of the fee per product."""
    return collections.fee_quantiles_by_product(Tables(spark, root).sales)


# ---- feed, read as a table ----------------------------------------------------------------


def late_feed_payments(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Feed payments that arrived more than ``days`` days after their payment date."""
    late = Tables(spark, root).feed.select(
        "payment_id",
        "sale_id",
        "payment_date",
        "arrived_at",
        F.datediff(F.to_date("arrived_at"), "payment_date").cast("int").alias("days_late"),
    )
    # Copies of a payment are identical, so they are all late or none is: filter first.
    return late.where(F.col("days_late") > F.lit(days)).dropDuplicates(["payment_id"])


def unmatched_feed_payments(spark: SparkSession, root: str) -> DataFrame:
    """Feed payments whose sale is null or unknown: they change no balance."""
    t = Tables(spark, root)
    # Copies of a payment name the same sale, so only the few unmatched rows need thinning out.
    unknown = without_stored(t.feed, t.sales, "sale_id").dropDuplicates(["payment_id"])
    return unknown.select(*[f.name for f in PAYMENT_FEED.fields])


def match_unapplied_payments(spark: SparkSession, root: str) -> DataFrame:
    """For each feed payment of a null or unknown sale, the open sale that it comes closest to paying off."""
    t = Tables(spark, root)
    payments = t.payments.select("sale_id", "amount_paid")
    fed = without_stored(t.feed.dropDuplicates(["payment_id"]), t.payments, "payment_id").select("sale_id", "amount_paid")
    return matching.propose_sales(unmatched_feed_payments(spark, root), balances.build_ledger(t.sales, payments.unionByName(fed)))


# ---- audits -------------------------------------------------------------------------------


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key audit."""
    t = Tables(spark, root)
    return quality.orphan_references(t.sales, t.users, t.payments, t.payment_batch, t.branches)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness audit."""
    t = Tables(spark, root)
    return quality.duplicate_key_audit(t.branches, t.sales, t.users, t.payments, t.sale_batch)


def column_violations(spark: SparkSession, root: str) -> DataFrame:
    """Column-rule audit."""
    t = Tables(spark, root)
    return quality.column_violations(t.branches, t.sales, t.users, t.payments, t.sale_batch)


def normalize_enums(spark: SparkSession, root: str) -> DataFrame:
    """Stored sales with canonical product and status spellings."""
    return quality.normalize_enums(Tables(spark, root).sales)


def double_entry_payments(spark: SparkSession, root: str) -> DataFrame:
    """Suspected double entries among stored payments."""
    return quality.double_entry_payments(Tables(spark, root).payments)


def namesake_branches(spark: SparkSession, root: str) -> DataFrame:
    """Branches whose names collide ignoring case."""
    return quality.namesake_branches(Tables(spark, root).branches)


def validate_sales(spark: SparkSession, root: str, user_id: int = HEAD_OFFICE) -> DataFrame:
    """First broken rule of each submitted sale."""
    t = Tables(spark, root)
    judged = entry.validate_sales(t.sale_batch, t.sales, t.branches, access.scope_of(t.users, user_id))
    return judged.select("row_no", "reason")


def suggest_branches(spark: SparkSession, root: str, user_id: int = HEAD_OFFICE, max_edits: int = 2) -> DataFrame:
    """For each submitted sale refused for its branch name, the branches with the closest names."""
    t = Tables(spark, root)
    scope = access.scope_of(t.users, user_id)
    return entry.suggest_branches(entry.validate_sales(t.sale_batch, t.sales, t.branches, scope), t.branches, scope, max_edits)


def validate_payments(spark: SparkSession, root: str, user_id: int = HEAD_OFFICE) -> DataFrame:
    """First broken rule of each submitted payment."""
    t = Tables(spark, root)
    judged = entry.validate_payments(t.payment_batch, t.sales, access.scope_of(t.users, user_id))
    return judged.select("row_no", "reason")


# ---- the fifteen reports ---------------------------------------------------------------------


def report_all_sales(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Report 1: every sale with its ten ledger columns."""
    return reports.all_sales(_ledger(Tables(spark, root), ledger_dir))


def report_all_branches(spark: SparkSession, root: str) -> DataFrame:
    """Report 2: every branch as stored."""
    return reports.all_branches(Tables(spark, root).branches)


def report_all_payments(spark: SparkSession, root: str) -> DataFrame:
    """Report 3: every stored payment as stored."""
    return reports.all_payments(Tables(spark, root).payments)


def report_open_sales(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Report 4: open sales with their balances, whatever they owe."""
    return reports.open_sales(_ledger(Tables(spark, root), ledger_dir))


def report_total_gross(spark: SparkSession, root: str) -> DataFrame:
    """Report 5: total gross over all sales."""
    return reports.total_gross(Tables(spark, root).sales)


def report_total_received(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Report 6: total received over all sales."""
    return reports.total_received(_ledger(Tables(spark, root), ledger_dir))


def report_total_pending(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Report 7: total of the per-sale pending amounts."""
    return reports.total_pending(_ledger(Tables(spark, root), ledger_dir))


def report_average_gross(spark: SparkSession, root: str) -> DataFrame:
    """Report 8: average gross of the sales with a known gross."""
    return reports.average_gross(Tables(spark, root).sales)


def report_sales_with_branch(spark: SparkSession, root: str) -> DataFrame:
    """Report 9: sale details with their branch name."""
    t = Tables(spark, root)
    return reports.sales_with_branch(t.sales, t.branches)


def report_paid_per_sale(spark: SparkSession, root: str) -> DataFrame:
    """Report 10: every sale with the total of its payments, null when unpaid."""
    t = Tables(spark, root)
    return reports.paid_per_sale_report(t.sales, t.payments)


def report_gross_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Report 11: total gross per branch name, namesakes merged."""
    t = Tables(spark, root)
    return reports.gross_by_branch(t.sales, t.branches)


def report_sale_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    """Report 12: each sale with every distinct payment method used."""
    t = Tables(spark, root)
    return reports.sale_payment_methods(t.sales, t.payments)


def report_high_pending(spark: SparkSession, root: str, threshold: int = 5000, ledger_dir: str | None = None) -> DataFrame:
    """Report 13: sales owing more than ``threshold``."""
    return reports.high_pending(_ledger(Tables(spark, root), ledger_dir), threshold)


def report_top_sales(spark: SparkSession, root: str, k: int = 3, ledger_dir: str | None = None) -> DataFrame:
    """Report 14: the ``k`` largest sales by gross, ranked."""
    t = Tables(spark, root)
    if ledger_dir:
        return reports.top_sales(_ledger(t, ledger_dir), k)
    return reports.top_sales_from_tables(t.sales, t.payments, k)


def report_top_branch(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Report 15: the ``k`` branch names with the highest total gross."""
    t = Tables(spark, root)
    return reports.top_branch(t.sales, t.branches, k)


# Feed payments, once per payment_id, that arrived more than 30 days after their payment date.
LATE_FEED_PAYMENTS_SQL = """
SELECT DISTINCT payment_id, sale_id, payment_date, arrived_at,
       CAST(CAST(arrived_at AS DATE) - payment_date AS INTEGER) AS days_late
FROM payment_feed WHERE CAST(arrived_at AS DATE) - payment_date > 30
"""

# Feed payments, once per payment_id, whose sale is null or unknown.
UNMATCHED_FEED_PAYMENTS_SQL = """
SELECT DISTINCT f.payment_id, f.sale_id, f.payment_date, f.amount_paid, f.payment_method, f.arrived_at
FROM payment_feed f
WHERE f.sale_id IS NULL OR f.sale_id NOT IN (SELECT sale_id FROM customer_sales)
"""


def receivables_ageing(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_END) -> DataFrame:
    """Money owed per branch and age bucket on ``as_of``."""
    t = Tables(spark, root)
    return collections.receivables_ageing(t.sales, t.payments, as_of)


def collection_rate_by_cohort(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Gross, received and share collected per joining month."""
    return collections.collection_rate_by_cohort(_ledger(Tables(spark, root), ledger_dir))


def stalled_collections(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_END, days: int = 60) -> DataFrame:
    """Sales still owing with no payment in the ``days`` days before ``as_of``."""
    t = Tables(spark, root)
    return collections.stalled_collections(t.sales, t.payments, as_of, days)


def receivables_rollforward(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statement per branch: owed at the start, sold, collected, owed at the end."""
    t = Tables(spark, root)
    return outlook.receivables_rollforward(t.sales, t.payments)


def collections_forecast(spark: SparkSession, root: str, last_day: dt.date = DEFAULT_END) -> DataFrame:
    """Money expected in each of the twelve months after that of ``last_day``."""
    t = Tables(spark, root)
    return outlook.collections_forecast(t.sales, t.payments, last_day)


def payment_chances(spark: SparkSession, root: str, day: dt.date = dt.date(2027, 9, 30)) -> DataFrame:
    """How likely each sale that owes on ``day`` is to pay within 90 days."""
    t = Tables(spark, root)
    return outlook.payment_chances(t.sales, t.payments, day)


def access_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Branches no Admin covers, users who see nothing, and Admins of unknown branches."""
    t = Tables(spark, root)
    return quality.access_gaps(t.users, t.branches)
