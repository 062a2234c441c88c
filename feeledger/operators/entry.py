"""Validating batches of submitted sales and payments, and numbering the accepted rows.

A batch row carries its ``row_no``, a unique positive position in the batch.  Each row gets
the first rule it breaks as ``reason`` (null when it may be entered); a bad row never fails
the job.  Accepted rows are numbered ``highest stored id + row_no``, so ids are unique without
a global window and rejected rows leave gaps.

Lookups against the large stored tables run from the batch side: the stored table is
semi-joined with the batch's distinct keys (a small side that AQE can broadcast), so the
stored table is scanned once and never shuffled on the batch's behalf.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.functions.display import selector_label
from feeledger.functions.domains import canonical_method, canonical_product, canonical_status, is_open
from feeledger.functions.money import exceeds_money_range, round_paise
from feeledger.operators.access import restrict_to_scope, visible_in
from feeledger.operators.balances import LEDGER_SQL
from feeledger.operators.keys import stored_matches
from feeledger.schema import MIN_PAYMENT, MONEY, PAYMENT_COLUMNS, SALE_COLUMNS

_SCOPE_1 = """(SELECT role = 'Super Admin' AS sees_all, branch_id FROM users WHERE user_id = 1
  AND (role = 'Super Admin' OR (role = 'Admin' AND branch_id IS NOT NULL)))"""

# In-scope branch id of every submitted sale, for user 1.
RESOLVE_BRANCH_IDS_SQL = f"""
WITH lookup AS (
  SELECT lower(b.branch_name) AS k, MIN(b.branch_id) AS branch_id
  FROM branches b JOIN {_SCOPE_1} s ON s.sees_all OR b.branch_id = s.branch_id
  GROUP BY lower(b.branch_name))
SELECT r.row_no, lookup.branch_id FROM sale_batch r LEFT JOIN lookup ON lower(r.branch_name) = lookup.k
"""

# First broken rule of every submitted sale, for user 1.
VALIDATE_SALES_SQL = f"""
WITH anyb AS (SELECT lower(branch_name) AS k, MIN(branch_id) AS any_id FROM branches GROUP BY 1),
scoped AS ({RESOLVE_BRANCH_IDS_SQL}),
r AS (
  SELECT b.*, COALESCE(b.status, 'open') AS st, anyb.any_id, scoped.branch_id AS scoped_id
  FROM sale_batch b LEFT JOIN anyb ON lower(b.branch_name) = anyb.k LEFT JOIN scoped ON b.row_no = scoped.row_no),
e AS (
  SELECT *, CASE
    WHEN name IS NULL OR name = '' THEN 'missing_name'
    WHEN mobile_number IS NULL OR mobile_number = '' THEN 'missing_mobile'
    WHEN gross_sales IS NULL OR gross_sales <= 0 THEN 'non_positive_amount'
    WHEN product_name IS NULL OR lower(product_name) NOT IN ('ai', 'ds', 'da', 'ba', 'fsd', 'sql', 'ml')
      THEN 'unknown_product'
    WHEN lower(st) NOT IN ('open', 'close') THEN 'bad_status'
    WHEN abs(round(gross_sales, 2)) > 9999999999.99 THEN 'out_of_range'
    WHEN any_id IS NULL THEN 'unknown_branch'
    WHEN scoped_id IS NULL THEN 'out_of_scope'
  END AS early FROM r)
SELECT e.row_no, COALESCE(e.early, CASE
    WHEN EXISTS (SELECT 1 FROM customer_sales c WHERE c.mobile_number = e.mobile_number) THEN 'duplicate_mobile'
    WHEN EXISTS (SELECT 1 FROM e e2 WHERE e2.early IS NULL AND e2.mobile_number = e.mobile_number
                 AND e2.row_no < e.row_no) THEN 'duplicate_mobile'
  END) AS reason
FROM e
"""

# First broken rule of every submitted payment, for user 1.
VALIDATE_PAYMENTS_SQL = f"""
SELECT p.row_no, CASE
    WHEN p.amount_paid IS NULL OR p.amount_paid < 0.01 THEN 'below_minimum'
    WHEN p.payment_method IS NULL OR lower(p.payment_method) NOT IN ('cash', 'upi', 'card') THEN 'unknown_method'
    WHEN abs(round(p.amount_paid, 2)) > 9999999999.99 THEN 'out_of_range'
    WHEN c.sale_id IS NULL THEN 'unknown_sale'
    WHEN c.status IS NULL OR lower(c.status) <> 'open' THEN 'sale_not_open'
    WHEN NOT EXISTS (SELECT 1 FROM {_SCOPE_1} s WHERE s.sees_all OR s.branch_id = c.branch_id) THEN 'out_of_scope'
  END AS reason
FROM payment_batch p LEFT JOIN customer_sales c ON p.sale_id = c.sale_id
"""

# Open sales user 1 may pay, with selector labels.
PAYMENT_ENTRY_CHOICES_SQL = f"""
SELECT l.sale_id, l.name, l.pending_amount,
       'ID ' || CAST(l.sale_id AS VARCHAR) || ' - ' || l.name || ' - ₹'
         || format('{{:,.1f}}', CAST(l.pending_amount AS DOUBLE)) || ' Pending' AS selector_str
FROM ({LEDGER_SQL}) l JOIN {_SCOPE_1} s ON s.sees_all OR l.branch_id = s.branch_id
WHERE lower(l.status) = 'open'
"""


def with_deletions(text: Column, most: int) -> Column:
    """``text`` and every text left when up to ``most`` of its characters are deleted, as an array."""

    def shorter(t: Column) -> Column:
        places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substr(t, F.lit(1), i - 1), F.substr(t, i + 1)))

    found = latest = F.array(text)
    for _ in range(most):
        latest = F.array_distinct(F.flatten(F.transform(latest, shorter)))
        found = F.array_union(found, latest)
    return found


def suggest_branches(judged: DataFrame, branches: DataFrame, scope: DataFrame, max_edits: int = 2) -> DataFrame:
    """The branches in scope whose names come closest to those that refused sales were typed with.

    ``judged`` is the result of :func:`validate_sales`.  Two names at most ``max_edits`` edits apart have
    a text in common that is left of each when so many characters are deleted, so names meet by an
    equi-join on these texts and only pairs that do are measured.  Case is ignored, spaces count.
    """
    refused = judged.where("reason = 'unknown_branch' and branch_name is not null").select("row_no", F.lower("branch_name").alias("typed"))
    typed = refused.select("typed").distinct().select("typed", F.explode(with_deletions(F.col("typed"), max_edits)).alias("part"))
    known = restrict_to_scope(branches.select("branch_id", "branch_name"), scope).withColumn("name", F.lower("branch_name"))
    parts = known.select("name").distinct().select("name", F.explode(with_deletions(F.col("name"), max_edits)).alias("part"))
    near = typed.join(parts, "part").select("typed", "name").distinct().withColumn("edits", F.levenshtein("typed", "name")).where(F.col("edits") <= max_edits)
    fewest = near.groupBy("typed").agg(F.min("edits").alias("edits"))
    closest = near.join(fewest, ["typed", "edits"]).join(known, "name")
    return refused.join(closest, "typed").select("row_no", "branch_id", "branch_name", F.col("edits").cast("int").alias("edits"))


def first_reason(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check that holds, else null."""
    result = None
    for reason, broken in checks:
        test = F.coalesce(broken, F.lit(False))
        result = F.when(test, F.lit(reason)) if result is None else result.when(test, F.lit(reason))
    return result.otherwise(F.lit(None).cast("string"))


def apply_sale_defaults(batch: DataFrame, as_of: dt.date) -> DataFrame:
    """A missing status means ``open`` and a missing date means ``as_of``."""
    return batch.withColumn("status", F.coalesce(F.col("status"), F.lit("open"))).withColumn(
        "date", F.coalesce(F.col("date"), F.lit(as_of))
    )


def apply_payment_defaults(batch: DataFrame, as_of: dt.date) -> DataFrame:
    """A missing payment date means ``as_of``."""
    return batch.withColumn("payment_date", F.coalesce(F.col("payment_date"), F.lit(as_of)))


def branch_lookup(branches: DataFrame) -> DataFrame:
    """Lower-case branch name to the lowest ``branch_id`` bearing it (spaces significant)."""
    return branches.groupBy(F.lower("branch_name").alias("name_key")).agg(F.min("branch_id").alias("branch_id"))


def resolve_branch_ids(batch: DataFrame, branches: DataFrame, scope: DataFrame) -> DataFrame:
    """``row_no`` and the lowest in-scope ``branch_id`` whose name equals the typed one ignoring case."""
    in_scope = restrict_to_scope(branches.select("branch_id", "branch_name"), scope)
    lookup = branch_lookup(in_scope)
    keyed = batch.select("row_no", F.lower("branch_name").alias("name_key"))
    return keyed.join(lookup, "name_key", "left").select("row_no", "branch_id")


def validate_sales(batch: DataFrame, sales: DataFrame, branches: DataFrame, scope: DataFrame) -> DataFrame:
    """Every batch row with ``reason`` and the resolved in-scope ``branch_id``.

    Rules, first failure wins: missing_name, missing_mobile, non_positive_amount,
    unknown_product, bad_status, out_of_range, unknown_branch, out_of_scope,
    duplicate_mobile.  Text is never trimmed; a null status counts as open.  A mobile number
    is a duplicate when a stored sale has it, or when a lower row that passes every earlier
    rule has it.
    """
    rows = batch.withColumn("status", F.coalesce(F.col("status"), F.lit("open")))
    any_branch = branch_lookup(branches).withColumnRenamed("branch_id", "any_branch_id")
    scoped = resolve_branch_ids(rows, branches, scope)
    rows = (
        rows.withColumn("name_key", F.lower("branch_name"))
        .join(any_branch, "name_key", "left")
        .join(scoped, "row_no", "left")
        .drop("name_key")
    )
    early = [
        ("missing_name", F.col("name").isNull() | (F.col("name") == "")),
        ("missing_mobile", F.col("mobile_number").isNull() | (F.col("mobile_number") == "")),
        ("non_positive_amount", F.col("gross_sales").isNull() | (F.col("gross_sales") <= 0)),
        ("unknown_product", canonical_product("product_name").isNull()),
        ("bad_status", canonical_status("status").isNull()),
        ("out_of_range", exceeds_money_range("gross_sales")),
        ("unknown_branch", F.col("any_branch_id").isNull()),
        ("out_of_scope", F.col("branch_id").isNull()),
    ]
    rows = rows.withColumn("early_reason", first_reason(early))

    taken = (
        stored_matches(sales.select("mobile_number"), rows, "mobile_number")
        .distinct()
        .withColumn("stored", F.lit(True))
    )
    first_claim = (
        rows.where(F.col("early_reason").isNull() & F.col("mobile_number").isNotNull())
        .groupBy("mobile_number")
        .agg(F.min("row_no").alias("first_row"))
    )
    rows = rows.join(taken, "mobile_number", "left").join(first_claim, "mobile_number", "left")
    duplicate = F.coalesce(F.col("stored"), F.lit(False)) | (F.col("row_no") > F.col("first_row"))
    reason = F.coalesce(F.col("early_reason"), F.when(duplicate, F.lit("duplicate_mobile")))
    return rows.withColumn("reason", reason).select(*batch.columns, "branch_id", "reason")


def validate_payments(batch: DataFrame, sales: DataFrame, scope: DataFrame) -> DataFrame:
    """Every batch row with ``reason``.

    Rules, first failure wins: below_minimum (null or under 0.01 before rounding),
    unknown_method (spaces significant), out_of_range, unknown_sale, sale_not_open,
    out_of_scope.  Repeated rows are judged independently.
    """
    paid = stored_matches(sales.select("sale_id", "branch_id", "status"), batch, "sale_id")
    _, visible = visible_in(scope)
    known = paid.select("sale_id", F.lit(True).alias("known"), "status", visible.alias("visible"))
    rows = batch.join(known.withColumnRenamed("status", "sale_status"), "sale_id", "left")
    checks = [
        ("below_minimum", F.col("amount_paid").isNull() | (F.col("amount_paid") < F.lit(MIN_PAYMENT))),
        ("unknown_method", canonical_method("payment_method").isNull()),
        ("out_of_range", exceeds_money_range("amount_paid")),
        ("unknown_sale", F.col("known").isNull()),
        ("sale_not_open", ~is_open("sale_status")),
        ("out_of_scope", ~F.col("visible")),
    ]
    return rows.withColumn("reason", first_reason(checks)).select(*batch.columns, "reason")


def next_ids(stored: DataFrame, id_col: str) -> Column:
    """``highest stored id (0 if none) + row_no``, via a scalar subquery on the stored table."""
    highest = stored.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
    return (highest + F.col("row_no")).cast("bigint")


def sale_outcomes(
    batch: DataFrame, sales: DataFrame, branches: DataFrame, scope: DataFrame, as_of: dt.date
) -> DataFrame:
    """Batch rows with their outcome: the stored form of accepted rows, or the reason."""
    judged = validate_sales(apply_sale_defaults(batch, as_of), sales, branches, scope)
    ok = F.col("reason").isNull()
    values = {
        "sale_id": next_ids(sales, "sale_id"),
        "branch_id": F.col("branch_id"),
        "date": F.col("date"),
        "name": F.col("name"),
        "mobile_number": F.col("mobile_number"),
        "product_name": canonical_product("product_name"),
        "gross_sales": round_paise("gross_sales").cast(MONEY),
        "status": canonical_status("status"),
    }
    return judged.select("row_no", "reason", *[F.when(ok, v).alias(c) for c, v in values.items()])


def payment_outcomes(
    batch: DataFrame, payments: DataFrame, sales: DataFrame, scope: DataFrame, as_of: dt.date
) -> DataFrame:
    """Batch rows with their outcome: the stored form of accepted payments, or the reason."""
    judged = validate_payments(apply_payment_defaults(batch, as_of), sales, scope)
    ok = F.col("reason").isNull()
    values = {
        "payment_id": next_ids(payments, "payment_id"),
        "sale_id": F.col("sale_id"),
        "payment_date": F.col("payment_date"),
        "amount_paid": round_paise("amount_paid").cast(MONEY),
        "payment_method": canonical_method("payment_method"),
    }
    return judged.select("row_no", "reason", *[F.when(ok, v).alias(c) for c, v in values.items()])


def accepted_sales(outcomes: DataFrame) -> DataFrame:
    """The stored form of the accepted rows of :func:`sale_outcomes`."""
    return outcomes.where(F.col("reason").isNull()).select(*SALE_COLUMNS)


def accepted_payments(outcomes: DataFrame) -> DataFrame:
    """The stored form of the accepted rows of :func:`payment_outcomes`."""
    return outcomes.where(F.col("reason").isNull()).select(*PAYMENT_COLUMNS)


def payable_sales(ledger: DataFrame, scope: DataFrame) -> DataFrame:
    """Open sales in the user's scope, whatever their balance: ``sale_id, name, pending_amount``.

    A Super Admin sees branchless sales too; fully paid and overpaid open sales stay in.
    """
    open_ledger = ledger.where(is_open("status")).select("sale_id", "branch_id", "name", "pending_amount")
    return restrict_to_scope(open_ledger, scope).select("sale_id", "name", "pending_amount")


def sale_labels(payable: DataFrame) -> DataFrame:
    """Add ``selector_str``, e.g. ``ID 1 - Student A - ₹5,000.0 Pending``; null with a null part."""
    return payable.withColumn("selector_str", selector_label("sale_id", "name", "pending_amount"))


def payment_entry_choices(ledger: DataFrame, scope: DataFrame) -> DataFrame:
    """Open sales a user may post a payment to, with pending amount and a selector label."""
    return sale_labels(payable_sales(ledger, scope))
