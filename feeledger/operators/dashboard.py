"""The dashboard: a filtered, scoped sale listing and its four summary figures.

Selection: joining date within ``[start, end]`` (null dates and reversed ranges match
nothing), a branch that exists in ``branches`` (so branchless sales never show, even under
"all"), visible to the user, and optionally a branch name and a product, both compared
ignoring case.  A branch name selects every namesake branch.  An Admin's branch choice is
ignored: they always see their own branch.

Figures: sums of gross, received and pending over the selection (0.00 when empty), and the
pending share as a double, 0.0 unless gross is positive.  Pending is the sum of the per-sale
pending amounts, so it differs from gross minus received when a gross is null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.display import percent_text, rupees
from feeledger.functions.domains import canonical_product
from feeledger.functions.money import pending_pct, zero_if_null
from feeledger.operators.access import restrict_to_scope, scopes
from feeledger.operators.balances import LEDGER_SQL
from feeledger.schema import DEFAULT_END, DEFAULT_START, PRODUCTS

LISTING_COLUMNS = [
    "sale_id",
    "branch_name",
    "date",
    "name",
    "mobile_number",
    "product_name",
    "gross_sales",
    "received_amount",
    "pending_amount",
    "status",
]

FIGURES = ["gross_total", "received_total", "pending_total", "pending_pct"]

_LEDGER = f"({LEDGER_SQL})"
_PERIOD = "l.date BETWEEN DATE '2024-01-01' AND DATE '2027-12-31'"


def _pct_sql(p: str, g: str) -> str:
    return f"CASE WHEN {g} > 0 THEN CAST({p} AS DOUBLE) / CAST({g} AS DOUBLE) * 100 ELSE 0.0 END"


# Ledger rows in the default period.
SALES_IN_PERIOD_SQL = f"SELECT l.* FROM {_LEDGER} l WHERE {_PERIOD}"

# Default dashboard listing of user 1, with no branch or product choice.
DASHBOARD_LISTING_SQL = f"""
SELECT l.sale_id, b.branch_name, l.date, l.name, l.mobile_number, l.product_name, l.gross_sales,
       l.received_amount, l.pending_amount, l.status
FROM {_LEDGER} l
JOIN branches b ON l.branch_id = b.branch_id
JOIN users u ON u.user_id = 1
 AND (u.role = 'Super Admin' OR (u.role = 'Admin' AND u.branch_id IS NOT NULL AND l.branch_id = u.branch_id))
WHERE {_PERIOD}
"""

# The four default dashboard figures of user 1.
DASHBOARD_SUMMARY_SQL = f"""
WITH s AS (
  SELECT CAST(COALESCE(SUM(gross_sales), 0) AS DECIMAL(22,2)) AS gross_total,
         CAST(COALESCE(SUM(received_amount), 0) AS DECIMAL(22,2)) AS received_total,
         CAST(COALESCE(SUM(pending_amount), 0) AS DECIMAL(22,2)) AS pending_total
  FROM ({DASHBOARD_LISTING_SQL}) x)
SELECT gross_total, received_total, pending_total, {_pct_sql("pending_total", "gross_total")} AS pending_pct FROM s
"""

# The same figures as display strings.
DASHBOARD_SUMMARY_TEXT_SQL = f"""
SELECT '₹' || format('{{:,.2f}}', CAST(gross_total AS DOUBLE)) AS gross_text,
       '₹' || format('{{:,.2f}}', CAST(received_total AS DOUBLE)) AS received_text,
       '₹' || format('{{:,.2f}}', CAST(pending_total AS DOUBLE)) AS pending_text,
       format('{{:.1f}}', pending_pct) || '%' AS pct_text
FROM ({DASHBOARD_SUMMARY_SQL}) s
"""

# Default dashboard figures of every user.
DASHBOARD_BY_USER_SQL = f"""
WITH sel AS (SELECT l.* FROM {_LEDGER} l JOIN branches b ON l.branch_id = b.branch_id WHERE {_PERIOD}),
vis AS (
  SELECT u.user_id, sel.gross_sales, sel.received_amount, sel.pending_amount
  FROM users u, sel WHERE u.role = 'Super Admin'
  UNION ALL
  SELECT u.user_id, sel.gross_sales, sel.received_amount, sel.pending_amount
  FROM users u JOIN sel ON u.role = 'Admin' AND sel.branch_id = u.branch_id),
s AS (
  SELECT u.user_id,
         CAST(COALESCE(SUM(vis.gross_sales), 0) AS DECIMAL(22,2)) AS gross_total,
         CAST(COALESCE(SUM(vis.received_amount), 0) AS DECIMAL(22,2)) AS received_total,
         CAST(COALESCE(SUM(vis.pending_amount), 0) AS DECIMAL(22,2)) AS pending_total
  FROM users u LEFT JOIN vis ON u.user_id = vis.user_id
  GROUP BY u.user_id)
SELECT user_id, gross_total, received_total, pending_total, {_pct_sql("pending_total", "gross_total")} AS pending_pct
FROM s
"""

# Figures for every branch and product choice of a head-office user: the four kinds of
# choice pair (one branch or all, one product or all) are summed separately.
_GRID_SUMS = """CAST(COALESCE(SUM(sel.gross_sales), 0) AS DECIMAL(22,2)) AS gross_total,
       CAST(COALESCE(SUM(sel.received_amount), 0) AS DECIMAL(22,2)) AS received_total,
       CAST(COALESCE(SUM(sel.pending_amount), 0) AS DECIMAL(22,2)) AS pending_total"""
DASHBOARD_FILTER_GRID_SQL = f"""
WITH sel AS (SELECT l.*, lower(b.branch_name) AS bkey, lower(l.product_name) AS pkey
             FROM {_LEDGER} l JOIN branches b ON l.branch_id = b.branch_id WHERE {_PERIOD}),
bc AS (SELECT DISTINCT branch_name AS branch_choice FROM branches),
pc AS (SELECT * FROM (VALUES ('AI'), ('DS'), ('DA'), ('BA'), ('FSD'), ('SQL'), ('ML')) t(product_choice)),
s AS (
  SELECT bc.branch_choice, pc.product_choice, {_GRID_SUMS}
  FROM bc CROSS JOIN pc LEFT JOIN sel ON sel.bkey = lower(bc.branch_choice) AND sel.pkey = lower(pc.product_choice)
  GROUP BY 1, 2
  UNION ALL
  SELECT bc.branch_choice, CAST(NULL AS VARCHAR), {_GRID_SUMS}
  FROM bc LEFT JOIN sel ON sel.bkey = lower(bc.branch_choice) GROUP BY 1, 2
  UNION ALL
  SELECT CAST(NULL AS VARCHAR), pc.product_choice, {_GRID_SUMS}
  FROM pc LEFT JOIN sel ON sel.pkey = lower(pc.product_choice) GROUP BY 1, 2
  UNION ALL
  SELECT CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), {_GRID_SUMS} FROM sel)
SELECT branch_choice, product_choice, gross_total, received_total, pending_total,
       {_pct_sql("pending_total", "gross_total")} AS pending_pct
FROM s
"""


def sales_in_period(ledger: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Rows whose joining date lies in ``[start, end]``; pushed down to the Parquet scan."""
    return ledger.where(F.col("date").between(F.lit(start), F.lit(end)))


def sales_for_branch(ledger: DataFrame, branches: DataFrame, name: str | None = None) -> DataFrame:
    """Rows of the branches named ``name`` ignoring case (every namesake), or all rows."""
    if name is None:
        return ledger
    matching = branches.where(F.lower("branch_name") == F.lit(name.lower())).select("branch_id")
    return ledger.join(matching, "branch_id", "left_semi")


def sales_for_product(ledger: DataFrame, product: str | None = None) -> DataFrame:
    """Rows of one product compared ignoring case (``ds`` counts as ``DS``), or all rows."""
    if product is None:
        return ledger
    return ledger.where(F.lower("product_name") == F.lit(product.lower()))


def _with_branch_name(ledger: DataFrame, branches: DataFrame) -> DataFrame:
    return ledger.join(branches.select("branch_id", "branch_name"), "branch_id", "inner")


def dashboard_listing(
    ledger: DataFrame,
    branches: DataFrame,
    scope: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    branch: str | None = None,
    product: str | None = None,
) -> DataFrame:
    """The dashboard's sale listing for one user's ``scope`` (see :func:`access.scope_of`)."""
    selected = sales_for_product(sales_in_period(ledger, start, end), product)
    named = restrict_to_scope(_with_branch_name(selected, branches), scope, keep_flags=True)
    if branch is not None:
        named = named.where(~F.col("sees_all") | (F.lower("branch_name") == F.lit(branch.lower())))
    return named.select(*LISTING_COLUMNS)


def financial_summary(listing: DataFrame) -> DataFrame:
    """One row of the four figures, zeros when the listing is empty."""
    sums = listing.agg(
        zero_if_null(F.sum("gross_sales")).alias("gross_total"),
        zero_if_null(F.sum("received_amount")).alias("received_total"),
        zero_if_null(F.sum("pending_amount")).alias("pending_total"),
    )
    return sums.withColumn("pending_pct", pending_pct("pending_total", "gross_total"))


def summary_text(summary: DataFrame) -> DataFrame:
    """The figures as display strings: ``₹1,234.50`` and ``63.2%``."""
    return summary.select(
        rupees("gross_total").alias("gross_text"),
        rupees("received_total").alias("received_text"),
        rupees("pending_total").alias("pending_text"),
        percent_text("pending_pct").alias("pct_text"),
    )


def _figures() -> list:
    """The four figures from summed columns that may be null."""
    return [
        zero_if_null("gross_total").alias("gross_total"),
        zero_if_null("received_total").alias("received_total"),
        zero_if_null("pending_total").alias("pending_total"),
        pending_pct(zero_if_null("pending_total"), zero_if_null("gross_total")).alias("pending_pct"),
    ]


def _ledger_sums() -> list:
    """Sums of the three ledger amounts."""
    return [
        F.sum("gross_sales").alias("gross_total"),
        F.sum("received_amount").alias("received_total"),
        F.sum("pending_amount").alias("pending_total"),
    ]


def _resums() -> list:
    """Sums of already summed figures (exact, since the amounts are decimals)."""
    return [F.sum(c).alias(c) for c in FIGURES[:3]]


def dashboard_by_user(
    ledger: DataFrame,
    branches: DataFrame,
    users: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """The default dashboard figures of every user, each under their own scope.

    Sales are summed once per branch (a tiny result), then the all-branches total is added as
    one more key; users pick their key with an equi-join.  The work does not grow with the
    number of users.
    """
    known = _with_branch_name(sales_in_period(ledger, start, end), branches)
    per_branch = known.groupBy("branch_id").agg(*_ledger_sums())
    branch_keys = per_branch.select(
        F.lit(False).alias("sees_all"), F.col("branch_id").alias("scope_branch_id"), *FIGURES[:3]
    )
    total = per_branch.agg(*_resums()).select(
        F.lit(True).alias("sees_all"), F.lit(0).cast("bigint").alias("scope_branch_id"), *FIGURES[:3]
    )
    figures = branch_keys.unionByName(total)
    scoped = users.select("user_id").join(scopes(users), "user_id", "left")
    joined = scoped.join(figures, ["sees_all", "scope_branch_id"], "left")
    return joined.select("user_id", *_figures())


def branch_choices(branches: DataFrame) -> DataFrame:
    """Every distinct branch name as typed, plus null for all branches."""
    names = branches.select(F.col("branch_name").alias("branch_choice")).distinct()
    everything = names.sparkSession.range(1).select(F.lit(None).cast("string").alias("branch_choice"))
    return names.unionByName(everything)


def dashboard_filter_grid(
    ledger: DataFrame,
    branches: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Figures for every branch and product choice a head-office user can pick.

    Sales are summed once per (lower-case branch name, canonical product); a cube over that
    small table yields every "all" combination, and each choice pair finds its figures by an
    equi-join.  The grid itself is the branch choices with the product choices exploded from
    a literal list, so nothing is joined without a key.
    """
    named = _with_branch_name(sales_in_period(ledger, start, end), branches)
    fine = named.groupBy(
        F.lower("branch_name").alias("name_key"), canonical_product("product_name").alias("product_key")
    ).agg(*_ledger_sums())
    cubed = fine.cube("name_key", "product_key").agg(
        *_resums(),
        F.grouping("name_key").alias("all_b"),
        F.grouping("product_key").alias("all_p"),
    )
    cube_keys = cubed.select(
        (F.col("all_b") == 1).alias("all_b"),
        F.coalesce("name_key", F.lit("")).alias("b_key"),
        (F.col("all_p") == 1).alias("all_p"),
        F.coalesce("product_key", F.lit("")).alias("p_key"),
        *FIGURES[:3],
    )
    products = F.array(F.lit(None).cast("string"), *[F.lit(p) for p in PRODUCTS])
    grid = branch_choices(branches).withColumn("product_choice", F.explode(products))
    grid_keys = grid.select(
        "branch_choice",
        "product_choice",
        F.col("branch_choice").isNull().alias("all_b"),
        F.coalesce(F.lower("branch_choice"), F.lit("")).alias("b_key"),
        F.col("product_choice").isNull().alias("all_p"),
        F.coalesce("product_choice", F.lit("")).alias("p_key"),
    )
    joined = grid_keys.join(cube_keys, ["all_b", "b_key", "all_p", "p_key"], "left")
    return joined.select("branch_choice", "product_choice", *_figures())
