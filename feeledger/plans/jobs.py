"""Jobs that write: the ledger, branch and user loads, balance refreshes and batch entry.

Every job writes to locations it is given and reads its result back from what it wrote.
Steps that must see a fixed input (the validated, numbered batch; rows about to replace a
table) are materialised with a reliable checkpoint in the shared checkpoint folder first, so a
later write can never change what was checked, and a lost executor cannot force a
recomputation against a table that has since changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.functions.domains import canonical_role
from feeledger.operators import access, balances, entry
from feeledger.operators.keys import without_stored
from feeledger.schema import BRANCHES, ENTRY_DAY, HEAD_OFFICE, LEDGER, MAINTAINED_LEDGER, MAX_LENGTHS, PAYMENT_COLUMNS, USERS
from feeledger.sources.store import (
    cut_lineage,
    exists,
    fresh_dir,
    latest_version,
    read_latest,
    read_version,
    write_next_version,
)
from feeledger.sources.tables import Tables, read_parquet


class ConstraintError(ValueError):
    """A load was refused because its rows break a key or column rule; nothing was written."""


def write_ledger(sales: DataFrame, payments: DataFrame, out_dir: str) -> DataFrame:
    """Build the ledger and write it as a Parquet table at ``out_dir``; return it as written.

    The ledger is sorted by joining date within each file, so the row-group statistics let
    date-filtered reads skip most of the file.
    """
    ledger = balances.build_ledger(sales, payments)
    ledger.sortWithinPartitions("date").write.mode("errorifexists").parquet(out_dir)
    return sales.sparkSession.read.schema(LEDGER).parquet(out_dir)


def build_ledger(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Read stored sales and payments and write the ledger (a new folder unless ``out_dir``)."""
    t = Tables(spark, root)
    return write_ledger(t.sales, t.payments, out_dir or fresh_dir(spark, "ledger"))


def _violations(counts: dict[str, int]) -> list[str]:
    return [f"{rule}: {n}" for rule, n in counts.items() if n]


def load_branch_rows(rows: DataFrame, out_dir: str) -> DataFrame:
    """Bulk-load branch rows with their own ids, all or nothing.

    Refused as a whole if a ``branch_id`` is null or repeated, or a name or admin name is null
    or longer than 100 characters.  Accepted rows are written exactly as given.
    """
    fixed = cut_lineage(rows.select(*[f.name for f in BRANCHES.fields]))
    stats = fixed.agg(
        F.count_if(F.col("branch_id").isNull()).alias("null branch_id"),
        (F.count("branch_id") - F.count_distinct("branch_id")).alias("repeated branch_id"),
        F.count_if(F.col("branch_name").isNull()).alias("null branch_name"),
        F.count_if(F.col("branch_admin_name").isNull()).alias("null branch_admin_name"),
        F.count_if(F.char_length("branch_name") > MAX_LENGTHS["branch_name"]).alias("long branch_name"),
        F.count_if(F.char_length("branch_admin_name") > MAX_LENGTHS["branch_admin_name"]).alias(
            "long branch_admin_name"
        ),
    ).first().asDict()
    broken = _violations(stats)
    if broken:
        raise ConstraintError("branch load refused: " + ", ".join(broken))
    fixed.write.mode("errorifexists").parquet(out_dir)
    return rows.sparkSession.read.schema(BRANCHES).parquet(out_dir)


def load_branches(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the branches under ``root`` into a new branch table."""
    return load_branch_rows(Tables(spark, root).branches, out_dir or fresh_dir(spark, "branches"))


def consecutive_numbers(df: DataFrame, order_col: str, out_col: str) -> DataFrame:
    """Number rows 1..n in ascending ``order_col`` without funnelling them through one task.

    Rows are range-partitioned and sorted, each partition's size is counted, and a row's
    number is the sizes of the partitions before it plus its position in its own partition.
    Only one row per partition ever meets in a single task.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = cut_lineage(
        df.repartitionByRange(parts, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(order_col))
    numbered = placed.withColumn("_local", local).join(offsets, "_part", "inner")
    return numbered.withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_part", "_local", "_offset"
    )


def reload_user_rows(new_rows: DataFrame, branches: DataFrame, users_dir: str) -> DataFrame:
    """Replace the user table kept under ``users_dir`` with ``new_rows``, renumbered 1..n.

    The user table is versioned: a reload writes the next version and readers take the newest
    (:func:`read_users`), so the old rows are never deleted and stay the current table when
    the reload is refused.  It is refused as a whole if two non-null e-mails are equal
    ignoring case, a branch does not exist, a role is neither Super Admin nor Admin ignoring
    case (null is allowed), or a username or e-mail is too long.  Ids follow the incoming
    ``user_id`` order.
    """
    spark = new_rows.sparkSession
    fixed = cut_lineage(new_rows.select(*[f.name for f in USERS.fields]))
    branch_ids = branches.select("branch_id").distinct()
    unknown = fixed.where(F.col("branch_id").isNotNull()).join(branch_ids, "branch_id", "left_anti")
    emails = fixed.where(F.col("email").isNotNull()).select(F.lower("email").alias("e"))
    stats = fixed.agg(
        F.count_if(F.col("role").isNotNull() & canonical_role("role").isNull()).alias("unknown role"),
        F.count_if(F.char_length("username") > MAX_LENGTHS["username"]).alias("long username"),
        F.count_if(F.char_length("email") > MAX_LENGTHS["email"]).alias("long email"),
    ).first().asDict()
    stats["unknown branch_id"] = unknown.count()
    stats["repeated email"] = emails.count() - emails.distinct().count()
    broken = _violations(stats)
    if broken:
        raise ConstraintError("user reload refused: " + ", ".join(broken))
    renumbered = consecutive_numbers(fixed.withColumnRenamed("user_id", "incoming_id"), "incoming_id", "user_id")
    version = write_next_version(renumbered.select(*[f.name for f in USERS.fields]), users_dir)
    return read_version(spark, users_dir, version, USERS)


def read_users(spark: SparkSession, users_dir: str) -> DataFrame:
    """The current user table kept by :func:`reload_user_rows`."""
    return read_latest(spark, users_dir, USERS)


def reload_users(spark: SparkSession, root: str, users_dir: str | None = None) -> DataFrame:
    """Reload the users under ``root`` into a user table (a new one unless ``users_dir``)."""
    t = Tables(spark, root)
    return reload_user_rows(t.users, t.branches, users_dir or fresh_dir(spark, "users"))


def new_feed_payments(feed: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct feed payments whose id is not stored yet, in the stored payment form."""
    distinct = feed.dropDuplicates(["payment_id"]).select(*PAYMENT_COLUMNS)
    return without_stored(distinct, payments, "payment_id")


def update_ledger(spark: SparkSession, sales: DataFrame, payments: DataFrame, ledger_dir: str) -> DataFrame:
    """Write the ledger over the current sales and payments as the next version; return it.

    It starts from the newest completed version, whatever sales and payments came since.
    """
    started = latest_version(spark, ledger_dir) is not None
    previous = read_latest(spark, ledger_dir, MAINTAINED_LEDGER) if started else None
    version = write_next_version(balances.refresh_balances(sales, payments, previous), ledger_dir)
    return read_version(spark, ledger_dir, version, LEDGER)


def merge_payments(
    spark: SparkSession, sales: DataFrame, payments: DataFrame, feed: DataFrame, ledger_dir: str
) -> DataFrame:
    """Store the feed's new payments beside the ledger, then bring the ledger up to date.

    Payments merged by earlier runs are kept in ``ledger_dir`` and count again, so one feed never
    erases another.  If a run fails between the two steps, the next one counts its payments.
    """
    merged_dir = f"{ledger_dir.rstrip('/')}/payments"
    stored = payments.select(*PAYMENT_COLUMNS)

    def all_payments() -> DataFrame:
        return stored.unionByName(read_parquet(spark, merged_dir, "payment_splits")) if exists(spark, merged_dir) else stored

    new_feed_payments(feed, all_payments()).write.mode("append").parquet(merged_dir)
    return update_ledger(spark, sales, all_payments(), ledger_dir)


def refresh_balances(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Merge the feed's new payments into the ledger, recomputing only the sales they touch."""
    t = Tables(spark, root)
    return merge_payments(spark, t.sales, t.payments, t.feed, ledger_dir or fresh_dir(spark, "ledger-versions"))


def _with_entered(stored: DataFrame, entered_dir: str, name: str) -> DataFrame:
    """A stored table together with the rows entered since, which are kept in a folder of their own."""
    spark = stored.sparkSession
    return stored.unionByName(read_parquet(spark, entered_dir, name)) if exists(spark, entered_dir) else stored


def enter_sales(
    batch: DataFrame,
    sales: DataFrame,
    branches: DataFrame,
    users: DataFrame,
    store_dir: str,
    user_id: int = HEAD_OFFICE,
    as_of: dt.date = ENTRY_DAY,
) -> DataFrame:
    """Validate a batch of sales for one user and append the accepted ones under ``store_dir``.

    ``sales`` is never written to: entered sales are kept beside it and count in later batches.
    Returns every batch row with its outcome.  The judged batch is fixed before the append, so
    re-evaluating it later cannot reject its own rows as duplicates.
    """
    entered = f"{store_dir.rstrip('/')}/customer_sales"
    scope = access.scope_of(users, user_id)
    outcomes = cut_lineage(entry.sale_outcomes(batch, _with_entered(sales, entered, "customer_sales"), branches, scope, as_of))
    entry.accepted_sales(outcomes).write.mode("append").parquet(entered)
    return outcomes


def enter_payments(
    batch: DataFrame,
    payments: DataFrame,
    sales: DataFrame,
    users: DataFrame,
    store_dir: str,
    user_id: int = HEAD_OFFICE,
    as_of: dt.date = ENTRY_DAY,
) -> DataFrame:
    """Validate a batch of payments, append the accepted ones, and bring the ledger up to date.

    Payments, the sales entered before and the ledger's versions are kept under ``store_dir``.
    Returns every batch row with its outcome.
    """
    entered, store = f"{store_dir.rstrip('/')}/payment_splits", store_dir.rstrip("/")
    sales = _with_entered(sales, f"{store}/customer_sales", "customer_sales")
    scope = access.scope_of(users, user_id)
    outcomes = cut_lineage(entry.payment_outcomes(batch, _with_entered(payments, entered, "payment_splits"), sales, scope, as_of))
    entry.accepted_payments(outcomes).write.mode("append").parquet(entered)
    update_ledger(batch.sparkSession, sales, _with_entered(payments, entered, "payment_splits"), f"{store}/ledger")
    return outcomes


def ingest_sales(
    spark: SparkSession, root: str, store_dir: str | None = None, user_id: int = HEAD_OFFICE, as_of: dt.date = ENTRY_DAY
) -> DataFrame:
    """Enter the submitted sales: each with its new id, or the reason it was refused."""
    t = Tables(spark, root)
    return enter_sales(t.sale_batch, t.sales, t.branches, t.users, store_dir or fresh_dir(spark, "entries"), user_id, as_of)


def ingest_payments(
    spark: SparkSession, root: str, store_dir: str | None = None, user_id: int = HEAD_OFFICE, as_of: dt.date = ENTRY_DAY
) -> DataFrame:
    """Enter the submitted payments and refresh the ledger: each with its new id, or the reason it was refused."""
    t = Tables(spark, root)
    return enter_payments(t.payment_batch, t.payments, t.sales, t.users, store_dir or fresh_dir(spark, "entries"), user_id, as_of)


__all__ = [
    "ConstraintError",
    "build_ledger",
    "consecutive_numbers",
    "enter_payments",
    "enter_sales",
    "ingest_payments",
    "ingest_sales",
    "load_branch_rows",
    "load_branches",
    "merge_payments",
    "new_feed_payments",
    "refresh_balances",
    "reload_user_rows",
    "read_users",
    "reload_users",
    "update_ledger",
    "write_ledger",
]



# The users renumbered 1..n in the order of their incoming ids.
RELOAD_USERS_SQL = """
SELECT row_number() OVER (ORDER BY user_id) AS user_id, username, branch_id, role, email FROM users
"""


def _outcome(column: str, value: str) -> str:
    return f"CASE WHEN v.reason IS NULL THEN {value} END AS {column}"


# Outcome of every submitted sale for head office on the default day, against the stored sales before the append.
INGEST_SALES_SQL = f"""
WITH v AS ({entry.VALIDATE_SALES_SQL}),
r AS ({entry.RESOLVE_BRANCH_IDS_SQL}),
mx AS (SELECT COALESCE(MAX(sale_id), 0) AS m FROM customer_sales)
SELECT b.row_no, v.reason,
       {_outcome("sale_id", "mx.m + b.row_no")},
       {_outcome("branch_id", "r.branch_id")},
       {_outcome("date", f"COALESCE(b.date, DATE '{ENTRY_DAY.isoformat()}')")},
       {_outcome("name", "b.name")},
       {_outcome("mobile_number", "b.mobile_number")},
       {_outcome("product_name", "upper(b.product_name)")},
       {_outcome("gross_sales", "CAST(round(b.gross_sales, 2) AS DECIMAL(12,2))")},
       {_outcome("status", "lower(COALESCE(b.status, 'open'))")}
FROM sale_batch b JOIN v ON b.row_no = v.row_no LEFT JOIN r ON b.row_no = r.row_no, mx
"""

# Outcome of every submitted payment for head office on the default day, against the stored payments.
INGEST_PAYMENTS_SQL = f"""
WITH v AS ({entry.VALIDATE_PAYMENTS_SQL}),
mx AS (SELECT COALESCE(MAX(payment_id), 0) AS m FROM payment_splits)
SELECT b.row_no, v.reason,
       {_outcome("payment_id", "mx.m + b.row_no")},
       {_outcome("sale_id", "b.sale_id")},
       {_outcome("payment_date", f"COALESCE(b.payment_date, DATE '{ENTRY_DAY.isoformat()}')")},
       {_outcome("amount_paid", "CAST(round(b.amount_paid, 2) AS DECIMAL(12,2))")},
       {_outcome("payment_method", "CASE lower(b.payment_method) WHEN 'cash' THEN 'Cash' WHEN 'upi' THEN 'UPI' "
                                   "WHEN 'card' THEN 'Card' END")}
FROM payment_batch b JOIN v ON b.row_no = v.row_no, mx
"""
