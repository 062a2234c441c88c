"""Audits of the stored tables: references, uniqueness, column rules and suspect entries.

Parquet tables enforce none of the operational schema's constraints, so they are checked
with queries instead.  Every audit returns offending rows only; a clean table gives none.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.functions.domains import canonical_product, canonical_role, canonical_status
from feeledger.functions.money import exceeds_money_range
from feeledger.schema import MAX_LENGTHS

ORPHAN_REFERENCES_SQL = """
SELECT 'customer_sales.branch_id' AS fk, sale_id AS row_key, branch_id AS ref_id FROM customer_sales
 WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)
UNION ALL
SELECT 'users.branch_id', user_id, branch_id FROM users
 WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)
UNION ALL
SELECT 'payment_splits.sale_id', payment_id, sale_id FROM payment_splits
 WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT sale_id FROM customer_sales)
UNION ALL
SELECT 'payment_batch.sale_id', row_no, sale_id FROM payment_batch
 WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT sale_id FROM customer_sales)
"""


def _dup_sql(name: str, table: str, value: str) -> str:
    return (
        f"SELECT '{name}' AS key_name, CAST({value} AS VARCHAR) AS key_value, COUNT(*) AS occurrences "
        f"FROM {table} WHERE {value} IS NOT NULL GROUP BY 2 HAVING COUNT(*) > 1"
    )


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    [
        _dup_sql("branches.branch_id", "branches", "branch_id"),
        _dup_sql("customer_sales.sale_id", "customer_sales", "sale_id"),
        _dup_sql("customer_sales.mobile_number", "customer_sales", "mobile_number"),
        _dup_sql("users.user_id", "users", "user_id"),
        _dup_sql("users.email", "users", "lower(email)"),
        _dup_sql("payment_splits.payment_id", "payment_splits", "payment_id"),
        _dup_sql("sale_batch.mobile_number", "sale_batch", "mobile_number"),
    ]
)


def _rule_sql(table: str, key: str, column: str, rule: str, broken: str) -> str:
    return f"SELECT '{table}' AS table_name, {key} AS row_key, '{column}' AS column_name, '{rule}' AS rule FROM {table} WHERE {broken}"


def _sales_rules_sql(table: str, key: str) -> list[str]:
    return [
        _rule_sql(table, key, "name", "max_length", "length(name) > 100"),
        _rule_sql(table, key, "mobile_number", "max_length", "length(mobile_number) > 15"),
        _rule_sql(table, key, "product_name", "max_length", "length(product_name) > 30"),
        _rule_sql(table, key, "gross_sales", "decimal_range", "abs(round(gross_sales, 2)) > 9999999999.99"),
        _rule_sql(table, key, "status", "enum", "lower(status) NOT IN ('open', 'close')"),
    ]


COLUMN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [
        _rule_sql("branches", "branch_id", "branch_name", "not_null", "branch_name IS NULL"),
        _rule_sql("branches", "branch_id", "branch_admin_name", "not_null", "branch_admin_name IS NULL"),
        _rule_sql("branches", "branch_id", "branch_name", "max_length", "length(branch_name) > 100"),
        _rule_sql("branches", "branch_id", "branch_admin_name", "max_length", "length(branch_admin_name) > 100"),
        *_sales_rules_sql("customer_sales", "sale_id"),
        _rule_sql("users", "user_id", "username", "max_length", "length(username) > 100"),
        _rule_sql("users", "user_id", "email", "max_length", "length(email) > 255"),
        _rule_sql("users", "user_id", "role", "enum", "lower(role) NOT IN ('super admin', 'admin')"),
        _rule_sql("payment_splits", "payment_id", "payment_method", "max_length", "length(payment_method) > 50"),
        _rule_sql(
            "payment_splits", "payment_id", "amount_paid", "decimal_range", "abs(round(amount_paid, 2)) > 9999999999.99"
        ),
        *_sales_rules_sql("sale_batch", "row_no"),
    ]
)

NORMALIZE_ENUMS_SQL = """
SELECT sale_id, branch_id, date, name, mobile_number,
       CASE lower(product_name) WHEN 'ai' THEN 'AI' WHEN 'ds' THEN 'DS' WHEN 'da' THEN 'DA' WHEN 'ba' THEN 'BA'
         WHEN 'fsd' THEN 'FSD' WHEN 'sql' THEN 'SQL' WHEN 'ml' THEN 'ML' END AS product_name,
       gross_sales,
       CASE lower(status) WHEN 'open' THEN 'open' WHEN 'close' THEN 'close' END AS status
FROM customer_sales
"""

DOUBLE_ENTRY_PAYMENTS_SQL = """
SELECT payment_id, sale_id, original_payment_id, copies
FROM (SELECT payment_id, sale_id,
             MIN(payment_id) OVER w AS original_payment_id, COUNT(*) OVER w AS copies
      FROM payment_splits
      WINDOW w AS (PARTITION BY sale_id, payment_date, amount_paid, payment_method)) t
WHERE payment_id > original_payment_id
"""

NAMESAKE_BRANCHES_SQL = """
SELECT branch_id, branch_name, lower(branch_name) AS name_key,
       COUNT(*) OVER (PARTITION BY lower(branch_name)) AS group_size,
       MIN(branch_id) OVER (PARTITION BY lower(branch_name)) AS lowest_branch_id
FROM branches
QUALIFY group_size > 1
"""


def orphans(child: DataFrame, fk_name: str, row_key: str, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``ref`` names no ``parent_key`` in ``parent``.

    The child's distinct references are checked first (partial aggregation collapses a hot
    reference to one row per task), and only the missing ones are joined back to the child
    rows, a small side that AQE broadcasts when its measured size allows.
    """
    keys = parent.select(F.col(parent_key).alias(ref)).where(F.col(ref).isNotNull()).distinct()
    refs = child.select(ref).where(F.col(ref).isNotNull()).distinct()
    missing_refs = refs.join(keys, ref, "left_anti")
    missing = child.join(missing_refs, ref, "left_semi")
    return missing.select(
        F.lit(fk_name).alias("fk"), F.col(row_key).cast("bigint").alias("row_key"), F.col(ref).alias("ref_id")
    )


def orphan_references(
    sales: DataFrame, users: DataFrame, payments: DataFrame, payment_batch: DataFrame, branches: DataFrame
) -> DataFrame:
    """The four foreign keys: sales and users to branches, payments and payment batch to sales."""
    return (
        orphans(sales, "customer_sales.branch_id", "sale_id", "branch_id", branches, "branch_id")
        .unionByName(orphans(users, "users.branch_id", "user_id", "branch_id", branches, "branch_id"))
        .unionByName(orphans(payments, "payment_splits.sale_id", "payment_id", "sale_id", sales, "sale_id"))
        .unionByName(orphans(payment_batch, "payment_batch.sale_id", "row_no", "sale_id", sales, "sale_id"))
    )


def duplicate_keys(df: DataFrame, key_name: str, key: Column | str) -> DataFrame:
    """Non-null values of ``key`` that occur in two or more rows, with their counts."""
    return repeated_values(df, [(key_name, key)])


def repeated_values(df: DataFrame, keys: Sequence[tuple[str, Column | str]]) -> DataFrame:
    """Repeated non-null values of several keys of one table.

    Each key is counted in its own type, reading only its own column; just the repeated values
    become text.
    """

    def repeated(name: str, key: Column | str) -> DataFrame:
        values = df.select((F.col(key) if isinstance(key, str) else key).alias("key")).where(F.col("key").isNotNull())
        counted = values.groupBy("key").agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
        return counted.select(F.lit(name).alias("key_name"), F.col("key").cast("string").alias("key_value"), "occurrences")

    return reduce(DataFrame.unionByName, [repeated(name, key) for name, key in keys])


def duplicate_key_audit(
    branches: DataFrame, sales: DataFrame, users: DataFrame, payments: DataFrame, sale_batch: DataFrame
) -> DataFrame:
    """Repeated values of every declared key and unique column; e-mails compare in lower case."""
    return (
        repeated_values(branches, [("branches.branch_id", "branch_id")])
        .unionByName(
            repeated_values(
                sales, [("customer_sales.sale_id", "sale_id"), ("customer_sales.mobile_number", "mobile_number")]
            )
        )
        .unionByName(repeated_values(users, [("users.user_id", "user_id"), ("users.email", F.lower("email"))]))
        .unionByName(repeated_values(payments, [("payment_splits.payment_id", "payment_id")]))
        .unionByName(repeated_values(sale_batch, [("sale_batch.mobile_number", "mobile_number")]))
    )


def _too_long(column: str) -> tuple[str, str, Column]:
    return column, "max_length", F.char_length(column) > F.lit(MAX_LENGTHS[column])


def _not_null(column: str) -> tuple[str, str, Column]:
    return column, "not_null", F.col(column).isNull()


def _out_of_range(column: str) -> tuple[str, str, Column]:
    return column, "decimal_range", exceeds_money_range(column)


def _enum(column: str, canonical: Column) -> tuple[str, str, Column]:
    return column, "enum", F.col(column).isNotNull() & canonical.isNull()


def rule_breaks(df: DataFrame, table_name: str, row_key: str, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One row per row, column and broken rule, from ``(column, rule, broken)`` triples.

    All rules of a table are evaluated in one pass: each row builds an array of the breaks it
    has and the array is exploded, so the table is scanned once.
    """
    breaks = F.array(*[F.when(broken, F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"))) for c, r, broken in rules])
    found = df.select(
        F.col(row_key).cast("bigint").alias("row_key"),
        F.explode(F.filter(breaks, lambda b: b.isNotNull())).alias("b"),
    )
    return found.select(F.lit(table_name).alias("table_name"), "row_key", "b.column_name", "b.rule")


def _sales_rules() -> list[tuple[str, str, Column]]:
    return [
        _too_long("name"),
        _too_long("mobile_number"),
        _too_long("product_name"),
        _out_of_range("gross_sales"),
        _enum("status", canonical_status("status")),
    ]


def column_rules(table: str) -> list[tuple[str, str, Column]]:
    """The declared column rules of a table, as ``(column, rule, broken)``.

    Lengths count Unicode characters.  A null breaks only a not-null rule.
    """
    return {
        "branches": lambda: [
            _not_null("branch_name"),
            _not_null("branch_admin_name"),
            _too_long("branch_name"),
            _too_long("branch_admin_name"),
        ],
        "users": lambda: [_too_long("username"), _too_long("email"), _enum("role", canonical_role("role"))],
        "customer_sales": _sales_rules,
        "payment_splits": lambda: [_too_long("payment_method"), _out_of_range("amount_paid")],
        "sale_batch": _sales_rules,
    }[table]()


def column_violations(
    branches: DataFrame, sales: DataFrame, users: DataFrame, payments: DataFrame, sale_batch: DataFrame
) -> DataFrame:
    """Breaks of the declared column rules: not null, text length, decimal range, allowed values."""
    return (
        rule_breaks(branches, "branches", "branch_id", column_rules("branches"))
        .unionByName(rule_breaks(sales, "customer_sales", "sale_id", column_rules("customer_sales")))
        .unionByName(rule_breaks(users, "users", "user_id", column_rules("users")))
        .unionByName(rule_breaks(payments, "payment_splits", "payment_id", column_rules("payment_splits")))
        .unionByName(rule_breaks(sale_batch, "sale_batch", "row_no", column_rules("sale_batch")))
    )


def normalize_enums(sales: DataFrame) -> DataFrame:
    """Sales with product and status in canonical spelling; unknown values become null."""
    return sales.withColumn("product_name", canonical_product("product_name")).withColumn(
        "status", canonical_status("status")
    )


DOUBLE_ENTRY_KEYS = ["sale_id", "payment_date", "amount_paid", "payment_method"]


def double_entry_payments(payments: DataFrame) -> DataFrame:
    """Payments repeating an earlier payment's sale, date, amount and method under a new id.

    Groups compare exactly, with null equal to null.  Groups are counted first (partial
    aggregation), only groups with copies are joined back, and the earliest payment of a
    group is not reported.  Nothing is removed.
    """
    groups = (
        payments.groupBy(*DOUBLE_ENTRY_KEYS)
        .agg(F.min("payment_id").alias("original_payment_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    p, g = payments.alias("p"), groups.alias("g")
    same = None
    for key in DOUBLE_ENTRY_KEYS:
        test = F.col(f"p.{key}").eqNullSafe(F.col(f"g.{key}"))
        same = test if same is None else same & test
    joined = p.join(g, same, "inner").where(F.col("p.payment_id") > F.col("g.original_payment_id"))
    return joined.select("p.payment_id", "p.sale_id", "g.original_payment_id", "g.copies")


def namesake_branches(branches: DataFrame) -> DataFrame:
    """Branches whose names collide ignoring case (spaces significant), with the lookup winner."""
    keyed = branches.select("branch_id", "branch_name", F.lower("branch_name").alias("name_key"))
    groups = (
        keyed.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("branch_id").alias("lowest_branch_id"))
        .where(F.col("group_size") > 1)
    )
    return keyed.join(groups, "name_key", "inner").select(
        "branch_id", "branch_name", "name_key", "group_size", "lowest_branch_id"
    )


# Access gaps: branches no Admin covers, users who see nothing, Admins of unknown branches.
ACCESS_GAPS_SQL = """
SELECT 'branch_without_admin' AS issue, b.branch_id AS key_id FROM branches b
 WHERE b.branch_id NOT IN (SELECT branch_id FROM users WHERE role = 'Admin' AND branch_id IS NOT NULL)
UNION ALL
SELECT 'user_sees_nothing', user_id FROM users
 WHERE NOT COALESCE(role = 'Super Admin' OR (role = 'Admin' AND branch_id IS NOT NULL), false)
UNION ALL
SELECT 'admin_of_unknown_branch', user_id FROM users
 WHERE role = 'Admin' AND branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)
"""


def access_gaps(users: DataFrame, branches: DataFrame) -> DataFrame:
    """Gaps in who can see what, one row per finding with the branch or user it concerns.

    ``branch_without_admin``: a branch no Admin is assigned to (only Super Admins see it).
    ``user_sees_nothing``: a user with no role, another role, or an Admin without a branch.
    ``admin_of_unknown_branch``: an Admin whose branch is not in ``branches``; their sales
    would be visible, but the branch has no name or administrator.
    """
    admins = users.where((F.col("role") == "Admin") & F.col("branch_id").isNotNull())
    uncovered = branches.select("branch_id").join(admins.select("branch_id"), "branch_id", "left_anti")
    sees = (F.col("role") == "Super Admin") | ((F.col("role") == "Admin") & F.col("branch_id").isNotNull())
    blind = users.where(~F.coalesce(sees, F.lit(False))).select("user_id")
    stray = admins.join(branches.select("branch_id"), "branch_id", "left_anti").select("user_id")
    return (
        uncovered.select(F.lit("branch_without_admin").alias("issue"), F.col("branch_id").alias("key_id"))
        .unionByName(blind.select(F.lit("user_sees_nothing").alias("issue"), F.col("user_id").alias("key_id")))
        .unionByName(stray.select(F.lit("admin_of_unknown_branch").alias("issue"), F.col("user_id").alias("key_id")))
    )
