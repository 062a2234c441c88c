"""Audits find planted problems and nothing on clean tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from feeledger.operators import quality
from feeledger.schema import PAYMENTS


def test_orphans(edge):
    batch = edge.payment_batch
    rows = quality.orphan_references(edge.sales, edge.users, edge.payments, batch, edge.branches).collect()
    assert [(r.fk, r.row_key, r.ref_id) for r in rows] == [("payment_batch.sale_id", 6, 99)]


def test_duplicate_keys(edge):
    rows = {(r.key_name, r.key_value): r.occurrences for r in quality.duplicate_key_audit(
        edge.branches, edge.sales, edge.users, edge.payments, edge.sale_batch).collect()}
    assert rows[("sale_batch.mobile_number", "9000000009")] == 2
    assert rows[("sale_batch.mobile_number", "9000000012")] == 2
    assert not any(k[0].startswith("customer_sales") for k in rows)


def test_duplicate_emails_ignore_case(spark, edge):
    # The e-mail address is made up for the test.
    users = edge.users.withColumn("email", F.when(F.col("user_id") == 2, "U1@Example.com").otherwise(F.col("email")))
    rows = quality.duplicate_keys(users, "users.email", F.lower("email")).collect()
    assert [(r.key_value, r.occurrences) for r in rows] == [("u1@example.com", 2)]


def test_column_violations(edge):
    rows = {(r.table_name, r.row_key, r.column_name, r.rule) for r in quality.column_violations(
        edge.branches, edge.sales, edge.users, edge.payments, edge.sale_batch).collect()}
    assert rows == {
        ("sale_batch", 7, "status", "enum"),
        ("sale_batch", 8, "gross_sales", "decimal_range"),
    }


def test_column_violations_count_characters(spark, edge):
    # Devanagari text: 100 characters but far more bytes.
    name = "क" * 100
    branches = edge.branches.withColumn("branch_admin_name", F.lit(name))
    rows = quality.column_violations(branches, edge.sales.limit(0), edge.users.limit(0), edge.payments.limit(0),
                                     edge.sale_batch.limit(0)).collect()
    assert rows == []


def test_normalize_enums_is_idempotent(spark, edge):
    odd = edge.sales.withColumn("product_name", F.when(F.col("sale_id") == 1, "ds").when(
        F.col("sale_id") == 2, "AI ").otherwise(F.col("product_name"))).withColumn(
        "status", F.when(F.col("sale_id") == 3, "OPEN").otherwise(F.col("status")))
    once = quality.normalize_enums(odd)
    rows = {r.sale_id: r for r in once.collect()}
    assert rows[1].product_name == "DS" and rows[2].product_name is None and rows[3].status == "open"
    assert sorted(quality.normalize_enums(once).collect()) == sorted(once.collect())


def test_double_entries(spark, edge):
    copies = spark.createDataFrame(
        [(20, 1, None, Decimal("3000.00"), "Cash"), (21, 8, None, None, "UPI"), (22, 8, None, None, "UPI")], PAYMENTS
    )
    payments = edge.payments.unionByName(copies.withColumn("payment_date", F.lit(None).cast("date")))
    rows = {r.payment_id: (r.original_payment_id, r.copies) for r in quality.double_entry_payments(payments).collect()}
    assert rows == {22: (21, 2)}


def test_namesakes(edge):
    rows = {r.branch_id: (r.group_size, r.lowest_branch_id) for r in quality.namesake_branches(edge.branches).collect()}
    assert rows == {1: (2, 1), 4: (2, 1)}


def test_access_gaps(edge):
    rows = {(r.issue, r.key_id) for r in quality.access_gaps(edge.users, edge.branches).collect()}
    assert rows == {
        ("branch_without_admin", 2),
        ("branch_without_admin", 3),
        ("branch_without_admin", 4),
        ("user_sees_nothing", 3),
        ("user_sees_nothing", 4),
    }
