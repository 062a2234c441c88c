"""Books are taken over whole: each row is admitted or refused, and what is admitted holds together."""

from __future__ import annotations

import pytest

from feeledger.plans import book_import
from feeledger.schema import BRANCHES, PAYMENTS, SALES, TABLE_SCHEMAS, USERS
from feeledger.sources.tables import load_table
from tests.conftest import D, money
from tests.sqlcheck import difference
from tests.test_plans import plan


def write_books(spark, root):
    # Accounts, students and mobile numbers are made up for the test.
    day = D(2025, 1, 1)
    sale = lambda i, branch, mobile, status="open": (i, branch, day, f"Student {i}", mobile, "AI", money(100), status)
    rows = {
        "branches": (BRANCHES, [(1, "North", "A"), (2, None, "B"), (3, "South", "C")]),
        "users": (
            USERS,
            [
                (1, "a", 2, "Admin", "x@example.com"),  # its branch is refused, so the address is free
                (2, "b", 1, "Admin", "X@example.com"),
                (3, "c", None, "super admin", "x@EXAMPLE.com"),
                (4, "d", 1, "Guest", None),
                (5, "e", 3, None, None),
            ],
        ),
        "customer_sales": (
            SALES,
            [sale(1, 1, "7", "paid"), sale(2, 9, "7"), sale(3, 1, "7"), sale(4, 3, "7"), sale(5, 3, "7"), sale(6, None, None), sale(7, 1, None)],
        ),
        "payment_splits": (PAYMENTS, [(i, s, day, money(5), m) for i, s, m in [(1, 3, "UPI"), (2, 4, "UPI"), (3, None, "UPI"), (4, 3, "UPI"), (5, 6, "x" * 51), (6, 1, None)]]),
    }
    for table, (schema, values) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(f"{root}/{table}.parquet")


def test_refuses_with_the_first_reason(spark, scratch):
    write_books(spark, f"{scratch}/old")
    got = {tuple(r) for r in book_import.import_books(spark, f"{scratch}/old", f"{scratch}/new").collect()}
    assert got == {
        ("branches", 2, "column_rule"),
        ("users", 1, "unknown_parent"),
        ("users", 3, "duplicate"),
        ("users", 4, "column_rule"),
        ("customer_sales", 1, "column_rule"),
        ("customer_sales", 2, "unknown_parent"),
        ("customer_sales", 4, "duplicate"),
        ("customer_sales", 5, "duplicate"),
        ("payment_splits", 2, "unknown_parent"),
        ("payment_splits", 5, "column_rule"),
        ("payment_splits", 6, "unknown_parent"),
    }
    for table, schema in TABLE_SCHEMAS.items():
        if table in book_import.TABLES:
            both = [r for part in ("clean", "quarantine") for r in load_table(spark, f"{scratch}/new/{part}", table).collect()]
            assert sorted(both, key=str) == sorted(load_table(spark, f"{scratch}/old", table).collect(), key=str)
    assert book_import.import_books(spark, f"{scratch}/new/clean").collect() == []


def test_few_unknown_references_sort_no_rows(spark, data_dir):
    payments, sales = (load_table(spark, f"{data_dir}/sf0.01", t) for t in ("payment_splits", "customer_sales"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # the tables are small, and count as large here
    try:
        text = plan(book_import.judge(payments, "payment_splits", {"customer_sales": sales}))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert difference(book_import.import_books(spark, root), book_import.REFUSED_ROWS_SQL, root) is None
