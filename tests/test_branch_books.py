"""Each branch gets exactly its own sales and payments, and a new export replaces the last."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from feeledger.operators import balances
from feeledger.plans import branch_books
from feeledger.schema import LEDGER, PAYMENTS
from tests.conftest import money
from tests.sqlcheck import difference


def held(df):
    return {r.branch_id: (r.sales_count, r.payments_count, r.received_total) for r in df.collect()}


def test_copies_are_apart_and_replaced(spark, edge, scratch):
    export = lambda branches, sales: held(branch_books.export_books(branches, sales, edge.payments, scratch))
    first = {1: (2, 2, money(5000)), 2: (4, 5, money(29100)), 3: (0, 0, money(0)), 4: (1, 0, money(0))}
    assert export(edge.branches, edge.sales) == first
    # A branch's folder alone holds whole rows, and nobody else's.
    own = spark.read.schema(LEDGER).parquet(f"{scratch}/sales/branch=2").where("sale_id is not null")
    ledger = balances.build_ledger(edge.sales, edge.payments)
    assert sorted(own.collect(), key=str) == sorted(ledger.where("branch_id = 2").collect(), key=str)
    paid = spark.read.schema(PAYMENTS).parquet(f"{scratch}/payments/branch=1").where("payment_id is not null")
    assert sorted(paid.collect()) == sorted(edge.payments.where("sale_id in (1, 2)").collect())

    assert export(edge.branches, edge.sales) == first
    # Branch 4 loses its only sale to branch 3, and branch 1 is closed for good.
    moved = edge.sales.withColumn("branch_id", F.when(F.col("branch_id") == 4, 3).otherwise(F.col("branch_id")))
    assert export(edge.branches.where("branch_id > 1"), moved) == {2: first[2], 3: (1, 0, money(0)), 4: (0, 0, money(0))}
    assert branch_books.read_copies(spark, scratch, "sales").where("branch in (1, 4)").count() == 0
    assert branch_books.read_copies(spark, scratch, "payments").where("branch = 1").count() == 0


def test_large_branches_are_split(spark, edge, scratch):
    many = spark.range(20_000).select(F.col("id").alias("sale_id"), F.lit(1).cast("bigint").alias("branch_id"), F.sha2(F.col("id").cast("string"), 512).alias("name"))
    sales = edge.sales.limit(0).unionByName(many, allowMissingColumns=True)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        got = held(branch_books.export_books(edge.branches, sales.repartition(8), edge.payments, scratch))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert got[1][0] == 20_000
    assert len(glob.glob(f"{scratch}/sales/branch=1/*.parquet")) > 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    assert difference(branch_books.export_branch_books(spark, root, scratch), branch_books.BRANCH_BOOKS_SQL, root) is None
