"""Only the buckets that a batch pays are rewritten, and the ledger equals one built anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feeledger.operators import balances
from feeledger.plans import bucketed
from feeledger.plans.bucketed import BucketedLedger
from tests.sqlcheck import difference


def built(sales, payments):
    return sorted(balances.build_ledger(sales, payments).collect(), key=str)


def test_one_payment_rewrites_one_bucket(spark, edge, scratch):
    store = BucketedLedger(spark, scratch)
    current = lambda sales, upto=None: sorted(store.ledger(sales, upto).collect(), key=str)
    pick = lambda *ids: edge.payments.where(F.col("payment_id").isin(*ids))
    store.pay(pick(1, 3, 4, 5, 8), 0)
    assert current(edge.sales) == built(edge.sales, pick(1, 3, 4, 5, 8)) and len(store.rewritten(0)) > 1
    store.pay(pick(1, 2), 1)
    assert len(store.rewritten(1)) == 1
    # A batch of known payments, then one that is run again, and one that also pays a sale not entered yet.
    store.pay(pick(1, 2, 3), 2)
    assert store.rewritten(2) == []
    for _ in range(2):
        store.pay(pick(6, 7, 2), 3)
    assert current(edge.sales) == built(edge.sales, edge.payments)
    assert current(edge.sales.where("sale_id != 5")) == built(edge.sales.where("sale_id != 5"), edge.payments)
    assert current(edge.sales, 1) == built(edge.sales, pick(1, 2, 3, 4, 5, 8))
    # A sale that was closed since shows so, without a payment.
    closed = edge.sales.withColumn("status", F.lit("close")).withColumn("gross_sales", F.lit(80).cast("decimal(12,2)"))
    assert current(closed) == built(closed, edge.payments)


def test_batch_resumed_between_its_steps(spark, edge, scratch, monkeypatch):
    store = BucketedLedger(spark, scratch)
    store.pay(edge.payments.where("payment_id <= 4"), 0)
    write = bucketed.write_buckets

    def stopping(rows, table_dir, *at):
        if table_dir.endswith("received"):
            raise KeyboardInterrupt
        write(rows, table_dir, *at)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(bucketed, "write_buckets", stopping)
        store.pay(edge.payments, 1)
    assert sorted(store.ledger(edge.sales).collect(), key=str) == built(edge.sales, edge.payments.where("payment_id <= 4"))
    store.pay(edge.payments, 1)
    assert sorted(store.ledger(edge.sales).collect(), key=str) == built(edge.sales, edge.payments)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    assert difference(bucketed.bucketed_ledger(spark, root), balances.LEDGER_WITH_FEED_SQL, root) is None
