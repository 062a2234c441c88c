"""Closing days in several runs changes nothing, and the history gives every closed day back."""

from __future__ import annotations

import datetime as dt

import pytest

from feeledger.operators import balances
from feeledger.plans import closings
from feeledger.schema import PAYMENT_FEED
from feeledger.sources.tables import Tables
from tests.conftest import money
from tests.sqlcheck import difference


def test_closing_resumed_between_days(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    write, written = closings.write_version, []

    def stopping(rows, folder, version):
        if len(written) == 9:
            raise KeyboardInterrupt
        written.append(write(rows, folder, version))

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(closings, "write_version", stopping)
        closings.close_days(t.sales, t.payments, t.feed, scratch)
    whole = closings.close_days(t.sales, t.payments, t.feed, scratch)
    assert difference(whole, closings.DAILY_BRANCH_CLOSING_SQL, root) is None
    days = closings.arrival_days(t.feed)
    last = closings.ledger_on(spark, scratch, days[-1])
    assert difference(last, balances.LEDGER_WITH_FEED_SQL, root) is None
    # The history gives back the ledger of any closed day.
    history = closings.sale_history(spark, root).persist()
    for day in (days[0], days[10], days[-1]):
        stored = closings.ledger_on(spark, scratch, day).select("sale_id", "received_amount", "pending_amount")
        assert sorted(closings.balances_on(history, day).collect()) == sorted(stored.collect())


def test_a_day_stores_only_the_sales_paid_on_it(spark, edge, scratch):
    day = lambda n: dt.datetime(2028, 1, n, 9)
    sales = edge.sales.select("sale_id", "branch_id", "gross_sales").orderBy("sale_id").collect()
    first, no_gross = sales[0], next(s for s in sales if s.gross_sales is None)
    rows = [
        (101, first.sale_id, None, money(70), None, day(3)),
        (102, no_gross.sale_id, None, money(5), None, day(4)),
        (103, first.sale_id, None, money(30), None, day(6)),
    ]
    closed = closings.close_days(edge.sales, edge.payments, spark.createDataFrame(rows, PAYMENT_FEED), scratch)
    stored = {(r.v, r.sale_id, r.paid) for r in spark.read.parquet(f"{scratch}/changes").collect()}
    version = lambda n: closings.version_of(dt.date(2028, 1, n))
    assert stored == {(version(3), first.sale_id, money(70)), (version(4), no_gross.sale_id, money(5)), (version(6), first.sale_id, money(30))}
    got = {tuple(r) for r in closed.collect()}
    expected = set()
    for n in (3, 4, 6):
        ledger = closings.ledger_on(spark, scratch, dt.date(2028, 1, n))
        assert ledger.count() == len(sales)
        expected |= {(dt.date(2028, 1, n), *r) for r in ledger.groupBy("branch_id").agg({"received_amount": "sum", "pending_amount": "sum"}).select("branch_id", "sum(received_amount)", "sum(pending_amount)").collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert difference(closings.sale_history(spark, root), closings.SALE_HISTORY_SQL, root) is None


def test_history_of_a_sale(spark, edge):
    day = lambda n: dt.datetime(2028, 1, n, 9)
    rows = [
        (101, 2, None, money(70), None, day(3)),
        (101, 2, None, money(70), None, day(3)),
        (102, 2, None, money(-70), None, day(5)),
        (103, 2, None, money(20), None, day(6)),
        (104, 2, None, money(-20), None, day(6)),
        (105, 99, None, money(20), None, day(6)),
        (1, 2, None, money(3000), None, day(6)),
    ]
    feed = spark.createDataFrame(rows, PAYMENT_FEED)
    history = closings.balance_history(edge.sales, edge.payments, feed)
    got = {tuple(r) for r in history.where("sale_id = 2").collect()}
    d3, d5 = dt.date(2028, 1, 3), dt.date(2028, 1, 5)
    assert got == {(2, None, d3, money(0), money(20000)), (2, d3, d5, money(70), money(19930)), (2, d5, None, money(0), money(20000))}
    before = {r.payment_id: r.pending_amount for r in closings.owed_before(feed, history).collect()}
    assert before == {101: money(20000), 102: money(19930), 103: money(20000), 104: money(20000), 1: money(20000)}


def test_empty_feed(spark, edge, scratch):
    feed = spark.createDataFrame([], PAYMENT_FEED)
    assert closings.close_days(edge.sales, edge.payments, feed, scratch).collect() == []
    assert closings.balance_history(edge.sales, edge.payments, feed).count() == edge.sales.count()
