"""Figures on collections and late or unmatched feed payments, against values written out by hand."""

from __future__ import annotations

import datetime as dt

from feeledger.operators import collections
from feeledger.plans import catalogue
from feeledger.schema import PAYMENT_FEED
from tests.conftest import D, money


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_monthly_collections(edge):
    assert rows(collections.monthly_collections(edge.payments)) == {
        (D(2023, 1, 1), "Card", 1, money(5000)),
        (D(2024, 1, 1), "Cash", 1, money(3000)),
        (D(2024, 1, 1), "UPI", 1, money(15000)),
        (D(2024, 2, 1), "Cash", 1, money(2000)),
        (D(2025, 1, 1), "Cash", 1, money(100)),
        (D(2025, 1, 1), "UPI", 1, None),
        (D(2025, 6, 1), "Card", 1, money(9000)),
        (D(2025, 7, 1), "UPI", 1, money("14999.99")),
    }


def test_monthly_enrolments(edge):
    assert rows(collections.monthly_enrolments(edge.sales.where("sale_id != 6"))) == {
        (D(2024, 1, 1), 1, 1, money(10000)),
        (D(2027, 12, 1), 1, 1, money(20000)),
        (D(2023, 12, 1), 2, 1, money(20000)),
        (D(2025, 6, 1), 2, 1, money(8000)),
        (D(2025, 6, 1), None, 1, money(20000)),
        (D(2025, 1, 1), 2, 1, None),
        (None, 2, 1, money(22000)),
    }


def test_branch_method_mix(edge):
    assert rows(collections.branch_method_mix(edge.payments, edge.sales)) == {
        (1, "Cash", 2, money(5000)),
        (2, "UPI", 2, money(15000)),
        (2, "Card", 2, money(14000)),
        (2, "Cash", 1, money(100)),
        (None, "UPI", 1, money("14999.99")),
    }


def test_late_and_unmatched_feed_payments(spark, edge, scratch):
    def fed(payment, sale, paid, arrived):
        values = {"payment_id": payment, "sale_id": sale, "payment_date": paid, "amount_paid": money(10), "arrived_at": arrived}
        return tuple(values.get(name) for name in PAYMENT_FEED.fieldNames())

    feed = [
        fed(101, 1, D(2028, 1, 1), dt.datetime(2028, 1, 31, 23, 59)),  # 30 days are not late yet
        fed(102, 1, D(2028, 1, 1), dt.datetime(2028, 2, 1, 0, 1)),
        fed(102, 1, D(2028, 1, 1), dt.datetime(2028, 2, 1, 0, 1)),
        fed(103, 99, D(2028, 1, 1), dt.datetime(2028, 1, 2)),
        fed(103, 99, D(2028, 1, 1), dt.datetime(2028, 1, 2)),
        fed(104, None, None, dt.datetime(2028, 1, 2)),
    ]
    root = edge.write(scratch)
    spark.createDataFrame(feed, PAYMENT_FEED).write.parquet(f"{root}/payment_feed.parquet")
    late = catalogue.late_feed_payments(spark, root).collect()
    assert [(r.payment_id, r.days_late) for r in late] == [(102, 31)]
    assert sorted(r.payment_id for r in catalogue.unmatched_feed_payments(spark, root).collect()) == [103, 104]
