"""A sale is reported once, for the first day at whose close it was paid off, in whatever order records come."""

from __future__ import annotations

import datetime as dt

import pytest

from feeledger.operators import balances
from feeledger.plans import streams
from feeledger.schema import PAYMENT_FEED
from feeledger.streaming import feed
from tests.conftest import money
from tests.sqlcheck import difference


def test_any_order_and_restarts(spark, edge, scratch):
    day = lambda n, hour=9: dt.datetime(2028, 1, n, hour)
    rows = [
        (101, 1, None, money(2000), None, day(2)),
        (102, 1, None, money(3000), None, day(4)),
        (103, 1, None, money(-100), None, day(5)),
        (104, 2, None, money(20000), None, day(3, 8)),
        (105, 2, None, money(-1), None, day(3, 20)),
        (106, 2, None, money(1), None, day(9)),
        (107, 3, None, money(10), None, day(3)),
        (108, 7, None, money(9999), None, day(3)),
        (109, 99, None, money(9999), None, day(3)),
        (110, None, None, money(9999), None, day(3)),
        (111, 8, None, None, None, day(3)),
        (5, 8, None, money(22000), None, day(3)),
    ]
    expected = {(1, dt.date(2028, 1, 4), money(10000)), (2, dt.date(2028, 1, 9), money(20000))}
    opening = balances.build_ledger(edge.sales, edge.payments)
    # The latest records come first, and some come again after a restart.
    for part, ids in enumerate([[3, 6, 2, 1, 9], [1, 4, 5, 0], [0, 3, 7, 8, 10, 11]]):
        spark.createDataFrame([rows[i] for i in ids], PAYMENT_FEED).coalesce(2).write.parquet(f"{scratch}/landing/{part}")
        stream = feed.read_feed_stream(spark, f"{scratch}/landing/*", max_files_per_trigger=1)
        feed.track_sale_days(spark, stream, edge.payments, f"{scratch}/work", f"{scratch}/work/checkpoint").awaitTermination()
    settled = feed.settled_sales(opening, feed.current_totals(spark, f"{scratch}/work", feed.SALE_DAYS))
    assert sorted(map(tuple, settled.collect())) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert difference(streams.settled_sales(spark, root), streams.SETTLED_SALES_SQL, root) is None
