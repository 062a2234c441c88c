"""A posting counts everything once, whole or not at all, however often it is stopped."""

from __future__ import annotations

import datetime as dt

import pytest

from feeledger.operators import balances, reports
from feeledger.plans import business_day
from feeledger.plans.business_day import Books, post
from feeledger.schema import PAYMENT_BATCH, PAYMENT_FEED
from feeledger.sources.tables import Tables
from tests.conftest import money, raw
from tests.sqlcheck import difference


@pytest.fixture(scope="module")
def tables(spark, edge, tmp_path_factory):
    """The hand-written tables, with a feed that repeats a record and pays a sale entered only later."""
    root = edge.write(str(tmp_path_factory.mktemp("books") / "root"))
    at = dt.datetime(2028, 1, 5, 10)
    feed = [(8, 8, None, money(5), "UPI", at), (9, 9, None, money(100), "UPI", at), (9, 9, None, money(100), "UPI", at), (12, None, None, money(1), None, at)]
    spark.createDataFrame(feed, PAYMENT_FEED).write.parquet(f"{root}/payment_feed.parquet")
    batch = edge.payment_batch.unionByName(spark.createDataFrame([(8, 9, None, raw(50), "cash")], PAYMENT_BATCH))
    tables = Tables(spark, root)
    tables.__dict__["payment_batch"] = batch
    return tables


def test_each_input_is_checked_against_the_earlier_ones(spark, tables, scratch):
    books = post(tables, scratch, "day")
    ledger = {r.sale_id: r for r in books.ledger.collect()}
    # Sale 9 is entered in this posting: a feed payment of 100 came before it, one of 50 in the same run.
    assert ledger[9].received_amount == money(150) and ledger[9].pending_amount == money(1350)
    assert ledger[2].received_amount == money(500) and set(ledger) == {*range(1, 11), 20}
    assert sorted(ledger.values()) == sorted(balances.build_ledger(books.sales, books.payments).collect())
    # New payments are numbered after those of the feed.
    assert sorted(r.payment_id for r in books.payments.where("payment_id > 8").collect()) == [9, 12, 13, 14, 20]
    sales, payments = books.refused("day")
    assert sales.count() == 9 and {r.row_no: r.reason for r in payments.collect()}[6] == "unknown_sale"


def test_stopped_after_every_step(spark, tables, scratch, monkeypatch):
    expected = sorted(post(tables, f"{scratch}/whole", "day").ledger.collect())
    before = sorted(balances.build_ledger(tables.sales, tables.payments).collect())
    write = business_day.write_next_version
    for steps in range(5):
        store, written = f"{scratch}/{steps}", []

        def stopping(rows, folder):
            if len(written) == steps:
                # Files without the marker of a completed write, as a lost run leaves them.
                rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/v=0")
                raise KeyboardInterrupt
            written.append(folder)
            return write(rows, folder)

        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(business_day, "write_next_version", stopping)
            post(tables, store, "day")
        assert sorted(Books(tables, store).ledger.collect()) == before
        assert sorted(post(tables, store, "day").ledger.collect()) == expected
    assert sorted(post(tables, store, "day").ledger.collect()) == expected


def test_next_posting_builds_on_the_last(spark, tables, scratch):
    first = post(tables, scratch, "monday")
    second = post(tables, scratch, "tuesday")
    assert second.postings == ["monday", "tuesday"]
    # The feed and the sales are known by now; submitted payments are never checked for repeats.
    assert second.sales.count() == first.sales.count()
    assert second.payments.count() == first.payments.count() + 3
    assert sorted(second.ledger.collect()) == sorted(balances.build_ledger(second.sales, second.payments).collect())


def test_user_who_sees_nothing_changes_nothing_but_the_feed(tables, scratch):
    books = post(tables, scratch, "day", user_id=3)
    assert books.sales.count() == tables.sales.count()
    assert sorted(r.payment_id for r in books.payments.where("payment_id > 8").collect()) == [9, 12]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    assert difference(business_day.post_business_day(spark, root, scratch), business_day.POSTED_LEDGER_SQL, root) is None
    controls = business_day.publish_reports(spark, root, scratch, f"{scratch}/reports")
    assert difference(controls, business_day.REPORT_CONTROLS_SQL, root) is None
    totals = {r.report_no: r.control_total for r in controls.collect()}
    assert totals[1] == totals[7]
    books = Books(Tables(spark, root), scratch)
    stored = spark.read.parquet(f"{scratch}/reports/gross_by_branch")
    assert sorted(stored.collect()) == sorted(reports.gross_by_branch(books.sales, books.tables.branches).collect())
    assert spark.read.parquet(f"{scratch}/reports/dashboard_by_user").count() == books.tables.users.count()


def test_reports_of_empty_tables(spark, tables, scratch):
    empty = Tables(spark, tables.root)
    for name in ("branches", "sales", "payments", "feed", "sale_batch", "payment_batch"):
        empty.__dict__[name] = getattr(tables, name).limit(0)
    rows = {r.report_no: (r.rows_count, r.control_total) for r in business_day.write_reports(post(empty, f"{scratch}/books", "day"), scratch).collect()}
    assert rows == {n: (1 if n in (5, 6, 7, 8) else 0, None) for n in range(1, 16)}
