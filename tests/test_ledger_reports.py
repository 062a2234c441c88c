"""Balances and the fifteen reports on the hand-written ledger."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feeledger.operators import balances, collections, dashboard, reports
from tests.conftest import money


@pytest.fixture(scope="module")
def ledger(edge):
    return balances.build_ledger(edge.sales, edge.payments).cache()


def by_id(df, key="sale_id"):
    return {r[key]: r for r in df.collect()}


def test_received_and_pending(ledger):
    rows = by_id(ledger)
    expected = {
        1: ("5000", "5000"),
        2: ("0", "20000"),
        3: ("20000", "0"),
        4: ("9000", "-1000"),
        5: ("14999.99", "5000.01"),
        6: ("0", "20000"),
        7: ("100", None),
        8: ("0", "22000"),
    }
    for sale_id, (received, pending) in expected.items():
        assert rows[sale_id]["received_amount"] == money(received)
        assert rows[sale_id]["pending_amount"] == (None if pending is None else money(pending))
    assert ledger.columns[7:9] == ["received_amount", "pending_amount"]
    assert str(ledger.schema["received_amount"].dataType) == "DecimalType(12,2)"


def test_status_is_never_derived(ledger):
    assert by_id(ledger)[3]["status"] == "open"


def test_received_overflow_fails(spark, edge):
    from feeledger.schema import PAYMENTS

    huge = spark.createDataFrame(
        [(100, 1, None, Decimal("9999999999.99"), "Cash"), (101, 1, None, Decimal("9999999999.99"), "Cash")],
        PAYMENTS,
    )
    with pytest.raises(Exception, match="does not fit"):
        balances.build_ledger(edge.sales, edge.payments.unionByName(huge)).collect()


def test_open_sales(ledger):
    assert sorted(r.sale_id for r in reports.open_sales(ledger).collect()) == [1, 2, 3, 5, 7, 8]


def test_totals(edge, ledger):
    assert reports.total_gross(edge.sales).first()[0] == money(120000)
    assert reports.total_received(ledger).first()[0] == money("49099.99")
    assert reports.total_pending(ledger).first()[0] == money("71000.01")
    assert reports.average_gross(edge.sales).first()[0] == Decimal("17142.857143")


def test_empty_totals_are_null(spark, edge):
    empty = edge.sales.limit(0)
    assert reports.total_gross(empty).first()[0] is None
    assert reports.average_gross(empty).first()[0] is None


def test_sales_with_branch_drops_branchless(edge):
    rows = reports.sales_with_branch(edge.sales, edge.branches).collect()
    assert len(rows) == 7 and 5 not in {r.sale_id for r in rows}


def test_paid_per_sale_is_null_when_unpaid(edge):
    rows = by_id(reports.paid_per_sale_report(edge.sales, edge.payments))
    assert {k for k, r in rows.items() if r.total_paid_splits is None} == {2, 6, 8}


def test_gross_by_branch_merges_namesakes(edge):
    rows = {r.branch_name: r.total_sales for r in reports.gross_by_branch(edge.sales, edge.branches).collect()}
    assert rows == {"North": money(50000), "South": money(50000)}


def test_sale_payment_methods_collapse(edge):
    assert reports.sale_payment_methods(edge.sales, edge.payments).count() == 7


def test_high_pending_excludes_threshold(ledger):
    assert sorted(r.sale_id for r in reports.high_pending(ledger).collect()) == [2, 5, 6, 8]


def test_top_sales_tie_break(ledger):
    rows = reports.top_sales(ledger).collect()
    assert [(r["rank"], r.sale_id) for r in rows] == [(1, 8), (2, 2), (3, 3)]


def test_top_sales_fewer_than_k(ledger):
    assert reports.top_sales(ledger, k=20).count() == 8


def test_top_branch_tie_break(edge):
    assert [r.branch_name for r in reports.top_branch(edge.sales, edge.branches).collect()] == ["North"]


def test_refresh_matches_full_rebuild(spark, edge):
    ledger = balances.refresh_balances(edge.sales, edge.payments.where("payment_id <= 4"))
    refreshed = balances.refresh_balances(edge.sales, edge.payments, ledger)
    again = balances.refresh_balances(edge.sales, edge.payments, refreshed).drop("payments_count")
    refreshed = refreshed.drop("payments_count")
    full = balances.build_ledger(edge.sales, edge.payments)
    assert sorted(refreshed.collect()) == sorted(full.collect()) == sorted(again.collect())


def test_balances_as_of(edge):
    import datetime as dt

    rows = by_id(balances.balances_as_of(edge.sales, edge.payments, dt.date(2024, 1, 31)))
    assert rows[1].received_as_of == money(3000)
    assert rows[3].received_as_of == money(20000)
    assert rows[7].pending_as_of is None
    assert rows[8].received_as_of == money(0)


@pytest.mark.parametrize("run_length", [1, 2, 1000])
def test_running_balance(edge, run_length):
    # Short runs make the sums cross run boundaries.
    rows = by_id(
        collections.payment_running_balance(edge.payments, edge.sales, run_length=run_length),
        "payment_id",
    )
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert rows[4].received_to_date == money(5000)
    assert rows[3].received_to_date == money(20000)
    assert rows[2].received_to_date == money(5000)
    assert rows[8].received_to_date == money(0)
    assert rows[7].pending_after is None


def test_overpaid_and_fully_paid(ledger):
    assert [r.sale_id for r in collections.overpaid_sales(ledger).collect()] == [4]
    assert sorted(r.sale_id for r in collections.fully_paid_open_sales(ledger).collect()) == [3]


def test_unpaid_sales(edge):
    assert sorted(r.sale_id for r in collections.unpaid_sales(edge.sales, edge.payments).collect()) == [2, 6, 8]


def test_backdated(edge):
    rows = collections.backdated_payments(edge.payments, edge.sales).collect()
    assert [(r.payment_id, r.days_early) for r in rows] == [(4, 364)]


def test_top_pending_by_branch(ledger):
    rows = collections.top_pending_by_branch(ledger, k=1).orderBy("branch_id").collect()
    assert [(r.branch_id, r.sale_id) for r in rows] == [(1, 2), (2, 8), (4, 6)]


def test_branch_balances_keep_empty_branches(edge, ledger):
    rows = by_id(collections.branch_balances(ledger, edge.branches), "branch_id")
    assert rows[3].sales_count == 0 and rows[3].gross_total == money(0) and rows[3].pending_pct == 0.0
    assert rows[2].received_total == money(29100)


def test_product_balances_group_unknown(spark, edge):
    odd = edge.sales.withColumn("product_name", F.when(F.col("sale_id") == 1, "ds ").otherwise(F.col("product_name")))
    ledger = balances.build_ledger(odd, edge.payments)
    rows = {r.product_name: r.sales_count for r in collections.product_balances(ledger).collect()}
    assert rows[None] == 1 and rows["DS"] == 1


def test_receivables_ageing(edge):
    import datetime as dt

    rows = {(r.branch_id, r.age_bucket): (r.sales_count, r.pending_total)
            for r in collections.receivables_ageing(edge.sales, edge.payments, dt.date(2025, 1, 1)).collect()}
    assert rows == {
        (1, "over 365 days"): (1, money(5000)),
        (2, "no date"): (1, money(22000)),
    }


def test_collection_rate_by_cohort(ledger):
    import datetime as dt

    rows = {r.cohort_month: r for r in collections.collection_rate_by_cohort(ledger).collect()}
    assert rows[dt.date(2025, 6, 1)].gross_total == money(28000)
    assert rows[dt.date(2025, 6, 1)].received_total == money("23999.99")
    assert rows[dt.date(2025, 1, 1)].collected_pct == 0.0
    assert rows[None].sales_count == 1
    # A payment for a sale without a known gross is received, but is no share of any gross.
    unknown = ledger.where("sale_id = 7").withColumn("date", F.lit(dt.date(2025, 6, 1)))
    more = {r.cohort_month: r for r in collections.collection_rate_by_cohort(ledger.where("sale_id <> 7").unionByName(unknown)).collect()}
    june = more[dt.date(2025, 6, 1)]
    assert june.received_total == money("24099.99") and june.collected_pct == pytest.approx(100 * 23999.99 / 28000)


def test_refresh_leaves_untouched_rows_alone(spark, edge):
    # A stale value on an untouched sale stays; a touched sale is recomputed from all payments.
    ledger = balances.refresh_balances(edge.sales, edge.payments).withColumn(
        "received_amount", F.when(F.col("sale_id") == 2, money(1)).otherwise(F.col("received_amount"))
    )
    new = edge.payments.where("payment_id = 7").withColumn("payment_id", F.lit(70).cast("bigint"))
    rows = by_id(balances.refresh_balances(edge.sales, edge.payments.unionByName(new), ledger))
    assert rows[2].received_amount == money(1)
    assert rows[7].received_amount == money(200) and rows[7].pending_amount is None
    assert len(rows) == 8


def test_stalled_collections(edge):
    import datetime as dt

    rows = {r.sale_id: r for r in collections.stalled_collections(edge.sales, edge.payments, dt.date(2025, 12, 31)).collect()}
    # Sale 1 last paid 2024-02-01; sale 5 on 2025-07-01; sale 2 never paid and joins in 2027;
    # sale 8's only payment has no amount and the sale no date; sale 7 owes nothing known.
    assert sorted(rows) == [1, 5]
    assert rows[1].days_since == 699 and rows[5].last_payment_date == dt.date(2025, 7, 1)
    # On an earlier day, payments that came after it do not count yet.
    earlier = {r.sale_id: r for r in collections.owing_on(edge.sales, edge.payments, dt.date(2024, 1, 31)).collect()}
    assert earlier[1].pending_amount == money(7000) and earlier[1].last_payment_date <= dt.date(2024, 1, 31)


def test_top_sales_from_tables_equals_ledger_top_k(edge, ledger):
    for k in (1, 3, 8, 20):
        got = reports.top_sales_from_tables(edge.sales, edge.payments, k).collect()
        assert got == reports.top_sales(ledger, k).collect()


def test_refresh_takes_sales_as_they_are_now(edge):
    before = balances.refresh_balances(edge.sales, edge.payments)
    changed = edge.sales.withColumn("status", F.lit("close")).withColumn("gross_sales", F.lit(80).cast("decimal(12,2)"))
    after = balances.refresh_balances(changed, edge.payments, before).drop("payments_count")
    assert sorted(after.collect(), key=str) == sorted(balances.build_ledger(changed, edge.payments).collect(), key=str)


def test_branch_filter_takes_every_namesake(edge):
    ledger = balances.build_ledger(edge.sales, edge.payments)
    assert sorted(r.sale_id for r in dashboard.sales_for_branch(ledger, edge.branches, "NORTH").collect()) == [1, 2, 6]
    assert dashboard.sales_for_branch(ledger, edge.branches, "nowhere").collect() == []
