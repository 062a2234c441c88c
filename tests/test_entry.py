"""Batch validation, numbering, ingest round trips, and the branch and user loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feeledger.operators import access, balances, entry
from feeledger.plans import catalogue, jobs
from feeledger.schema import LEDGER
from feeledger.sources.store import latest_version, read_latest
from feeledger.sources.tables import read_parquet
from tests.conftest import money

AS_OF = dt.date(2026, 1, 1)


def reasons(df):
    return {r.row_no: r.reason for r in df.collect()}


def test_sale_reasons_head_office(edge):
    got = reasons(entry.validate_sales(edge.sale_batch, edge.sales, edge.branches, access.scope_of(edge.users, 1)))
    assert got == {
        1: None,
        2: None,
        3: "missing_name",
        4: "missing_mobile",
        5: "non_positive_amount",
        6: "unknown_product",
        7: "bad_status",
        8: "out_of_range",
        9: "unknown_branch",
        10: "duplicate_mobile",
        11: "duplicate_mobile",
        12: None,
    }


def test_sale_out_of_scope_for_admin(edge):
    got = reasons(entry.validate_sales(edge.sale_batch, edge.sales, edge.branches, access.scope_of(edge.users, 2)))
    assert got[1] == "out_of_scope" and got[2] is None
    # Row 1 is rejected, so row 11 no longer repeats an accepted number.
    assert got[11] == "out_of_scope"


def test_sale_outcomes_values(edge):
    out = {r.row_no: r for r in entry.sale_outcomes(
        edge.sale_batch, edge.sales, edge.branches, access.scope_of(edge.users, 1), AS_OF).collect()}
    assert (out[1].sale_id, out[1].branch_id, out[1].status) == (9, 2, "open")
    assert (out[2].sale_id, out[2].branch_id, out[2].product_name, out[2].gross_sales, out[2].status) == (
        10, 1, "ML", money("1.01"), "close")
    assert (out[12].sale_id, out[12].date, out[12].status, out[12].name) == (20, AS_OF, "open", " ")
    assert out[3].sale_id is None and out[3].name is None and out[3].reason == "missing_name"


def test_payment_reasons(edge):
    got = reasons(entry.validate_payments(edge.payment_batch, edge.sales, access.scope_of(edge.users, 1)))
    assert got == {1: None, 2: None, 3: "below_minimum", 4: "unknown_method", 5: "out_of_range",
                   6: "unknown_sale", 7: "sale_not_open"}
    admin = reasons(entry.validate_payments(edge.payment_batch, edge.sales, access.scope_of(edge.users, 2)))
    assert admin[1] is None and admin[2] == "out_of_scope"


def test_half_paisa_is_below_minimum(spark, edge):
    from decimal import Decimal

    from feeledger.schema import PAYMENT_BATCH

    batch = spark.createDataFrame([(1, 2, None, Decimal("0.005"), "Cash"), (2, 2, None, Decimal("0.0100"), " UPI")],
                                  PAYMENT_BATCH)
    got = reasons(entry.validate_payments(batch, edge.sales, access.scope_of(edge.users, 1)))
    assert got == {1: "below_minimum", 2: "unknown_method"}


def test_enter_sales_round_trip(spark, edge, scratch):
    enter = lambda: jobs.enter_sales(edge.sale_batch, edge.sales, edge.branches, edge.users, scratch, 1, AS_OF)
    out = enter()
    assert sorted(r.sale_id for r in out.where("reason IS NULL").collect()) == [9, 10, 20]
    assert out.count() == edge.sale_batch.count()
    # Running the same batch again adds nothing: its numbers are now taken.
    assert enter().where("reason IS NULL").count() == 0
    assert read_parquet(spark, f"{scratch}/customer_sales", "customer_sales").count() == 3


def test_enter_payments_round_trip(spark, edge, scratch):
    out = jobs.enter_payments(edge.payment_batch, edge.payments, edge.sales, edge.users, scratch, 1, AS_OF)
    got = {r.row_no: r for r in out.collect()}
    assert (got[1].payment_id, got[2].payment_id, got[2].payment_date, got[2].payment_method) == (9, 10, AS_OF, "UPI")
    ledger = {r.sale_id: r for r in read_latest(spark, f"{scratch}/ledger", LEDGER).collect()}
    assert ledger[2].pending_amount == money(19500)
    assert ledger[3].pending_amount == money("-0.01")
    everything = edge.payments.unionByName(read_parquet(spark, f"{scratch}/payment_splits", "payment_splits"))
    assert sorted(balances.build_ledger(edge.sales, everything).collect()) == sorted(ledger.values())


def test_maintained_ledger_covers_everything(spark, edge, scratch, monkeypatch):
    """Payments, then sales, then a write that fails, then payments again; and two feeds for one sale."""
    ledger_dir = f"{scratch}/ledger"

    def ingest(sales):
        return jobs.enter_payments(edge.payment_batch, edge.payments, sales, edge.users, scratch, 1, AS_OF)

    def stored():
        return edge.payments.unionByName(read_parquet(spark, f"{scratch}/payment_splits", "payment_splits"))

    def current():
        return sorted(read_latest(spark, ledger_dir, LEDGER).collect())

    ingest(edge.sales.where("sale_id <= 5"))
    ingest(edge.sales)
    assert current() == sorted(balances.build_ledger(edge.sales, stored()).collect())
    with monkeypatch.context() as broken:
        broken.setattr(jobs, "update_ledger", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest(edge.sales)
    # An unfinished version: data without the marker of a completed write.
    edge.branches.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{ledger_dir}/v=7")
    ingest(edge.sales)
    assert current() == sorted(balances.build_ledger(edge.sales, stored()).collect())
    assert latest_version(spark, ledger_dir) == 8

    feeds = f"{scratch}/feeds"
    late = [edge.payments.where("payment_id = 1").withColumn("payment_id", F.lit(i).cast("bigint")) for i in (900, 901)]
    for feed in late:
        merged = jobs.merge_payments(spark, edge.sales, edge.payments, feed, feeds)
    everything = edge.payments.unionByName(late[0]).unionByName(late[1])
    assert sorted(merged.collect()) == sorted(balances.build_ledger(edge.sales, everything).collect())
    root = edge.write(f"{scratch}/root")
    assert catalogue.report_all_sales(spark, root, ledger_dir=feeds).count() == 8


def test_empty_reload_replaces_users(spark, edge, scratch):
    target = f"{scratch}/users"
    for rows in (edge.users, edge.users.limit(0), edge.users.where("user_id <= 2")):
        assert jobs.reload_user_rows(rows, edge.branches, target).count() == rows.count()
        assert jobs.read_users(spark, target).count() == rows.count()


def test_load_branches_all_or_nothing(spark, edge, scratch):
    loaded = jobs.load_branch_rows(edge.branches, f"{scratch}/ok")
    assert sorted(loaded.collect()) == sorted(edge.branches.collect())
    bad = edge.branches.unionByName(edge.branches.where("branch_id = 1"))
    with pytest.raises(jobs.ConstraintError, match="repeated branch_id"):
        jobs.load_branch_rows(bad, f"{scratch}/bad")
    long_name = edge.branches.withColumn("branch_admin_name", F.lit("x" * 101))
    with pytest.raises(jobs.ConstraintError, match="long branch_admin_name"):
        jobs.load_branch_rows(long_name, f"{scratch}/long")
    with pytest.raises(Exception):
        spark.read.parquet(f"{scratch}/bad").count()


def test_reload_users_renumbers_and_checks(spark, edge, scratch):
    target = f"{scratch}/users"
    shifted = edge.users.withColumn("user_id", F.col("user_id") * 10 + 5)
    loaded = {r.user_id: r.username for r in jobs.reload_user_rows(shifted, edge.branches, target).collect()}
    assert loaded == {1: "head_office", 2: "north_admin", 3: "no_branch", 4: "no_role", 5: "south_super"}
    # The clashing e-mail address is made up for the test.
    clash = edge.users.withColumn("email", F.when(F.col("user_id") == 2, "U1@EXAMPLE.COM").otherwise(F.col("email")))
    with pytest.raises(jobs.ConstraintError, match="repeated email"):
        jobs.reload_user_rows(clash, edge.branches, target)
    ghost = edge.users.withColumn("branch_id", F.when(F.col("user_id") == 2, 42).otherwise(F.col("branch_id")))
    with pytest.raises(jobs.ConstraintError, match="unknown branch_id"):
        jobs.reload_user_rows(ghost, edge.branches, target)
    assert sorted(jobs.read_users(spark, target).collect()) == sorted(
        jobs.reload_user_rows(shifted, edge.branches, f"{scratch}/again").collect())
    # A second reload replaces the first for readers; the earlier version stays on disk.
    jobs.reload_user_rows(edge.users.where("user_id <= 2"), edge.branches, target)
    assert jobs.read_users(spark, target).count() == 2
    assert latest_version(spark, target) == 1


def test_consecutive_numbers_across_partitions(spark):
    df = spark.range(0, 1000, 7).withColumnRenamed("id", "k").repartition(5)
    numbered = jobs.consecutive_numbers(df, "k", "n").collect()
    assert sorted((r.k, r.n) for r in numbered) == [(k, i + 1) for i, k in enumerate(range(0, 1000, 7))]


def test_payment_entry_choices(edge):
    ledger = balances.build_ledger(edge.sales, edge.payments)
    rows = {r.sale_id: r for r in entry.payment_entry_choices(ledger, access.scope_of(edge.users, 1)).collect()}
    assert sorted(rows) == [1, 2, 3, 5, 7, 8]
    assert rows[1].selector_str == "ID 1 - Student A - ₹5,000.0 Pending"
    assert rows[7].selector_str is None
    admin = entry.payment_entry_choices(ledger, access.scope_of(edge.users, 2)).collect()
    assert sorted(r.sale_id for r in admin) == [1, 2]


def test_latest_version_skips_an_unfinished_write(spark, edge, scratch):
    import os

    from feeledger.sources.store import read_latest, write_version
    from feeledger.schema import BRANCHES

    table = f"{scratch}/versions"
    write_version(edge.branches, table, 0)
    write_version(edge.branches.limit(1), table, 1)
    # A later version whose write never finished: data files but no _SUCCESS marker.
    edge.branches.limit(2).write.parquet(f"{scratch}/partial")
    os.makedirs(f"{table}/v=2")
    for name in os.listdir(f"{scratch}/partial"):
        if name.endswith(".parquet"):
            os.link(f"{scratch}/partial/{name}", f"{table}/v=2/{name}")
    assert read_latest(spark, table, BRANCHES).count() == 1


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggested_branches_equal_comparing_all_names(spark, edge):
    from feeledger.schema import BRANCHES

    # Made-up branch names, and names typed with mistakes.
    names = ["North", "north ", "Sóuth", "சென்னை", "East", "Eats", "", "N", "Northern Gate"]
    typed = ["Nrth", "NORTHH", "Souh", "சென்ன", "Eats!", "aest", "x", None, "", "Norhtern Gat", "Westminster", "Nrth"]
    branches = spark.createDataFrame([(i, n, "x") for i, n in enumerate(names, 1)], BRANCHES)
    judged = spark.createDataFrame([(i, t, "unknown_branch") for i, t in enumerate(typed)] + [(99, "Nrth", None)], "row_no long, branch_name string, reason string")
    for user, seen in ((1, names), (2, names[:1]), (3, [])):
        for most in (1, 2):
            expected = set()
            for i, t in enumerate(typed):
                near = {b: edits_between(t.lower(), n.lower()) for b, n in enumerate(seen, 1)} if t is not None else {}
                expected |= {(i, b, names[b - 1], e) for b, e in near.items() if e <= most and e == min(near.values())}
            got = entry.suggest_branches(judged, branches, access.scope_of(edge.users, user), most).collect()
            assert sorted(map(tuple, got)) == sorted(expected)
