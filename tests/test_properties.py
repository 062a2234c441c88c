"""Properties: refresh equals rebuild for any split, and partitioning never changes results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feeledger.operators import access, balances, entry
from feeledger.schema import PAYMENTS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

amounts = st.one_of(st.none(), st.decimals(min_value=-500, max_value=50000, places=2, allow_nan=False))
payment_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(min_value=1, max_value=10)), amounts, st.booleans()),
    min_size=0,
    max_size=25,
)


def payments_frame(spark, rows):
    data = [
        (i + 1, sale, dt.date(2025, 1, 1) + dt.timedelta(days=i), amount, "Cash")
        for i, (sale, amount, _) in enumerate(rows)
    ]
    return spark.createDataFrame(data, PAYMENTS)


@SETTINGS
@given(rows=payment_rows)
def test_refresh_of_any_split_equals_rebuild(spark, edge, rows):
    payments = payments_frame(spark, rows)
    later_ids = [i + 1 for i, (_, _, later) in enumerate(rows) if later]
    earlier = payments.where(~payments.payment_id.isin(later_ids)) if later_ids else payments
    first = balances.refresh_balances(edge.sales.where("sale_id > 2"), earlier)
    refreshed = balances.refresh_balances(edge.sales, payments, first)
    again = balances.refresh_balances(edge.sales, payments, refreshed).drop("payments_count")
    refreshed, full = refreshed.drop("payments_count"), balances.build_ledger(edge.sales, payments)
    assert sorted(refreshed.collect()) == sorted(full.collect()) == sorted(again.collect())


@SETTINGS
@given(rows=payment_rows, parts=st.integers(min_value=1, max_value=7))
def test_ledger_does_not_depend_on_partitioning(spark, edge, rows, parts):
    payments = payments_frame(spark, rows)
    one = balances.build_ledger(edge.sales.coalesce(1), payments.coalesce(1))
    many = balances.build_ledger(edge.sales.repartition(parts), payments.repartition(parts))
    assert sorted(one.collect()) == sorted(many.collect())


@SETTINGS
@given(copies=st.integers(min_value=1, max_value=3), parts=st.integers(min_value=1, max_value=5))
def test_outcomes_cover_the_batch_with_unique_ids(spark, edge, copies, parts):
    batch = edge.sale_batch
    for k in range(1, copies):
        batch = batch.unionByName(edge.sale_batch.withColumn("row_no", edge.sale_batch.row_no + 100 * k))
    out = entry.sale_outcomes(batch.repartition(parts), edge.sales, edge.branches,
                              access.scope_of(edge.users, 1), dt.date(2026, 1, 1)).collect()
    assert sorted(r.row_no for r in out) == sorted(r.row_no for r in batch.collect())
    ids = [r.sale_id for r in out if r.reason is None]
    assert len(ids) == len(set(ids)) == 3
    assert all(r.sale_id is None for r in out if r.reason is not None)
    assert Decimal("0") not in {r.gross_sales for r in out if r.reason is None}
