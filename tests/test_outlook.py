"""The monthly statement and the forecast, against hand-written values, SQL and a plain recomputation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from feeledger.operators import outlook
from feeledger.plans import catalogue
from feeledger.sources.tables import Tables
from tests.conftest import money
from tests.sqlcheck import difference


def test_rollforward_by_hand(edge):
    rows = {(r.branch_id, r.month): r for r in outlook.receivables_rollforward(edge.sales, edge.payments).collect()}
    first, second = rows[(1, dt.date(2024, 1, 1))], rows[(1, dt.date(2024, 2, 1))]
    assert (first.opening, first.sold, first.collected, first.closing) == (0, money(10000), money(3000), money(7000))
    assert (second.opening, second.sold, second.collected, second.closing) == (money(7000), 0, money(2000), money(5000))
    assert rows[(1, dt.date(2027, 12, 1))].closing == money(25000)
    assert rows[(2, dt.date(2023, 1, 1))].opening == money(22000)
    assert len([k for k in rows if k[0] == 1]) == 48


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_rollforward_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert difference(catalogue.receivables_rollforward(spark, root), outlook.RECEIVABLES_ROLLFORWARD_SQL, root) is None


def test_forecast_equals_plain_recomputation(spark, data_dir, edge):
    t = Tables(spark, f"{data_dir}/sf0.001")
    number = lambda d: d.year * 12 + d.month - 1
    last = number(dt.date(2027, 12, 1))
    cohort = {r.sale_id: number(r.date) for r in t.sales.collect() if r.date and number(r.date) <= last}
    paid = defaultdict(float)
    for p in t.payments.collect():
        if p.sale_id in cohort and p.payment_date and number(p.payment_date) <= last:
            paid[cohort[p.sale_id], max(0, number(p.payment_date) - cohort[p.sale_id])] += float(p.amount_paid or 0)
    months = set(cohort.values())
    received = {(s, a): sum(paid[s, b] for b in range(a + 1)) for s in months for a in range(last - s + 1)}
    known = dict(received)
    expected = [0.0] * 12
    for s in months:
        for a in range(last - s, last - s + 12):
            own = [c for c in months if (c, a + 1) in known]
            earlier = sum(known[c, a] for c in own)
            received[s, a + 1] = received[s, a] * (sum(known[c, a + 1] for c in own) / earlier if earlier else 1.0)
            expected[s + a - last] += received[s, a + 1] - received[s, a]
    got = sorted(catalogue.collections_forecast(spark, f"{data_dir}/sf0.001").collect())
    assert [r.month for r in got] == [dt.date(2028, m, 1) for m in range(1, 13)]
    assert [r.expected_amount for r in got] == pytest.approx(expected)
    nothing = outlook.collections_forecast(edge.sales.limit(0), edge.payments, dt.date(2027, 12, 31)).collect()
    assert [r.expected_amount for r in nothing] == [0.0] * 12
