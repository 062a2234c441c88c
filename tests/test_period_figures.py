"""Figures from daily summaries agree with those worked out from the payments, within the stated bounds."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from feeledger.plans import period_figures as pf
from feeledger.sources.tables import Tables
from tests.test_plans import plan


def check(row, paid):
    amounts = sorted(a for _, a in paid)
    n, sales = len(amounts), len({s for s, _ in paid})
    assert row.payments_count == n and row.received_total == sum(amounts)
    assert abs(row.paying_sales - sales) <= max(1, 0.05 * sales)
    places = [i for i, a in enumerate(amounts, 1) if a == row.median_payment]
    assert places and min(abs(i - math.ceil(n / 2)) for i in places) <= max(1, 0.02 * n)


def test_every_period_of_months(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    t = Tables(spark, root)
    branch = {r.sale_id: r.branch_id for r in t.sales.select("sale_id", "branch_id").collect()}
    by_month = defaultdict(list)
    for r in t.payments.collect():
        if r.amount_paid is not None and r.payment_date is not None and r.sale_id in branch:
            by_month[branch[r.sale_id], r.payment_date.replace(day=1)].append((r.sale_id, r.amount_paid))
    got = {(r.branch_id, r.from_month, r.to_month): r for r in pf.figures_for_any_period(spark, root, f"{scratch}/days").collect()}
    months = [dt.date(y, m, 1) for y in range(2024, 2028) for m in range(1, 13)]
    expected = 0
    r = random.Random(1)
    for b in {b for b, _ in by_month}:
        for i, first in enumerate(months):
            paid = []
            for last in months[i:]:
                paid += by_month.get((b, last), [])
                expected += bool(paid)
                if paid and r.random() < 0.02:
                    check(got[b, first, last], paid)
    assert len(got) == expected
    # Any other period of whole days is answered from the same summaries.
    start, end = dt.date(2025, 3, 9), dt.date(2026, 11, 2)
    own = defaultdict(list)
    for p in t.payments.where("amount_paid is not null").collect():
        if p.payment_date and start <= p.payment_date <= end and p.sale_id in branch:
            own[branch[p.sale_id]].append((p.sale_id, p.amount_paid))
    rows = pf.figures_between(spark.read.parquet(f"{scratch}/days"), start, end).collect()
    assert {x.branch_id for x in rows} == set(own)
    for x in rows:
        check(x, own[x.branch_id])


def test_no_payments(edge):
    assert pf.figures_by_months(pf.summarise_days(edge.payments.limit(0), edge.sales)).collect() == []


def test_payments_are_not_sorted_by_sale(edge):
    # Otherwise one task would hold all payments of the sale that has most of them.
    text = plan(pf.summarise_days(edge.payments, edge.sales))
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text and "REPARTITION_BY_NUM" in text
