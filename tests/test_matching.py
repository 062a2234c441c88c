"""Proposals equal those of taking the closest free pair, one after the other."""

from __future__ import annotations

import random

from feeledger.operators.matching import propose_sales
from feeledger.plans import catalogue, streams
from tests.conftest import money


def closest_first(payments, sales):
    pairs = sorted((owed - paid, p, s) for p, paid in payments if paid and paid > 0 for s, owed in sales if owed and owed >= paid)
    taken, used = {}, set()
    for gap, p, s in pairs:
        if p not in taken and s not in used:
            taken[p] = (s, gap)
            used.add(s)
    return sorted((p, paid, *taken.get(p, (None, None))) for p, paid in payments)


def test_equals_taking_the_closest_pair_first(spark):
    r = random.Random(6)
    # Made-up amounts from a narrow range, so that many are equal.
    amount = lambda: r.choice([None, money(0), money(-5), *(money(x) for x in range(1, 40))])
    for n_payments, n_sales in [(60, 60), (80, 20), (15, 200), (5, 0), (0, 5)]:
        payments = [(i, amount()) for i in r.sample(range(1000), n_payments)]
        sales = [(i, amount(), r.choice(["open", "Open", "open", "close", None])) for i in r.sample(range(1000), n_sales)]
        got = propose_sales(
            spark.createDataFrame(payments, "payment_id long, amount_paid decimal(12,2)").repartition(3),
            spark.createDataFrame(sales, "sale_id long, pending_amount decimal(12,2), status string").repartition(3),
        )
        assert sorted(map(tuple, got.collect())) == closest_first(payments, [s[:2] for s in sales if s[2] in ("open", "Open")])


def test_feed_payments_of_unknown_sales(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    ledger = streams.stream_balances(spark, root).where("lower(status) = 'open'").select("sale_id", "pending_amount").collect()
    payments = catalogue.unmatched_feed_payments(spark, root).select("payment_id", "amount_paid").collect()
    got = catalogue.match_unapplied_payments(spark, root).collect()
    assert sorted(map(tuple, got)) == closest_first([tuple(p) for p in payments], [tuple(s) for s in ledger])
