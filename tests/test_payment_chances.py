"""Chances to pay, against what was really paid and against hand-made sales."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from feeledger.operators import balances, outlook
from feeledger.operators.parts import parts_for
from feeledger.schema import PAYMENTS, SALES
from feeledger.sources.tables import Tables
from tests.conftest import money
from tests.test_plans import plan

DAY = dt.date(2027, 9, 30)


def ranked_right(score, paid):
    """The share of pairs of a paying and another sale in which the paying one has the higher score."""
    ranks = score.rank()
    n = paid.sum()
    return (ranks[paid].sum() - n * (n + 1) / 2) / (n * (~paid).sum())


@pytest.mark.parametrize("day", [DAY, dt.date(2026, 12, 31)])
def test_chances_hold_against_later_payments(spark, data_dir, day):
    t = Tables(spark, f"{data_dir}/sf0.01")
    got = outlook.payment_chances(t.sales, t.payments, day)
    later = F.col("payment_date").between(F.lit(day + dt.timedelta(1)), F.lit(day + dt.timedelta(90)))
    facts = t.payments.groupBy("sale_id").agg(F.max((F.col("amount_paid") > 0) & later).alias("paid"), F.max(F.when(F.col("payment_date") <= F.lit(day), F.col("payment_date"))).alias("last"))
    rows = got.join(t.sales.select("sale_id", "date"), "sale_id").join(facts, "sale_id", "left")
    rows = rows.select("sale_id", "chance", F.coalesce("paid", F.lit(False)).alias("paid"), F.date_diff(F.lit(day), F.coalesce("last", "date")).alias("idle")).toPandas()
    owing = balances.balances_as_of(t.sales.where(F.col("date") <= F.lit(day)), t.payments, day).where("pending_as_of > 0")
    assert sorted(rows["sale_id"]) == sorted(r.sale_id for r in owing.collect())
    assert rows["chance"].between(0, 1).all()
    assert abs(rows["chance"].mean() - rows["paid"].mean()) <= 0.03
    assert ranked_right(rows["chance"], rows["paid"]) >= ranked_right(-rows["idle"], rows["paid"]) - 0.01


def test_only_what_is_known_on_the_day_counts(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    known = t.payments.where(F.col("payment_date") <= F.lit(DAY))
    unknown = t.payments.withColumn("payment_date", F.lit(None).cast("date")).unionByName(t.payments.withColumn("payment_date", F.lit(DAY + dt.timedelta(5))))
    chances = lambda payments: sorted(outlook.payment_chances(t.sales, payments, DAY).collect())
    assert chances(known) == chances(t.payments) == chances(known.unionByName(unknown))


def test_without_any_history(spark):
    sale = lambda i, date, gross: (i, 1, date, None, None, None, gross, "open")
    sales = spark.createDataFrame([sale(1, DAY, money(50)), sale(2, DAY + dt.timedelta(1), money(50)), sale(3, None, money(50)), sale(4, DAY, None), sale(5, DAY, money(0))], SALES)
    none = spark.createDataFrame([], PAYMENTS)
    assert [tuple(r) for r in outlook.payment_chances(sales, none, DAY).collect()] == [(1, money(50), 0.5)]
    assert outlook.payment_chances(sales.limit(0), none, DAY).collect() == []


def test_more_payments_are_dealt_to_more_tasks(spark, data_dir):
    assert parts_for(spark.range(1000), 10) == 100 and parts_for(spark.range(1001), 10) == 101
    assert parts_for(spark.range(0)) == spark.sparkContext.defaultParallelism
    # Sums of a sale are only made after its payments were dealt, never in the tasks that read them.
    t = Tables(spark, f"{data_dir}/sf0.001")
    text = plan(outlook.payment_chances(t.sales, t.payments, DAY))
    assert "REPARTITION_BY_NUM" in text and not re.search(r"hashpartitioning\(sale_id[^)]*\), ENSURE_REQUIREMENTS", text)


def test_a_sale_stands_as_its_payments_say(spark):
    earlier = lambda n: DAY - dt.timedelta(n)
    sales = spark.createDataFrame([(i, 1, earlier(400), None, None, None, money(50), "open") for i in (1, 2)], SALES)
    paid = [(1, 1, earlier(100), money(5), None), (2, 1, earlier(90), money(6), None), (3, 1, earlier(89), None, None), (4, 1, DAY, money(7), None)]
    rows = outlook.owing_on(sales, spark.createDataFrame(paid, PAYMENTS), [DAY, earlier(90), earlier(180)], 3).collect()
    got = {(r.sale_id, (DAY - r.day).days): (r.pending_as_of, r.payments, r.paid) for r in rows}
    assert got == {
        (1, 0): (money(32), 4, False), (1, 90): (money(39), 2, True), (1, 180): (money(50), 0, True),
        (2, 0): (money(50), 0, False), (2, 90): (money(50), 0, False), (2, 180): (money(50), 0, False),
    }
