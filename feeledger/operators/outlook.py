"""What branches are owed from month to month, and what to expect in the months ahead."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.functions.money import zero_if_null
from feeledger.operators.parts import parts_for
from feeledger.schema import TOTAL
from feeledger.sources.store import cut_lineage

FORECAST_MONTHS = 12
#: A sale is asked whether it pays within so many days, and so many earlier days tell how such sales paid.
SOON_DAYS, EARLIER_DAYS = 90, 4
#: From this many payments on, sales count as alike; and so many sales weigh as much as those less alike.
MANY_PAYMENTS, FEW_ALIKE = 6, 20


def _month(date: str) -> Column:
    return F.trunc(date, "month")


def _months_between(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def receivables_rollforward(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Per branch and calendar month: owed at the start, sold, collected, owed at the end.

    Every month from a branch's first to its last dated sale or payment has a row.  Undated sales and
    payments are part of the first opening.  Sales without a known gross, and their payments, are
    left out.  Payments are summed per sale and month before they meet the sales, and a branch's
    months, a few hundred at most, are then added up in order.
    """
    known = sales.where(F.col("gross_sales").isNotNull())
    paid = payments.groupBy("sale_id", _month("payment_date").alias("month")).agg(F.sum("amount_paid").alias("paid"))
    sold = known.groupBy("branch_id", _month("date").alias("month")).agg(F.sum("gross_sales").alias("sold"))
    collected = known.select("sale_id", "branch_id").join(paid, "sale_id").groupBy("branch_id", "month").agg(F.sum("paid").alias("collected"))
    flows = sold.withColumn("collected", F.lit(None).cast(TOTAL)).unionByName(collected.withColumn("sold", F.lit(None).cast(TOTAL)))
    monthly = flows.groupBy("branch_id", "month").agg(zero_if_null(F.sum("sold")).alias("sold"), zero_if_null(F.sum("collected")).alias("collected"))

    dated = F.when(F.col("month").isNotNull(), F.struct("month", F.struct("sold", "collected").alias("flow")))
    undated = F.when(F.col("month").isNull(), F.col("sold") - F.col("collected"))
    branches = monthly.groupBy("branch_id").agg(
        F.map_from_entries(F.collect_list(dated)).alias("flows"),
        zero_if_null(F.sum(undated)).alias("before"),
        F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("months"),
    )
    rows = branches.select("branch_id", "before", "flows", F.explode("months").alias("month")).withColumn("flow", F.try_element_at("flows", "month"))
    rows = rows.select("branch_id", "month", "before", zero_if_null(F.col("flow.sold")).alias("sold"), zero_if_null(F.col("flow.collected")).alias("collected"))
    so_far = Window.partitionBy("branch_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.col("before") + F.sum(F.col("sold") - F.col("collected")).over(so_far)
    rows = rows.withColumn("closing", closing)
    opening = F.col("closing") - F.col("sold") + F.col("collected")
    return rows.select("branch_id", "month", *(c.cast(TOTAL).alias(n) for n, c in (
        ("opening", opening), ("sold", F.col("sold")), ("collected", F.col("collected")), ("closing", F.col("closing")))))


# Owed, sold and collected per branch and month.
RECEIVABLES_ROLLFORWARD_SQL = """
WITH known AS (SELECT * FROM customer_sales WHERE gross_sales IS NOT NULL),
flows AS (
  SELECT branch_id, date_trunc('month', date) AS m, gross_sales AS s, 0 AS c FROM known
  UNION ALL
  SELECT k.branch_id, date_trunc('month', p.payment_date), 0, COALESCE(p.amount_paid, 0)
  FROM payment_splits p JOIN known k ON k.sale_id = p.sale_id),
spans AS (SELECT branch_id, MIN(m) AS low, MAX(m) AS high, COALESCE(SUM(s - c) FILTER (m IS NULL), 0) AS start FROM flows GROUP BY 1),
months AS (SELECT branch_id, start, unnest(generate_series(low, high, INTERVAL 1 MONTH)) AS m FROM spans WHERE low IS NOT NULL),
totals AS (
  SELECT n.branch_id, n.m, n.start, COALESCE(SUM(f.s), 0) AS s, COALESCE(SUM(f.c), 0) AS c
  FROM months n LEFT JOIN flows f ON f.branch_id IS NOT DISTINCT FROM n.branch_id AND f.m = n.m GROUP BY 1, 2, 3),
running AS (SELECT *, start + SUM(s - c) OVER (PARTITION BY branch_id ORDER BY m) AS closing FROM totals)
SELECT branch_id, CAST(m AS DATE) AS month, CAST(closing - s + c AS DECIMAL(22,2)) AS opening, CAST(s AS DECIMAL(22,2)) AS sold,
       CAST(c AS DECIMAL(22,2)) AS collected, CAST(closing AS DECIMAL(22,2)) AS closing
FROM running
"""


def collections_forecast(sales: DataFrame, payments: DataFrame, last_day: dt.date) -> DataFrame:
    """Money expected in each of the twelve months after the month of ``last_day``.

    Sales are grouped by their month.  How much the payments of earlier groups grew from one month
    of age to the next, on average, is how the payments of later groups are taken to grow.  Sales
    and payments without a date, or after that month, are left out.
    """
    closed = F.trunc(F.lit(last_day), "month")
    made = sales.where(_month("date") <= closed).select("sale_id", _month("date").alias("cohort"))
    paid = payments.where(_month("payment_date") <= closed).groupBy("sale_id", _month("payment_date").alias("paid_in"))
    paid = paid.agg(F.sum("amount_paid").alias("paid")).join(made, "sale_id")
    age = F.greatest(_months_between(F.col("paid_in"), F.col("cohort")), F.lit(0))
    by_age = paid.groupBy("cohort", age.alias("age")).agg(F.sum("paid").cast("double").alias("paid"))

    # From here on there is one small row per month of sales.
    until = lambda a: F.aggregate("steps", F.lit(0.0), lambda total, s: total + F.when(s["age"] <= a, F.coalesce(s["paid"], F.lit(0.0))).otherwise(0.0))
    cohorts = by_age.groupBy("cohort").agg(F.collect_list(F.struct("age", "paid")).alias("steps"))
    cohorts = cohorts.withColumn("now", _months_between(closed, F.col("cohort")))
    cohorts = cohorts.select("now", F.transform(F.sequence(F.lit(0), F.col("now")), until).alias("received"))
    steps = cohorts.select("received", F.posexplode("received").alias("age", "amount")).where(F.col("age") + 1 < F.size("received"))
    grown = steps.groupBy("age").agg(F.sum(F.get("received", F.col("age") + 1)).alias("later"), F.sum("amount").alias("earlier"))
    rate = F.when(F.col("earlier") == 0, 1.0).otherwise(F.col("later") / F.col("earlier"))
    rates = grown.agg(F.map_from_entries(F.collect_list(F.struct("age", rate))).alias("rates"))

    ahead = F.sequence(F.lit(0), F.lit(FORECAST_MONTHS - 1))
    growth = lambda i: F.coalesce(F.try_element_at("rates", F.col("now") + i), F.lit(1.0))
    path = F.aggregate(
        ahead, F.array(F.element_at("received", -1)), lambda so_far, i: F.concat(so_far, F.array(F.element_at(so_far, -1) * growth(i)))
    )
    expected = cohorts.withColumn("rates", rates.scalar()).withColumn("path", path)
    expected = expected.select(F.posexplode(F.transform(ahead, lambda i: F.get("path", i + 1) - F.get("path", i))).alias("ahead", "amount"))
    months = sales.sparkSession.range(FORECAST_MONTHS).select(F.col("id").cast("int").alias("ahead"))
    total = expected.groupBy("ahead").agg(F.sum("amount").alias("amount"))
    return months.join(total, "ahead", "left").select(
        F.add_months(closed, F.col("ahead") + 1).alias("month"), F.coalesce("amount", F.lit(0.0)).alias("expected_amount")
    )


def _standing(days: Sequence[dt.date], cuts: Sequence[dt.date]) -> list[Column]:
    """What a sale's payments say on each of ``days``, and whether one followed soon, from its sums between ``cuts``."""
    columns = []
    for i, day in enumerate(days):
        so_far = F.col("slot") <= cuts.index(day)
        soon = F.col("slot").between(cuts.index(day) + 1, cuts.index(day + dt.timedelta(SOON_DAYS)))
        columns += [
            F.sum(F.when(so_far, F.col("received"))).cast(TOTAL).alias(f"received_{i}"),
            F.sum(F.when(so_far, F.col("payments"))).alias(f"payments_{i}"),
            F.max(F.when(so_far, F.col("last"))).alias(f"last_{i}"),
            F.max(F.col("paid") & soon).alias(f"paid_{i}"),
        ]
    return columns


def owing_on(sales: DataFrame, payments: DataFrame, days: Sequence[dt.date], parts: int) -> DataFrame:
    """One row per day and sale that owes on it: (day, sale_id, pending_as_of, idle, payments, paid).

    ``idle`` and ``payments`` are levels of the days since the last payment, or the joining date
    if none, and of the number of payments.  ``paid`` tells whether a payment came within 90 days.

    Payments are dealt to ``parts`` tasks before they are summed up, so that no task holds the sums of
    more sales when there are more.  A sale's payments between two of the dates that matter are summed
    first, which spreads a sale with very many payments.
    """
    cuts = sorted({c for day in days for c in (day, day + dt.timedelta(SOON_DAYS))})
    slot = sum(((F.col("payment_date") > F.lit(c)).cast("int") for c in cuts), F.lit(0))
    known = payments.where(F.col("payment_date") <= F.lit(cuts[-1])).select("sale_id", "amount_paid", "payment_date", slot.alias("slot"))
    by_slot = known.repartition(parts, "sale_id", "slot").groupBy("sale_id", "slot").agg(
        F.sum("amount_paid").alias("received"),
        F.count("*").alias("payments"),
        F.max("payment_date").alias("last"),
        F.max(F.col("amount_paid") > 0).alias("paid"),
    )
    stood = by_slot.repartition(parts, "sale_id").groupBy("sale_id").agg(*_standing(days, cuts))
    each = F.explode(
        F.array(
            *[
                F.struct(F.lit(day).alias("day"), *[F.col(f"{c}_{i}").alias(c) for c in ("received", "payments", "last", "paid")])
                for i, day in enumerate(days)
            ]
        )
    )
    rows = sales.select("sale_id", "date", "gross_sales").repartition(parts, "sale_id").join(stood, "sale_id", "left")
    rows = rows.select("sale_id", "date", "gross_sales", each.alias("s"))
    pending = (F.col("gross_sales") - zero_if_null("s.received")).cast(TOTAL)
    idle = F.date_diff("s.day", F.coalesce("s.last", "date"))
    rows = rows.where((F.col("date") <= F.col("s.day")) & (pending > 0))
    return rows.select(
        "s.day",
        "sale_id",
        pending.alias("pending_as_of"),
        # Levels widen with time: two or three days at first, two months after a year.
        F.floor(6 * F.log1p(idle / 15)).alias("idle"),
        F.least(F.coalesce("s.payments", F.lit(0)), F.lit(MANY_PAYMENTS)).alias("payments"),
        F.coalesce("s.paid", F.lit(False)).alias("paid"),
    )


def payment_chances(sales: DataFrame, payments: DataFrame, day: dt.date) -> DataFrame:
    """How likely each sale that owes on ``day`` is to pay within 90 days.

    Sales are compared with those that stood alike, by the time since their last payment and the
    number of payments, on four earlier days whose following 90 days are over by ``day``.  Where few
    stood alike, the share of all with the same idle time counts more, and then that of all sales.
    Payments after ``day`` or without a date play no part.
    """
    earlier = [day - dt.timedelta(SOON_DAYS * i) for i in range(1, EARLIER_DAYS + 1)]
    known, parts = payments.where(F.col("payment_date") <= F.lit(day)), parts_for(payments)
    past = F.col("day") < F.lit(day)
    # One row per pair of levels, a few hundred at most; those of today count for nothing here.
    levels = owing_on(sales, known, [*earlier, day], parts).groupBy("idle", "payments")
    levels = cut_lineage(levels.agg(F.count_if(past).alias("n"), F.count_if(past & F.col("paid")).alias("paid")))
    total = levels.agg(((F.sum("paid") + 1) / (F.sum("n") + 2)).alias("share")).scalar()
    alike = Window.partitionBy("idle")
    share = (F.sum("paid").over(alike) + FEW_ALIKE * total) / (F.sum("n").over(alike) + FEW_ALIKE)
    levels = levels.withColumn("share", share)
    levels = levels.select("idle", "payments", ((F.col("paid") + FEW_ALIKE * F.col("share")) / (F.col("n") + FEW_ALIKE)).alias("chance"))
    now = owing_on(sales, known, [day], parts)
    return now.join(levels, ["idle", "payments"]).select("sale_id", "pending_as_of", "chance")
