"""Collections of any branch and period, answered from stored daily summaries.

A summary holds, for a branch and a day, how many payments came in and their sum, a sketch of the
sales that paid and one of the amounts.  Sketches merge, so a period of any length is answered from
one small row per day, and payments are read once, when their day is summed up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.operators.parts import parts_for
from feeledger.schema import DEFAULT_END, DEFAULT_START, TOTAL
from feeledger.sources.store import fresh_dir
from feeledger.sources.tables import Tables

#: Registers of the sketch of sales, as a power of two, and size of the sketch of amounts.  They keep the
#: number of sales within 5% and the median within 2% of the payments in rank, both with a wide margin.
SALE_BITS, AMOUNT_SIZE = 14, 500


def summarise_days(payments: DataFrame, sales: DataFrame) -> DataFrame:
    """(branch_id, day, payments_count, received_total, sales, amounts) over payments of known sales.

    Payments without an amount or a date are left out; sales without a branch are one group.

    Payments are not sorted by sale but pass by the hashed sales, so a sale with a tenth of all payments
    fills no task's memory.  They are then dealt by branch and day, to more tasks the more there are.
    """
    dated = payments.where("amount_paid is not null and payment_date is not null")
    dated = dated.join(sales.select("sale_id", "branch_id").hint("shuffle_hash"), "sale_id")
    dated = dated.select("branch_id", F.col("payment_date").alias("day"), "sale_id", "amount_paid")
    return dated.repartition(parts_for(payments), "branch_id", "day").groupBy("branch_id", "day").agg(
        F.count(F.lit(1)).alias("payments_count"),
        F.sum("amount_paid").cast(TOTAL).alias("received_total"),
        F.hll_sketch_agg("sale_id", F.lit(SALE_BITS)).alias("sales"),
        F.kll_sketch_agg_bigint((F.col("amount_paid") * 100).cast("bigint"), AMOUNT_SIZE).alias("amounts"),
    )


def _merged() -> dict[str, Column]:
    return {
        "payments_count": F.sum("payments_count"),
        "received_total": F.sum("received_total"),
        "sales": F.hll_union_agg("sales"),
        "amounts": F.kll_merge_agg_bigint("amounts", AMOUNT_SIZE),
    }


def _answers() -> list[Column]:
    return [
        F.col("payments_count").cast("bigint").alias("payments_count"),
        F.col("received_total").cast(TOTAL).alias("received_total"),
        F.hll_sketch_estimate("sales").alias("paying_sales"),
        (F.kll_sketch_get_quantile_bigint(F.col("amounts"), F.lit(0.5)).cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("median_payment"),
    ]


def figures_between(summaries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each branch's figures from ``start`` to ``end``, both included; branches without a payment are left out."""
    within = summaries.where(F.col("day").between(F.lit(start), F.lit(end)))
    return within.groupBy("branch_id").agg(*(c.alias(n) for n, c in _merged().items())).select("branch_id", *_answers())


def figures_by_months(summaries: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Each branch's figures for every period of whole months between ``start`` and ``end``.

    Days are merged to months first.  All periods that begin in one month then come from one running
    merge, so each takes a single step from the one before.
    """
    within = summaries.where(F.col("day").between(F.lit(start), F.lit(end)))
    months = within.groupBy("branch_id", F.trunc("day", "month").alias("to_month")).agg(*(c.alias(n) for n, c in _merged().items()))
    month = F.expr("interval 1 month")
    calendar = within.select("branch_id").distinct().withColumn("to_month", F.explode(F.sequence(F.trunc(F.lit(start), "month"), F.lit(end), month)))
    same = calendar["branch_id"].eqNullSafe(months["branch_id"]) & (calendar["to_month"] == months["to_month"])
    every = calendar.join(months, same, "left").select(calendar["branch_id"], calendar["to_month"], *(months[n] for n in _merged()))
    begun = every.repartition("branch_id").withColumn("from_month", F.explode(F.sequence(F.trunc(F.lit(start), "month"), "to_month", month)))
    running = Window.partitionBy("branch_id", "from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    periods = begun.select("branch_id", "from_month", "to_month", *(c.over(running).alias(n) for n, c in _merged().items()))
    return periods.where("payments_count > 0").select("branch_id", "from_month", "to_month", *_answers())


def figures_for_any_period(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store the daily summaries, and answer every period of whole months from them."""
    t, out_dir = Tables(spark, root), out_dir or fresh_dir(spark, "daily-summaries")
    summaries = summarise_days(t.payments, t.sales)
    summaries.write.parquet(out_dir)
    return figures_by_months(spark.read.schema(summaries.schema).parquet(out_dir))
