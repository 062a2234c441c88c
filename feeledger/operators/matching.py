"""Propose an open sale for every payment that names no known one.

A payment fits a sale that owes at least as much, and the pairs with the least left to pay come first.
Put payments and sales on one line, by amount and by what is owed: the closest free pair always stands
side by side, so taking such pairs one after the other pairs payments and sales as brackets pair, a
payment opening and a sale closing.  Brackets pair at equal depth, and depth is a running sum.  That
finds all pairs in one pass, where rounds of choosing would take one round per pair at worst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.functions.domains import is_open
from feeledger.sources.store import cut_lineage

#: Where two stand at one place, payments come first; of equal payments the lowest id stands last, next to the sales.
LINE = ["value", "sale", "tie"]


def with_depth(points: DataFrame) -> DataFrame:
    """``points(value, sale, tie)`` with the depth at which each opens or closes.

    The line is cut into ranges that sum up by themselves; only one row per range meets in a task.
    """
    step = F.when(F.col("sale"), -1).otherwise(1)
    placed = cut_lineage(points.repartitionByRange(*LINE).withColumn("range", F.spark_partition_id()))
    sums = placed.groupBy("range").agg(F.sum(step).alias("sum"))
    before = F.sum("sum").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.select("range", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.sum(step).over(Window.partitionBy("range").orderBy(*LINE).rowsBetween(Window.unboundedPreceding, 0))
    summed = placed.withColumn("within", within).join(offsets, "range")
    return summed.withColumn("depth", F.col("before") + F.col("within") + F.col("sale").cast("int")).drop("range", "before", "within")


def propose_sales(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each payment with the open sale proposed for it and what that would still owe, or nulls.

    No sale is proposed twice.  Ties go to the lower ``payment_id``, then to the lower ``sale_id``.  Null
    amounts and balances fit nothing.  At one depth payments and sales take turns, so no group holds more
    than twice the payments, however many sales are open.
    """
    opening = payments.where("amount_paid > 0").select(F.col("amount_paid").alias("value"), F.lit(False).alias("sale"), (-F.col("payment_id")).alias("tie"))
    owing = ledger.where(is_open("status") & (F.col("pending_amount") > 0))
    closing = owing.select(F.col("pending_amount").alias("value"), F.lit(True).alias("sale"), F.col("sale_id").alias("tie"))
    after = F.lead(F.struct(*LINE)).over(Window.partitionBy("depth").orderBy(*LINE))
    paired = with_depth(opening.unionByName(closing)).withColumn("next", after).where(~F.col("sale") & F.col("next.sale"))
    proposed = paired.select(
        (-F.col("tie")).alias("payment_id"),
        F.col("next.tie").alias("proposed_sale_id"),
        (F.col("next.value") - F.col("value")).cast("decimal(12,2)").alias("left_to_pay"),
    )
    return payments.select("payment_id", "amount_paid").join(proposed, "payment_id", "left")
