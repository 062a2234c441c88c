"""Take over stored books under the declared rules.

The database that the books come from may not have enforced its own constraints.  Each table is
judged row by row, parents before children, so that what is admitted holds together: every
reference names an admitted row, and unique columns are unique.  Refused rows are kept whole, with
the reason, for someone to mend and enter again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators import quality
from feeledger.schema import TABLE_SCHEMAS
from feeledger.sources.store import cut_lineage, fresh_dir, stored
from feeledger.sources.tables import load_table, read_parquet, table_path

#: Each table with its reference to an earlier one and its unique column, in the order of admission.
TABLES = {
    "branches": (None, None, None),
    "users": ("branches", "branch_id", F.lower),
    "customer_sales": ("branches", "branch_id", F.col),
    "payment_splits": ("customer_sales", "sale_id", None),
}
UNIQUE = {"users": "email", "customer_sales": "mobile_number"}

# Every refused row and why, with the column rules as the audit states them.
REFUSED_ROWS_SQL = f"""
WITH broken AS (SELECT DISTINCT table_name, row_key FROM ({quality.COLUMN_VIOLATIONS_SQL}) v),
b AS (SELECT branch_id, CASE WHEN branch_id IN (SELECT row_key FROM broken WHERE table_name = 'branches') THEN 'column_rule' END AS reason
      FROM branches),
u0 AS (SELECT user_id, lower(email) AS email,
              CASE WHEN user_id IN (SELECT row_key FROM broken WHERE table_name = 'users') THEN 'column_rule'
                   WHEN branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM b WHERE reason IS NULL) THEN 'unknown_parent' END AS reason
       FROM users),
u AS (SELECT user_id, COALESCE(reason, CASE WHEN email IS NOT NULL AND user_id > MIN(user_id) FILTER (WHERE reason IS NULL) OVER (PARTITION BY email)
                                            THEN 'duplicate' END) AS reason FROM u0),
s0 AS (SELECT sale_id, mobile_number,
              CASE WHEN sale_id IN (SELECT row_key FROM broken WHERE table_name = 'customer_sales') THEN 'column_rule'
                   WHEN branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM b WHERE reason IS NULL) THEN 'unknown_parent' END AS reason
       FROM customer_sales),
s AS (SELECT sale_id, COALESCE(reason, CASE WHEN mobile_number IS NOT NULL AND sale_id > MIN(sale_id) FILTER (WHERE reason IS NULL) OVER (PARTITION BY mobile_number)
                                            THEN 'duplicate' END) AS reason FROM s0),
p AS (SELECT payment_id, CASE WHEN payment_id IN (SELECT row_key FROM broken WHERE table_name = 'payment_splits') THEN 'column_rule'
                              WHEN sale_id IS NOT NULL AND sale_id NOT IN (SELECT sale_id FROM s WHERE reason IS NULL) THEN 'unknown_parent' END AS reason
      FROM payment_splits)
SELECT 'branches' AS table_name, branch_id AS row_key, reason FROM b WHERE reason IS NOT NULL
UNION ALL SELECT 'users', user_id, reason FROM u WHERE reason IS NOT NULL
UNION ALL SELECT 'customer_sales', sale_id, reason FROM s WHERE reason IS NOT NULL
UNION ALL SELECT 'payment_splits', payment_id, reason FROM p WHERE reason IS NOT NULL
"""


def _refuse_unknown(rows: DataFrame, ref: str, parents: DataFrame) -> DataFrame:
    """Sound rows whose non-null ``ref`` names no parent get their reason.

    Distinct references are looked up, so a parent with very many children costs one row per task.
    The unknown ones are stored before they meet the rows: while they are few, no row is shuffled or sorted.
    """
    refs = rows.select(ref).where(F.col(ref).isNotNull()).distinct()
    missing = refs.join(parents.select(F.col(parents.columns[0]).alias(ref)), ref, "left_anti")
    missing = stored(missing.select(F.col(ref).alias("missing")), "unknown-parents")
    reason = F.coalesce("reason", F.when(F.col("missing").isNotNull(), F.lit("unknown_parent")))
    return rows.join(missing, rows[ref] == missing["missing"], "left").withColumn("reason", reason).drop("missing")


def _refuse_repeated(rows: DataFrame, value: Column) -> DataFrame:
    """Sound rows whose non-null ``value`` a sound row with a lower key has get their reason.

    Repeated values are stored first, for the same reason as unknown references.
    """
    key = rows.columns[0]
    sound = rows.where("reason is null").select(value.alias("repeated"), F.col(key).alias("first")).where("repeated is not null")
    repeated = sound.groupBy("repeated").agg(F.min("first").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = stored(repeated, "repeated-values")
    reason = F.coalesce("reason", F.when(F.col(key) > F.col("first"), F.lit("duplicate")))
    return rows.join(repeated, value == F.col("repeated"), "left").withColumn("reason", reason).drop("repeated", "first")


def judge(rows: DataFrame, table: str, admitted: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with the first reason to refuse each, null for those to admit.

    ``admitted`` holds the tables judged before.  A row breaks a column rule, names a parent that
    was not admitted, or repeats a unique value of a sound row with a lower key.  Null references
    and repeated nulls are allowed.
    """
    broken = reduce(Column.__or__, [F.coalesce(b, F.lit(False)) for _, _, b in quality.column_rules(table)])
    judged = rows.withColumn("reason", F.when(broken, F.lit("column_rule")))
    parent, ref, compared = TABLES[table]
    if parent:
        judged = _refuse_unknown(judged, ref, admitted[parent])
    return _refuse_repeated(judged, compared(UNIQUE[table])) if compared else judged


def import_books(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write clean tables to ``clean`` and refused rows to ``quarantine`` below ``out_dir``; returns what was refused.

    ``clean`` is a dataset root like ``root``: every other job can run on it, this one included.
    """
    out_dir = (out_dir or fresh_dir(spark, "import")).rstrip("/")
    admitted: dict[str, DataFrame] = {}
    refused = []
    for table in TABLES:
        # Judged once, so that no row can land on both sides.
        judged = cut_lineage(judge(load_table(spark, root, table), table, admitted))
        judged.where("reason is null").drop("reason").write.parquet(table_path(f"{out_dir}/clean", table))
        judged.where("reason is not null").write.parquet(table_path(f"{out_dir}/quarantine", table))
        admitted[table] = read_parquet(spark, table_path(f"{out_dir}/clean", table), table)
        kept = spark.read.schema(f"{TABLE_SCHEMAS[table].fieldNames()[0]} long, reason string").parquet(table_path(f"{out_dir}/quarantine", table))
        refused.append(kept.select(F.lit(table).alias("table_name"), F.col(kept.columns[0]).alias("row_key"), "reason"))
    return reduce(DataFrame.unionByName, refused)
