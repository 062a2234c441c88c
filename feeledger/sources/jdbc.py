"""Parallel extract of the operational tables from a relational database over JDBC.

Each table is read in ``partitions`` parallel range queries on its integer primary key.  The
key's bounds come from one small ``min``/``max`` query run by the database itself; Spark then
issues one ``WHERE key >= a AND key < b`` query per task, and the rows arrive already typed
with the table's declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.schema import TABLE_SCHEMAS

# Primary key of each operational table.
PRIMARY_KEYS = {
    "branches": "branch_id",
    "users": "user_id",
    "customer_sales": "sale_id",
    "payment_splits": "payment_id",
}

# Columns fetched per table; the stored password column is never extracted.
EXTRACT_COLUMNS = {name: [f.name for f in TABLE_SCHEMAS[name].fields] for name in PRIMARY_KEYS}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read table ``name`` in ``partitions`` parallel ranges of its primary key."""
    key = PRIMARY_KEYS[name]
    props = dict(properties or {})
    bounds_query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) bounds"
    bounds = spark.read.jdbc(url, bounds_query, properties=props).first()
    columns = ", ".join(EXTRACT_COLUMNS[name])
    source = f"(SELECT {columns} FROM {name}) extract"
    if bounds is None or bounds["lo"] is None:
        raw = spark.read.jdbc(url, source, properties=props)
    else:
        raw = spark.read.jdbc(
            url,
            source,
            column=key,
            lowerBound=int(bounds["lo"]),
            upperBound=int(bounds["hi"]) + 1,
            numPartitions=partitions,
            properties=props,
        )
    schema = TABLE_SCHEMAS[name]
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def extract_all(spark: SparkSession, url: str, out_root: str, partitions: int = 8, properties=None) -> None:
    """Extract the four operational tables to ``<out_root>/<table>.parquet``."""
    for name in PRIMARY_KEYS:
        read_jdbc_table(spark, url, name, partitions, properties).write.mode("errorifexists").parquet(
            f"{out_root.rstrip('/')}/{name}.parquet"
        )
