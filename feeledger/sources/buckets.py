"""Tables split into buckets by a hash of their key, so that a change rewrites only the buckets it touches.

A table is an ordinary partitioned Parquet dataset: ``v=<version>/bucket=<b>``.  A version holds only
the buckets that it changed, and counts once its write is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feeledger.sources.store import _matching, completed, version_path


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_buckets(rows: DataFrame, table_dir: str, version: int, key: str, buckets: int) -> None:
    """Write a version of the buckets that ``rows`` fall into, once; a completed one is kept."""
    path = version_path(table_dir, version)
    if not completed(rows.sparkSession, path):
        split = rows.withColumn("bucket", bucket_of(key, buckets)).hint("rebalance", F.col("bucket"))
        split.write.partitionBy("bucket").mode("overwrite").parquet(path)


def bucket_folders(spark: SparkSession, table_dir: str, upto: int | None = None) -> dict[int, dict[int, str]]:
    """Version to folder, by bucket, of the completed versions up to ``upto``; only names are listed."""
    found: dict[int, dict[int, str]] = {}
    done = {m.rpartition("/")[0] for m in _matching(spark, f"{table_dir}/v=*/_SUCCESS")}
    for folder in _matching(spark, f"{table_dir}/v=*/bucket=*"):
        parent, _, bucket = folder.rpartition("/bucket=")
        version = int(parent.rpartition("=")[2])
        if parent in done and (upto is None or version <= upto):
            found.setdefault(int(bucket), {})[version] = folder
    return found


def read_folders(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
