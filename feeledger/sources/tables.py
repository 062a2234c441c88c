"""Reading the stored tables with their declared schemas.

A dataset root holds one Parquet dataset per table, named ``<table>.parquet`` (a file or a
folder of part files).  Reading with the declared schema means Spark never infers types and
the scan carries only the columns and filters a query asks for.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feeledger.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a dataset root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema."""
    return read_parquet(spark, table_path(root, name), name)


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet dataset at ``path`` with the declared schema of table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy handles on the tables under one dataset root; nothing is read until used."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _load(self, name: str) -> DataFrame:
        return load_table(self.spark, self.root, name)

    @cached_property
    def branches(self) -> DataFrame:
        return self._load("branches")

    @cached_property
    def users(self) -> DataFrame:
        return self._load("users")

    @cached_property
    def sales(self) -> DataFrame:
        return self._load("customer_sales")

    @cached_property
    def payments(self) -> DataFrame:
        return self._load("payment_splits")

    @cached_property
    def feed(self) -> DataFrame:
        return self._load("payment_feed")

    @cached_property
    def sale_batch(self) -> DataFrame:
        return self._load("sale_batch")

    @cached_property
    def payment_batch(self) -> DataFrame:
        return self._load("payment_batch")

    def feed_files(self) -> str:
        """Landing pattern of the payment feed files, for reading the feed as a stream."""
        return f"{self.root.rstrip('/')}/payment_feed*.parquet"
