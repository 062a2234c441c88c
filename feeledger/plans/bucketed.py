"""A ledger kept current by rewriting only the buckets of sales that were paid.

What each sale has received is kept in buckets by a hash of ``sale_id``, payments in buckets by a hash
of ``payment_id``.  A batch looks its ids up in the buckets that they fall into, stores its new payments,
and adds them up into a new version of just the buckets whose sales they pay.  The columns of a sale are
not copied: a ledger joins the sales as they are now to the newest sums.

Each step of a batch is written once and follows from earlier versions alone, which never change.  So a
batch that was stopped is resumed by running it again, and no payment counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feeledger.operators import balances
from feeledger.schema import PAYMENT_COLUMNS, PAYMENTS, TOTAL
from feeledger.sources.buckets import bucket_folders, bucket_of, read_folders, write_buckets
from feeledger.sources.store import completed, fresh_dir, version_path
from feeledger.sources.tables import Tables

#: Take as many as make a bucket fit one task.  A store keeps the number that it was opened with.
BUCKETS = 16

PAID = StructType([StructField("sale_id", LongType()), StructField("paid", TOTAL)])


class BucketedLedger:
    """Payments and what sales received, under ``folder``; version 0 holds the payments it was opened with."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets

    def _touched(self, rows: DataFrame, key: str, table: str, version: int) -> list[dict[int, str]]:
        """Folders by version, before ``version``, of the buckets that ``rows`` fall into."""
        known = bucket_folders(self.spark, f"{self.folder}/{table}", version - 1)
        return [known[b] for (b,) in rows.select(bucket_of(key, self.buckets)).distinct().collect() if b in known] if known else []

    def new_payments(self, rows: DataFrame, version: int) -> DataFrame:
        """Distinct payments of ``rows`` that no version before ``version`` has."""
        rows = rows.select(*PAYMENT_COLUMNS).dropDuplicates(["payment_id"])
        folders = [f for versions in self._touched(rows, "payment_id", "payments", version) for f in versions.values()]
        return rows.join(read_folders(self.spark, folders, PAYMENTS).select("payment_id"), "payment_id", "left_anti")

    def pay(self, rows: DataFrame, version: int) -> None:
        """Store the new payments of ``rows`` as the next version and add them to what their sales received."""
        paid_dir = f"{self.folder}/payments"
        if not completed(self.spark, version_path(paid_dir, version)):
            fresh = rows.select(*PAYMENT_COLUMNS) if version == 0 else self.new_payments(rows, version)
            write_buckets(fresh, paid_dir, version, "payment_id", self.buckets)
        added = [v[version] for v in bucket_folders(self.spark, paid_dir, version).values() if version in v]
        paid = balances.paid_per_sale(read_folders(self.spark, added, PAYMENTS))
        before = [versions[max(versions)] for versions in self._touched(paid, "sale_id", "received", version)]
        sums = read_folders(self.spark, before, PAID).unionByName(paid).groupBy("sale_id").agg(F.sum("paid").cast(TOTAL).alias("paid"))
        write_buckets(sums, f"{self.folder}/received", version, "sale_id", self.buckets)

    def rewritten(self, version: int) -> list[int]:
        """The buckets of sales that a version rewrote."""
        return sorted(b for b, versions in bucket_folders(self.spark, f"{self.folder}/received").items() if version in versions)

    def ledger(self, sales: DataFrame, upto: int | None = None) -> DataFrame:
        """``sales`` with their balances, as of version ``upto`` or the newest."""
        newest = [versions[max(versions)] for versions in bucket_folders(self.spark, f"{self.folder}/received", upto).values()]
        return balances.with_balances(sales, read_folders(self.spark, newest, PAID))


def bucketed_ledger(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """The ledger after the feed's new payments, with only the buckets that they touch rewritten."""
    t = Tables(spark, root)
    store = BucketedLedger(spark, store_dir or fresh_dir(spark, "bucketed-ledger"))
    store.pay(t.payments, 0)
    store.pay(t.feed, 1)
    return store.ledger(t.sales)

