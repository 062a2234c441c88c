"""Jobs over the payment feed read as a stream.

The feed is delivered at least once: a record may repeat, identical in every column, later
in the stream.  Every job therefore keeps an *applied log*: each micro-batch's payments that
were not applied before are written once, under ``applied/applied_batch=<id>``, and only those
new payments move the job's outputs.  Nothing is dropped for lateness: an old payment date or
a late arrival counts like any other.

Micro-batches run through ``foreachBatch``, which may replay a batch after a failure.  Replays
are harmless: the payments new in batch ``n`` are computed against the log of batches before
``n`` only, and every output version ``n`` is derived from version ``n - 1`` and batch ``n``
alone, so a replay would write the same rows; the log partition and the output version of a
batch are therefore written once and kept when a replay finds them complete.  The streaming checkpoint records which files were consumed, so a restart continues with
the next batch and neither loses nor double-counts a payment.  No state store is used, so
state does not grow with the number of payments ever seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from feeledger.functions.domains import canonical_method
from feeledger.functions.money import to_money
from feeledger.operators.balances import refresh_balances
from feeledger.operators.keys import without_stored
from feeledger.schema import LEDGER_COLUMNS, MAINTAINED_LEDGER, PAYMENT_COLUMNS, PAYMENT_FEED, TOTAL
from feeledger.sources.store import completed, exists, latest_version, read_latest, read_version, version_path, write_version

FEED_LOG = StructType(PAYMENT_FEED.fields + [StructField("applied_batch", LongType())])


def read_feed_stream(spark: SparkSession, files: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The payment feed as a streaming frame with its declared schema.

    ``files`` is a folder or a glob of Parquet files; new files are picked up as they land.
    """
    reader = spark.readStream.schema(PAYMENT_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(files)


class AppliedLog:
    """The feed payments a job has applied, one partition folder per micro-batch."""

    def __init__(self, spark: SparkSession, work_dir: str, already_stored: DataFrame | None = None):
        self.spark = spark
        self.path = f"{work_dir.rstrip('/')}/applied"
        self.already_stored = already_stored

    def read(self, before: int | None = None) -> DataFrame:
        """Applied payments, optionally only those of batches before ``before``."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], FEED_LOG)
        log = self.spark.read.schema(FEED_LOG).parquet(self.path)
        return log if before is None else log.where(F.col("applied_batch") < F.lit(before))

    def new_payments(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Payments of ``batch`` applied neither by an earlier batch nor stored elsewhere."""
        rows = without_stored(batch.dropDuplicates(["payment_id"]), self.read(before=batch_id), "payment_id")
        if self.already_stored is not None:
            rows = without_stored(rows, self.already_stored, "payment_id")
        return rows.select(*[f.name for f in PAYMENT_FEED.fields])

    def record(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the new payments of ``batch_id`` once and return them as written.

        Each batch has its own partition folder.  A replayed batch finds it completed and
        keeps it (the new payments of a batch depend only on earlier batches); only the
        partial output of a failed attempt is replaced.
        """
        path = f"{self.path}/applied_batch={batch_id}"
        if not completed(self.spark, path):
            self.new_payments(batch, batch_id).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(PAYMENT_FEED).parquet(path)


def _run(
    feed: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    available_now: bool = True,
) -> StreamingQuery:
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _previous(spark: SparkSession, table_dir: str, batch_id: int, schema: StructType) -> DataFrame | None:
    path = version_path(table_dir, batch_id - 1)
    return read_version(spark, table_dir, batch_id - 1, schema) if batch_id > 0 and completed(spark, path) else None


class BalanceKeeper:
    """Applies micro-batches of the feed to the ledger kept under ``work_dir``.

    After batch ``n`` the payment table is ``stored_payments`` plus the applied log, each feed
    payment stored once, and ``ledger/v=n`` holds every sale's balances over it.  Only the
    sales a batch pays are recomputed; the other ledger rows are carried over.
    """

    def __init__(self, spark: SparkSession, sales: DataFrame, stored_payments: DataFrame, work_dir: str):
        self.spark = spark
        self.sales = sales
        self.stored_payments = stored_payments.select(*PAYMENT_COLUMNS)
        self.log = AppliedLog(spark, work_dir, already_stored=stored_payments)
        self.ledger_dir = f"{work_dir.rstrip('/')}/ledger"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.log.record(batch, batch_id)
        payments = self.stored_payments.unionByName(self.log.read(before=batch_id + 1).select(*PAYMENT_COLUMNS))
        previous = _previous(self.spark, self.ledger_dir, batch_id, MAINTAINED_LEDGER)
        write_version(refresh_balances(self.sales, payments, previous), self.ledger_dir, batch_id)


def stream_balances(
    spark: SparkSession,
    feed: DataFrame,
    sales: DataFrame,
    stored_payments: DataFrame,
    work_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep sale balances current from the feed (see :class:`BalanceKeeper`)."""
    keeper = BalanceKeeper(spark, sales, stored_payments, work_dir)
    return _run(feed, checkpoint, keeper.apply, available_now)


def current_ledger(spark: SparkSession, work_dir: str, sales: DataFrame, stored_payments: DataFrame) -> DataFrame:
    """The ledger kept by :func:`stream_balances`, with sales and payments stored since its last batch."""
    work = work_dir.rstrip("/")
    started = latest_version(spark, f"{work}/ledger") is not None
    previous = read_latest(spark, f"{work}/ledger", MAINTAINED_LEDGER) if started else None
    fed = AppliedLog(spark, work).read().select(*PAYMENT_COLUMNS)
    fed = without_stored(fed, stored_payments, "payment_id")
    payments = stored_payments.select(*PAYMENT_COLUMNS).unionByName(fed)
    return refresh_balances(sales, payments, previous).select(*LEDGER_COLUMNS)


class TotalsKeeper:
    """Applies micro-batches of the feed to running ``payments_count`` and ``amount_total``.

    Version ``n`` under ``totals`` is version ``n - 1`` plus the totals of batch ``n``'s new
    payments; without a previous version it is recomputed from the whole applied log.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        delta: Callable[[DataFrame], DataFrame],
        keys: list[str],
        schema: StructType,
    ):
        self.spark = spark
        self.log = AppliedLog(spark, work_dir)
        self.totals_dir = f"{work_dir.rstrip('/')}/totals"
        self.delta, self.keys, self.schema = delta, keys, schema

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new = self.log.record(batch, batch_id)
        previous = _previous(self.spark, self.totals_dir, batch_id, self.schema)
        if previous is None:
            merged = self.delta(self.log.read(before=batch_id + 1).drop("applied_batch"))
        else:
            merged = previous.unionByName(self.delta(new))
        totals = merged.groupBy(*self.keys).agg(
            F.sum("payments_count").cast("bigint").alias("payments_count"),
            F.sum("amount_total").cast(TOTAL).alias("amount_total"),
        )
        write_version(totals, self.totals_dir, batch_id)


BRANCH_TOTALS = StructType(
    [
        StructField("branch_id", LongType()),
        StructField("payments_count", LongType()),
        StructField("amount_total", TOTAL),
    ]
)

DAILY_TOTALS = StructType(
    [
        StructField("arrival_day", DateType()),
        StructField("payment_method", StringType()),
        StructField("payments_count", LongType()),
        StructField("amount_total", TOTAL),
    ]
)


SALE_DAYS = StructType(
    [
        StructField("sale_id", LongType()),
        StructField("arrival_day", DateType()),
        StructField("payments_count", LongType()),
        StructField("amount_total", TOTAL),
    ]
)


def _counted(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("payments_count"), F.sum("amount_paid").cast(TOTAL).alias("amount_total")
    )


def stream_branch_collections(
    spark: SparkSession,
    feed: DataFrame,
    sales: DataFrame,
    work_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Running totals of newly arriving payments per branch of the sale paid.

    Only payments of known sales count, under that sale's ``branch_id`` (null is a group).
    """

    def delta(new: DataFrame) -> DataFrame:
        paid = new.join(sales.select("sale_id", "branch_id"), "sale_id", "inner")
        return _counted(paid, ["branch_id"])

    keeper = TotalsKeeper(spark, work_dir, delta, ["branch_id"], BRANCH_TOTALS)
    return _run(feed, checkpoint, keeper.apply, available_now)


def feed_daily_totals(
    spark: SparkSession, feed: DataFrame, work_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Feed payments per arrival day and canonical channel, whatever their sale."""

    def delta(new: DataFrame) -> DataFrame:
        keyed = new.select(
            F.to_date("arrived_at").alias("arrival_day"),
            canonical_method("payment_method").alias("payment_method"),
            "amount_paid",
        )
        return _counted(keyed, ["arrival_day", "payment_method"])

    keeper = TotalsKeeper(spark, work_dir, delta, ["arrival_day", "payment_method"], DAILY_TOTALS)
    return _run(feed, checkpoint, keeper.apply, available_now)


def track_sale_days(
    spark: SparkSession, feed: DataFrame, stored_payments: DataFrame, work_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """What each sale got from the feed on each arrival day: all that is needed to tell when it was paid off.

    Records may come in any order, so a day's sum can still change after later days have begun.
    """

    def delta(new: DataFrame) -> DataFrame:
        fresh = without_stored(new.where(F.col("sale_id").isNotNull()), stored_payments, "payment_id")
        return _counted(fresh.withColumn("arrival_day", F.to_date("arrived_at")), ["sale_id", "arrival_day"])

    keeper = TotalsKeeper(spark, work_dir, delta, ["sale_id", "arrival_day"], SALE_DAYS)
    return _run(feed, checkpoint, keeper.apply, available_now)


def settled_sales(opening: DataFrame, sale_days: DataFrame) -> DataFrame:
    """Each sale that owed money in the ``opening`` ledger, with the first day at whose close it did not.

    Later reversals do not take a sale back.  ``sale_days`` is what :func:`track_sale_days` keeps.
    """
    owing = opening.where("pending_amount > 0").select("sale_id", "gross_sales", F.col("received_amount").alias("before"))
    so_far = F.sum(F.coalesce("amount_total", F.lit(0))).over(Window.partitionBy("sale_id").orderBy("arrival_day"))
    closes = sale_days.join(owing, "sale_id").withColumn("received", F.col("before") + so_far)
    first = closes.where("received >= gross_sales").groupBy("sale_id").agg(F.min(F.struct("arrival_day", "received")).alias("first"))
    return first.select("sale_id", F.col("first.arrival_day").alias("settled_on"), to_money(F.col("first.received"), "received_amount").alias("received_amount"))


def current_totals(spark: SparkSession, work_dir: str, schema: StructType) -> DataFrame:
    """The newest totals kept by a totals stream (empty before any batch)."""
    return read_latest(spark, f"{work_dir.rstrip('/')}/totals", schema)
