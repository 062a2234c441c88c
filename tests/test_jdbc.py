"""The JDBC extract asks for key bounds once, then reads in parallel key ranges.

No database runs here: a stand-in reader records the calls and answers from Spark frames.
"""

from __future__ import annotations

from feeledger.sources import jdbc


class _Reader:
    def __init__(self, spark, table, bounds):
        self.spark, self.table, self.bounds, self.calls = spark, table, bounds, []

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None):
        self.calls.append(dict(url=url, table=table, column=column, lower=lowerBound, upper=upperBound,
                               parts=numPartitions))
        if table.endswith(" bounds"):
            return self.spark.createDataFrame([self.bounds], "lo bigint, hi bigint")
        return self.table


class _Session:
    def __init__(self, reader):
        self.read = reader


def test_reads_in_key_ranges(spark, edge):
    # The connection URL is made up for the test; nothing connects to it.
    reader = _Reader(spark, edge.sales.withColumn("gross_sales", edge.sales.gross_sales.cast("double")), (1, 8))
    df = jdbc.read_jdbc_table(_Session(reader), "jdbc:example://ops", "customer_sales", partitions=4)
    assert reader.calls[0]["table"].startswith("(SELECT MIN(sale_id) AS lo, MAX(sale_id) AS hi FROM customer_sales)")
    ranged = reader.calls[1]
    assert (ranged["column"], ranged["lower"], ranged["upper"], ranged["parts"]) == ("sale_id", 1, 9, 4)
    assert "password" not in ranged["table"]
    assert str(df.schema["gross_sales"].dataType) == "DecimalType(12,2)"
    assert sorted(df.collect()) == sorted(edge.sales.collect())


def test_empty_table_is_read_in_one_piece(spark, edge):
    reader = _Reader(spark, edge.branches.limit(0), (None, None))
    df = jdbc.read_jdbc_table(_Session(reader), "jdbc:example://ops", "branches")
    assert reader.calls[1]["column"] is None and df.count() == 0


class _Tables:
    """Stand-in reader answering each table's range query from the edge tables."""

    def __init__(self, spark, frames):
        self.spark, self.frames = spark, frames

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None):
        if table.endswith(" bounds"):
            return self.spark.createDataFrame([(1, 8)], "lo bigint, hi bigint")
        name = table.split(" FROM ")[1].split(")")[0]
        return self.frames[name]


def test_extract_all_writes_the_four_tables(spark, edge, scratch):
    frames = {"branches": edge.branches, "users": edge.users, "customer_sales": edge.sales,
              "payment_splits": edge.payments}
    jdbc.extract_all(_Session(_Tables(spark, frames)), "jdbc:example://ops", scratch)
    for name, frame in frames.items():
        assert sorted(spark.read.parquet(f"{scratch}/{name}.parquet").collect()) == sorted(frame.collect())
