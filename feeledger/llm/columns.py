"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.sources.store import fresh_dir

#: White space that separates words: space and the ASCII controls tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = "[^\\x20\\x09-\\x0D]+"


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name (case does not count)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as a table of the shared folder and read back, so that later steps neither
    repeat its work nor depend on the executors that did it.

    The shuffle files behind it are deleted as soon as it is written.
    """
    spark, cleanup = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, path = spark.conf.get(cleanup), fresh_dir(spark, job)
    spark.conf.set(cleanup, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text as an array; null counts as an empty text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are one of ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))
