"""Fingerprints of documents that stay alike when a part of the text changes.

A rolling hash over a few bytes decides where a text is cut, so a change moves only the cuts
beside it.  Each chunk leaves a short signature.  Cuts are thinned out by powers of two until at
most CHUNKS are left, and a fingerprint holds the signatures at two neighbouring thinnings, so
texts of different length still have one in common.  Fingerprints are compared there, by the
edit distance of their chunk signatures.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.llm.columns import free_name

#: Bytes that the rolling hash covers, a power of two.
WINDOW = 8
#: A cut stands at one place in 2**LEAST_THINNING at least, and a text is thinned to this many cuts.
LEAST_THINNING, CHUNKS = 2, 64
#: Bytes of a text that are hashed at once.
BLOCK = 1 << 20

_BYTE = np.random.default_rng(1201).integers(0, 2**32, 256, "uint32")
_BASE = 0x9E3779B1  # odd, so every byte of the window counts
_LETTERS = string.ascii_letters + string.digits + "+/"
#: A chunk's signature: two letters for twelve bits, so that different chunks are seldom taken for equal.
_SIGNATURES = [a + b for a in _LETTERS for b in _LETTERS]


def _places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the text may be cut, and the rolling hash there; the lower the hash, the later it is thinned out."""
    at, found = [], []
    for start in range(0, len(data), BLOCK):
        rolling = _BYTE[np.frombuffer(data[max(0, start - WINDOW + 1) : start + BLOCK], "uint8")]
        reach, factor = 1, _BASE
        while reach < WINDOW:  # each step doubles the bytes that a hash covers
            rolling = rolling[reach:] + rolling[:-reach] * np.uint32(factor)
            reach, factor = 2 * reach, factor * factor % 2**32
        low = np.flatnonzero(rolling < 2 ** (32 - LEAST_THINNING))
        at.append(low + max(WINDOW, start + 1))
        found.append(rolling[low] | np.uint32(1))
    return (np.concatenate(at), np.concatenate(found)) if at else (np.empty(0, "int64"), np.empty(0, "uint32"))


def fingerprint(text: str | None) -> str:
    """``thinning:signatures:signatures``, the second from half as many cuts; equal for equal texts."""
    data = (text or "").encode("utf-8", "replace")
    places, hashes = _places(data)
    thinning = LEAST_THINNING
    if len(hashes) > CHUNKS:
        thinning = 33 - int(np.partition(hashes, CHUNKS)[CHUNKS]).bit_length()
    signatures = []
    for level in (thinning, thinning + 1):
        cuts = places[hashes < 2.0 ** (32 - level)].tolist()
        chunks = zip([0, *cuts], [*cuts, len(data)])
        signatures.append("".join(_SIGNATURES[crc32(data[a:b]) & 4095] for a, b in chunks if a < b))
    return f"{thinning}:{signatures[0]}:{signatures[1]}"


def _in_common(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, one bit of a whole number for each place of ``a``."""
    places: dict[str, int] = {}
    for i, signature in enumerate(a):
        places[signature] = places.get(signature, 0) | 1 << i
    row = every = (1 << len(a)) - 1
    for signature in b:
        same = row & places.get(signature, 0)
        row = (row + same | row - same) & every
    return len(a) - row.bit_count()


def likeness(first: str, second: str) -> float:
    """From 0 to 1: one less the edit distance of the chunks, inserting or deleting one at a time, over their number.

    Fingerprints whose thinnings lie further apart than one have nothing in common.
    """
    if first == second:
        return 1.0
    parts = []
    for whole in (first, second):
        thinning, *signatures = whole.split(":")
        chunks = ([s[i : i + 2] for i in range(0, len(s), 2)] for s in signatures)
        parts.append({int(thinning) + i: c for i, c in enumerate(chunks)})
    a, b = parts
    return max((2 * _in_common(a[t], b[t]) / (len(a[t]) + len(b[t])) for t in a.keys() & b if a[t] or b[t]), default=0.0)


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of a text; null counts as an empty one."""

    def each(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t) for t in batch], dtype=object)

    return F.pandas_udf(each, "string")(text)


def likeness_of(first: Column, second: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1."""

    def each(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in pairs:
            yield pd.Series([likeness(*pair) for pair in zip(a, b)], dtype="float64")

    return F.pandas_udf(each, "double")(first, second)


def with_next(rows: DataFrame, key: str, columns: list[str]) -> tuple[DataFrame, str]:
    """``rows`` with a struct of ``columns`` of the row with the next lower key; also returns its name.

    After the least key comes the greatest again.  Rows are dealt into ranges of keys, as many as
    the session has shuffle partitions, and each range also gets the row that follows its last one,
    so no task sees more than its range and every row is shuffled once.  Keys are whole numbers;
    rows without one come last, and rows with equal keys follow each other by ``columns``.
    """
    spark = rows.sparkSession
    order, bucket, guest, name = (free_name(rows, x) for x in ("order", "range", "guest", "next"))
    keyed = rows.withColumn(order, F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = keyed.agg(F.percentile_approx(order, [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges)).first()[0]
    splits = [float("-inf"), *sorted(set(map(float, edges or [0]))), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol=f"{order}_double", outputCol=bucket).transform(keyed.withColumn(f"{order}_double", F.col(order).cast("double")))

    # One row per range: its greatest key also closes the range above it, or the last one of all.
    heads = [tuple(r) for r in dealt.groupBy(bucket).agg(F.max(order)).orderBy(F.desc(bucket)).collect()]
    above = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    closes = spark.createDataFrame(above, f"`{guest}_order` long, `{guest}_range` double")
    places = F.array_compact(
        F.array(
            F.struct(F.col(bucket).alias("range"), F.lit(False).alias("guest")),
            F.when(F.col(f"{guest}_range").isNotNull(), F.struct(F.col(f"{guest}_range").alias("range"), F.lit(True).alias("guest"))),
        )
    )
    placed = dealt.join(F.broadcast(closes), F.col(order) == F.col(f"{guest}_order"), "left").select(*rows.columns, order, F.explode(places).alias(bucket))
    following = Window.partitionBy(f"{bucket}.range").orderBy(f"{bucket}.guest", F.desc(order), *columns)
    joined = placed.withColumn(name, F.struct(*(F.lead(c).over(following).alias(c) for c in columns)))
    return joined.where(~F.col(bucket)["guest"]).select(*rows.columns, name), name


def edit_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document against an edited copy of itself and against the next document.

    The edited copy has the last third of its code points replaced by the first ones of the next
    document, in descending order of doc_id.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, following = with_next(docs.withColumn("fingerprint", fingerprint_of(F.col("text"))), "doc_id", ["text", "fingerprint"])
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - third), F.substr(F.col(following)["text"], F.lit(1), third))
    rows = rows.select(
        "doc_id", n.cast("long").alias("n_chars"), "fingerprint", edited.alias("edited"), F.col(following)["fingerprint"].alias("next_fingerprint")
    )
    rows = rows.withColumn("edited_fingerprint", fingerprint_of(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness_of(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness_of(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
