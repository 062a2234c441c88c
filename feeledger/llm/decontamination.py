"""Find benchmark passages inside training documents, and remove those documents.

The benchmark is cut into windows of 13 words.  A bitmap of the windows' hashes, of fixed size,
goes to every task; each document window is looked up there, and the few that pass carry their
words along and are verified against the benchmark's own windows.  Documents are read once, and
their texts are never shuffled.  Only built-in column functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 13
#: Letters and digits of ASCII, and everything beyond ASCII, make words.
WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
#: The bitmap holds 2**BITS bits (512 KB).  A larger benchmark lets more windows through to be
#: verified; it never loses one.
BITS = 22
#: Share of a document's words inside benchmark windows from which it counts as contaminated.
CONTAMINATED_PERCENT = 5


def _words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def _window_hashes(word_hashes: Column, length: int) -> Column:
    """A hash for every run of ``length`` words."""
    starts = F.sequence(F.lit(1), F.size(word_hashes) - length + 1)
    return F.when(
        F.size(word_hashes) >= length, F.transform(starts, lambda i: F.xxhash64(F.slice(word_hashes, i, length)))
    ).otherwise(F.array().cast("array<bigint>"))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Every distinct benchmark window (its words joined by spaces), its length and its items.

    An item with fewer words than a window, but not none, is one window.  Null texts have none.
    """
    words = benchmark.select(F.col(item).cast("string").alias("item"), _words(F.col(text)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = words.select(
        "item", length.alias("length"), F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("words")
    )
    return windows.groupBy("words", "length").agg(F.collect_set("item").alias("items"))


def _bitmap(windows: DataFrame) -> DataFrame:
    """One row with the bitmap of all windows' hashes, as an array of 64-bit integers."""
    spark = windows.sparkSession
    word_hashes = F.transform("words", lambda w: F.xxhash64(w))
    slot = F.pmod(F.xxhash64(word_hashes), F.lit(1 << BITS))
    bits = windows.select(slot.alias("slot")).select(
        F.shiftright("slot", 6).alias("id"), F.expr("shiftleft(1L, CAST(slot % 64 AS INT))").alias("bits")
    )
    empty = spark.range(1 << (BITS - 6)).withColumn("bits", F.lit(0).cast("long"))
    full = bits.unionByName(empty).groupBy("id").agg(F.bit_or("bits").alias("bits"))
    ordered = F.sort_array(F.collect_list(F.struct("id", "bits")))
    return full.agg(F.transform(ordered, lambda x: x["bits"]).alias("bitmap"))


def _candidates(hashes: Column, length: int) -> Column:
    """Start and words of the windows whose hash is marked in the column ``bitmap``."""

    def marked(i: Column) -> Column:
        slot = F.pmod(F.get(hashes, i), F.lit(1 << BITS))
        bits = F.get(F.col("bitmap"), F.shiftright(slot, 6).cast("int"))
        return F.getbit(bits, F.pmod(slot, F.lit(64)).cast("int")) == 1

    every = F.when(F.size(hashes) > 0, F.sequence(F.lit(0), F.size(hashes) - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        F.filter(every, marked), lambda i: F.struct(i.alias("start"), F.slice("words", i + 1, length).alias("words"))
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which words of each document lie in benchmark windows, and of which items.

    Returns (key, text_hash, n_words, n_hit, items, contaminated), items sorted as strings.  Rows
    that repeat both key and text are one document.  A null or empty text has no words and is
    clean, as is every document when the benchmark is empty.
    """
    windows = benchmark_windows(benchmark)
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # at most WINDOW values
    found = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), _words(F.col(text)).alias("words"))
    found = found.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn("bitmap", _bitmap(windows).scalar())
    candidates = [F.array().cast("array<struct<start:int,words:array<string>>>")]
    for length in lengths:
        found = found.withColumn(f"windows_{length}", _window_hashes(F.col("hashes"), length))
        candidates.append(_candidates(F.col(f"windows_{length}"), length))
    rows = found.select("key", "text_hash", F.size("words").cast("long").alias("n_words"), F.explode_outer(F.concat(*candidates)).alias("c"))
    # Documents without candidates stay in; a value that no window equals spreads them evenly.
    window = F.coalesce(F.col("c.words"), F.array(F.lit(" "), F.col("text_hash").cast("string")))
    rows = rows.select("key", "text_hash", "n_words", "c.start", window.alias("words"))
    matched = rows.join(windows, "words", "left")
    span = F.when(F.col("length").isNotNull(), F.struct("start", (F.col("start") + F.col("length") - 1).alias("end")))
    per_document = matched.groupBy("key", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.collect_set(span).alias("spans"), F.collect_set("items").alias("items")
    )
    hit = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"]))))).cast("long")
    counted = per_document.select(
        F.col("key").alias(key),
        "text_hash",
        "n_words",
        hit.alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"),
    )
    contaminated = (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= CONTAMINATED_PERCENT * F.col("n_words"))
    return counted.withColumn("contaminated", contaminated)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the contaminated documents, all columns and repeated rows as they were."""
    bad = find_passages(docs, benchmark, key, text).where("contaminated").select(F.col(key).alias("bad_key"), F.col("text_hash").alias("bad_text"))
    same = docs[key].eqNullSafe(bad["bad_key"]) & (F.xxhash64(docs[text]) == bad["bad_text"])
    return docs.join(bad, same, "left_anti")


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
