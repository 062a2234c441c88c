"""Prepare a corpus of documents for training, stage by stage.

Documents that fail the quality rules go first, so that their lines do not count as recurring.
Lines that recur across documents are dropped next, then all but one of each group of near
duplicates, then documents that hold benchmark passages.  What is left is encoded.  Each stage
reads what the one before it wrote, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm.columns import words
from feeledger.llm.decontamination import drop_contaminated
from feeledger.llm.line_templates import drop_recurring_lines
from feeledger.llm.near_duplicates import duplicate_groups
from feeledger.llm.quality_rules import MIN_WORDS, judge
from feeledger.llm.word_codec import encoder
from feeledger.sources.store import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    judged, verdict = judge(docs)
    return judged.where(F.col(verdict)["kept"]).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without recurring lines and passages; a document left with too few words to judge goes."""
    cleaned, dropped = drop_recurring_lines(docs)
    left = cleaned.where((F.col(dropped) == 0) | (F.size(words(F.col("text"))) >= MIN_WORDS))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows that share a doc_id stay or go together; rows without one stay."""
    copies = duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids), the ids packed as little-endian 32-bit integers."""
    ids = encoder(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = docs.select("doc_id", "lang", "source", ids(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "lang", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_documents),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        out = stage(spark, docs, sf_dir)
        out.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(out.schema).parquet(f"{folder}/{name}")
    return docs
