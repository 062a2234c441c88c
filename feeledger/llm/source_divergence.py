"""Audit how the sources of a corpus differ in the words they use.

For every language, the relative frequencies of its terms in one source are set against those in
each other source, and against the language as a whole.  Comparing sources needs every term of
the vocabulary for every pair, but most terms are rare and have the same few counts.  So the
vocabulary is put in an order that brings equal counts together, every source's column of counts
is run-length encoded, and for a pair the boundaries of both columns' runs are intersected: the
difference is worked out once for each common run and multiplied by its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Frequencies are whole numbers, as parts of this many.
PARTS = 1_000_000_000
#: A language keeps the terms that this many of its documents have.
DOCUMENTS = 3
#: Terms reported for each source.
TOP_TERMS = 200
#: Distinct terms that a task counts before it passes them on.
COUNTED = 200_000

#: A term is a run of ASCII letters and of whatever lies outside ASCII, in UTF-8.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

COUNTS = "lang string, source string, term string, n long, documents long"


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each term, and documents that have it, by language and source."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> pd.DataFrame:
        out = [(lang, source, t.decode(), n, having[t]) for (lang, source), (total, having) in found.items() for t, n in total.items()]
        found.clear()
        return pd.DataFrame(out, columns=["lang", "source", "term", "n", "documents"])

    size = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            total, having = found.setdefault((lang, source), (Counter(), Counter()))
            own = Counter(TERM.findall(text.encode("utf-8", "replace").translate(_LOWER)))
            size -= len(total)
            total.update(own)
            having.update(own.keys())
            size += len(total)
            if size > COUNTED:
                yield rows()
                size = 0
    yield rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, term, n, counts) for the kept terms of ``docs(lang, source, text)``.

    counts lists the sources that have the term, in order, with their occurrences.
    """
    counted = docs.mapInPandas(_count, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    counts = F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts")
    terms = counted.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"), counts)
    return terms.where(F.col("documents") >= DOCUMENTS).drop("documents")


def part(count: Column, total: Column) -> Column:
    """A count as parts of PARTS, none of them 0, where ``total`` is the sum over all terms of count + 1."""
    exact = F.lit(PARTS).cast("decimal(18,0)") * (count + 1).cast("decimal(20,0)")
    return (F.lit(1) + F.floor(exact / total.cast("decimal(20,0)"))).cast("long")


def excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _runs(rows: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A column of counts as the starts and values of its runs."""
    column = np.zeros(size, "int64")
    column[rows] = counts
    starts = np.flatnonzero(np.diff(column, prepend=column[0] - 1))
    return starts, column[starts]


def _parts(counts: np.ndarray, total: int) -> np.ndarray:
    """``part`` of each count, in whole numbers of any size."""
    different, where = np.unique(counts, return_inverse=True)
    return np.array([1 + PARTS * (n + 1) // total for n in different.tolist()], "int64")[where]


def _differences(block: pa.RecordBatch, totals: dict[str, dict[str, int]]) -> Iterator[tuple[str, str, str, int]]:
    """For each pair of sources, their difference over the terms of a block of one language."""
    totals = totals[block["lang"][0].as_py()]
    lists = block["counts"]
    entries = lists.flatten()
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    names = entries.field("source").dictionary_encode()
    codes, counts = names.indices.to_numpy(), entries.field("n").to_numpy()
    code = {name: i for i, name in enumerate(names.dictionary.to_pylist())}
    columns = {}
    for source, total in totals.items():
        own = codes == code.get(source, -1)
        starts, values = _runs(rows[own], counts[own], len(lists))
        columns[source] = starts, _parts(values, total)
    for (a, (starts_a, parts_a)), (b, (starts_b, parts_b)) in combinations(columns.items(), 2):
        starts = np.union1d(starts_a, starts_b)
        length = np.diff(starts, append=len(lists))
        p = parts_a[np.searchsorted(starts_a, starts, "right") - 1]
        q = parts_b[np.searchsorted(starts_b, starts, "right") - 1]
        square = (p - q) ** 2
        yield a, b, int((square // q * length).sum())
        yield b, a, int((square // p * length).sum())


def source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far each source lies from each other one of its language.

    ``groups`` has a row per language and source with its ``total``.  It goes to every task; the
    result has a row for every two of its rows in a language, so it is small wherever the result
    can be written.
    """
    totals: dict[str, dict[str, int]] = {}
    for lang, source, total in groups.select("lang", "source", "total").orderBy("lang", "source").toLocalIterator():
        totals.setdefault(lang, {})[source] = int(total)

    def compare(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()
        for block in blocks:
            langs = block["lang"].dictionary_encode().indices.to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(langs)) + 1).tolist(), len(langs)]
            for low, high in zip(edges, edges[1:]):
                if low < high:
                    lang = block["lang"][low].as_py()
                    for a, b, value in _differences(block.slice(low, high - low), totals):
                        sums[lang, a, b] += value
        columns = zip(*((*pair, value) for pair, value in sums.items())) if sums else ([], [], [], [])
        types = (pa.string(), pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "source", "item", "value"])

    # Rare terms are many and have the same counts: the term itself lets a long run of them be split over tasks.
    order = ["lang", "counts", "term"]
    blocks = terms.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).select("lang", "counts")
    found = blocks.mapInArrow(compare, "lang string, source string, item string, value long")
    found = found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    every = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    return every.join(found, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank), ranked from the greatest value within a source and part.

    Part ``pair`` has every other source of the language and how far this one lies from it; part
    ``term`` has the TOP_TERMS terms that a source uses more than its language, and by how much.
    Values are the squared difference of two frequencies over the second one, in whole numbers.

    Null texts, languages and sources count as empty ones, repeated rows count each, and a source
    without any term is compared like others.  An empty table gives an empty result.
    """
    own = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    terms = term_counts(own).checkpoint()
    vocabulary = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_n"))
    used = terms.select("lang", "term", F.col("n").alias("lang_count"), F.explode("counts").alias("c")).select("*", "c.*").drop("c", "counts")
    sums = used.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    zero = F.lit(0).cast("long")
    groups = own.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    groups = groups.select(
        "lang",
        "source",
        (F.coalesce("source_n", zero) + F.coalesce("terms", zero)).alias("total"),
        (F.coalesce("lang_n", zero) + F.coalesce("terms", zero)).alias("lang_total"),
    ).checkpoint()

    pairs = source_pairs(terms, groups).withColumn("part", F.lit("pair"))
    p, q = part(F.col("n"), F.col("total")), part(F.col("lang_count"), F.col("lang_total"))
    against = used.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    typical = against.select("lang", "source", "item", excess(F.col("p"), F.col("q")).alias("value"), F.lit("term").alias("part"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    typical = typical.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", F.row_number().over(ranked)).select(columns).unionByName(typical.select(columns))


#: The same comparison, term by term, in whole numbers of 128 bits.
DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), words AS (
  SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
  SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 3
), own AS (
  SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), columns AS (
  SELECT g.lang, g.source, k.term, coalesce(o.n, 0) AS n, k.n AS lang_n
  FROM (SELECT DISTINCT lang, source FROM docs) g JOIN kept k USING (lang) LEFT JOIN own o USING (lang, source, term)
), parts AS (
  SELECT lang, source, term, n,
    1 + (1000000000::HUGEINT * (n + 1)) // (sum(n) OVER w + count(*) OVER w) AS p,
    1 + (1000000000::HUGEINT * (lang_n + 1)) // (sum(lang_n) OVER w + count(*) OVER w) AS q
  FROM columns WINDOW w AS (PARTITION BY lang, source)
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(v.value, 0) AS value
  FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (
    SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // y.p) AS value
    FROM parts x JOIN parts y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL
  ) v ON v.lang = a.lang AND v.source = a.source AND v.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM parts WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""


def divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ, and by which terms."""
    return divergence(spark.read.parquet(f"{root}/documents.parquet"))
