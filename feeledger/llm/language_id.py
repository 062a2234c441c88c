"""Label the languages of texts, also where one text mixes several.

The script of a word's letters narrows the languages that it can belong to.  Its character
n-grams then score these languages, and the labels of a text's words are the best path through
the scores, where every change of language costs a fixed penalty.  The model is a bounded table
of n-gram weights learned from labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Labelled texts to learn from at most, chosen by a hash of their key, and n-grams kept; both for each language.
SAMPLE, NGRAMS = 1000, 15_000
SIZES = (1, 2, 3, 4)
#: What a change of language costs, in the unit of the scores (natural logarithms).
PENALTY = 12.0
UNKNOWN = "und"
#: Words that a worker remembers before it starts anew.
REMEMBERED = 400_000

WORD = re.compile(r"[^\W\d_]+")
#: First code points of the ranges that tell scripts apart, in order.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x1000, "other"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
]
_starts = np.array([start for start, _ in SCRIPTS])
_names = sorted({name for _, name in SCRIPTS})
_script = np.array([_names.index(name) for _, name in SCRIPTS])


def script_of(word: str) -> int:
    """The script of the word's first letter, as a number."""
    return int(_script[np.searchsorted(_starts, ord(word[0]), "right") - 1])


def ngrams(word: str) -> list[str]:
    marked = f"^{word}$"
    return [marked[i : i + n] for n in SIZES for i in range(len(marked) - n + 1)]


class Model:
    """Scores of words by language."""

    def __init__(self, languages: list[str], weights: dict[str, list[float]], scripts: np.ndarray):
        """weights: by n-gram, one per language.  scripts: whether a language (column) uses a script (row)."""
        self.languages, self.scripts = languages, scripts
        self.place = {g: i for i, g in enumerate(weights)}
        self.table = np.array([*weights.values(), [0.0] * len(languages)])

    def score(self, words: list[str]) -> np.ndarray:
        """One row per word: how well each language explains it, at most 0 for the best."""
        grams = [ngrams(w) for w in words]
        missing = len(self.place)
        at = np.fromiter((self.place.get(g, missing) for own in grams for g in own), "int64")
        starts = np.cumsum([0, *map(len, grams)])[:-1]
        # Overlapping n-grams repeat much of what they say, hence the mean over sizes.
        scores = np.add.reduceat(self.table[at], starts) / len(SIZES)
        possible = self.scripts[[script_of(w) for w in words]]
        scores = np.where(possible | ~possible.any(1, keepdims=True), scores, scores.min(1, keepdims=True) - PENALTY)
        return scores - scores.max(1, keepdims=True)


def best_path(scores: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """The language of every word on the path with the greatest sum, less a penalty for every change."""
    whole = int(scores.sum(0).argmax())
    # One language is best if no stretch of words gains a penalty by another, and no beginning and
    # end together do: a path through m stretches of other languages has m changes, or m - 1 if it
    # avoids the one language altogether.
    gain = np.cumsum(scores - scores[:, whole : whole + 1], axis=0)
    earlier = np.vstack([np.zeros(scores.shape[1]), gain[:-1]])
    stretch = (gain - np.minimum.accumulate(earlier)).max()
    if stretch <= penalty and gain.max() + (gain[-1] - earlier).max() <= penalty:
        return np.full(len(scores), whole)
    came_from = np.empty(scores.shape, "int32")
    total = np.zeros(scores.shape[1])
    stay = np.arange(scores.shape[1])
    for i, own in enumerate(scores):
        best = int(total.argmax())
        change = total < total[best] - penalty
        came_from[i] = np.where(change, best, stay)
        total = np.where(change, total[best] - penalty, total) + own
    path = np.empty(len(scores), "int64")
    at = int(total.argmax())
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = came_from[i, at]
    return path


def _label(texts: Iterator[pd.Series], model: Model) -> Iterator[pd.DataFrame]:
    known: dict[str, int] = {}
    scores = np.empty((0, len(model.languages)))
    for batch in texts:
        found = []
        for text in batch:
            words = [w for w in WORD.findall(text.lower()) if w[0].isalpha() or any(map(str.isalpha, w))] if text else []
            if not words or not model.languages:
                found.append((UNKNOWN, 0.0, []))
                continue
            unseen = set(words).difference(known)
            if unseen:
                if len(known) > REMEMBERED:
                    known, scores, unseen = {}, scores[:0], set(words)
                new = sorted(unseen)
                known.update(zip(new, range(len(known), len(known) + len(new))))
                scores = _appended(scores, model.score(new), len(known))
            path = best_path(scores[np.fromiter(map(known.__getitem__, words), "int64", len(words))])
            cuts = [0, *(np.flatnonzero(path[1:] != path[:-1]) + 1).tolist(), len(path)]
            spans = [{"first_word": a, "words": b - a, "lang": model.languages[path[a]]} for a, b in zip(cuts, cuts[1:])]
            share = np.bincount(path, minlength=len(model.languages)) / len(path)
            found.append((model.languages[int(share.argmax())], float(share.max()), spans))
        yield pd.DataFrame(found, columns=["lang", "score", "spans"])


def _appended(table: np.ndarray, rows: np.ndarray, used: int) -> np.ndarray:
    """``table`` with ``rows`` ending at ``used``; it grows by doubling, so words cost little each."""
    if used > len(table):
        larger = np.empty((max(2 * used, 4096), rows.shape[1]))
        larger[: len(table)] = table
        table = larger
    table[used - len(rows) : used] = rows
    return table


def learn(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Model:
    """A model from labelled texts; rows with a null text or language are left out.

    At most SAMPLE texts of each language are used, those with the least hash of their key, so a rare
    language is learned as well as a frequent one.  Rows that repeat a key and text count once each.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    chosen = usable.select("lang", "key").withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= SAMPLE).select("lang", "key").distinct()
    texts = usable.join(F.broadcast(chosen), ["lang", "key"], "left_semi")
    words = texts.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit("\\p{L}+"), F.lit(0))).alias("word"))
    counted = words.groupBy("lang", "word").count().checkpoint()
    grams = counted.select("lang", "count", F.explode(F.udf(lambda w: ngrams(w), "array<string>")("word")).alias("gram"))
    by_lang = grams.groupBy("gram", "lang").agg(F.sum("count").alias("n"))
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    by_lang = by_lang.withColumn("usual", F.row_number().over(frequent) <= NGRAMS)
    by_gram = by_lang.groupBy("gram").agg(F.max("usual").alias("usual"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("n"))
    kept = by_gram.where("usual").orderBy("gram").collect()

    languages = sorted({lang for r in kept for lang in r["n"]})
    counts = np.array([[r["n"].get(lang, 0) for lang in languages] for r in kept], dtype=float).reshape(len(kept), len(languages))
    size = np.array([len(r["gram"]) for r in kept], dtype=int)
    weights, uses = np.zeros_like(counts), np.zeros((len(_names), len(languages)))
    for n in SIZES:
        own = counts[size == n] + 0.5
        weights[size == n] = np.log(own / own.sum(0))
    for r, row in zip(kept, counts):
        if len(r["gram"]) == 1 and r["gram"].isalpha():
            uses[script_of(r["gram"])] += row
    # A language uses the scripts of at least one in a hundred of its letters.
    return Model(languages, dict(zip((r["gram"] for r in kept), weights.tolist())), uses > 0.01 * uses.sum(0))


def label(text: Column, model: Model) -> Column:
    """A struct (lang, score, spans) for a text.

    spans are runs of words of one language; lang is the one with the most words, and score its
    share of them.  A text without letters, or a model without languages, gives ``und`` and 0.
    """

    def labelled(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return _label(texts, model)

    return F.pandas_udf(labelled, "lang string, score double, spans array<struct<first_word:int,words:int,lang:string>>")(text)


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a fixed quarter of them is held out of learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), label(F.col("text"), model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"))
