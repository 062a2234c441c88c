"""Quality rules whose thresholds follow the data.

Fixed cut-offs suit one kind of text and fail on the next.  Here a few shares are measured for
each document, their distribution is summarised for every language and source in mergeable
quantile sketches, and a document is rejected where it lies far outside what is usual for its
own group.  Sketches are small and merge on the map side, so a source that holds a third of
all documents costs one row per task.  Only built-in column functions run on the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm.columns import WHITE_SPACE, count_of, free_name, stored, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Each measured share with the least distance between the quartiles that is assumed, so that
#: a group whose documents are all alike does not reject one for a trifle.
SHARES = {"symbols": 0.01, "capitals": 0.03, "repeated_words": 0.05, "repeated_lines": 0.10}
#: A share is out of range when it exceeds the upper quartile by this many quartile distances.
FENCE = 4.0
#: A group's quartiles are blended with those of its whole language; with this many documents, both
#: count the same, and the more documents a group has, the more its own count.
EVEN_GROUP = 50


def _repeated_window_words(hashes: Column, n_words: Column) -> Column:
    """Words inside a window of WINDOW words that occurs at least twice, from the windows' hashes.

    Equal hashes are brought together by sorting; each repeated window then adds the words up
    to the next repeated window, at most its own length.
    """
    at = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

    def positions(ordered: Column) -> Column:
        same = lambda k: F.get(ordered, k)["h"]
        repeated = F.filter(ordered, lambda x, k: (x["h"] == same(k - 1)) | (x["h"] == same(k + 1)))
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    # One-element arrays bind a value once for all uses inside the functions above.
    starts = F.transform(F.array(F.sort_array(at)), positions)
    return F.get(F.transform(starts, covered), F.lit(0))


def measure(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``name`` of counts for each document's whole text.

    n_words, word_chars (code points inside words), n_symbols, n_capitals, n_lines (lines with
    a word), n_dup_lines (those equal to an earlier one) and n_repeat_words (words in 5-word
    windows that occur more than once).  A null text has none of anything.
    """
    t, w, lines, pairs = (free_name(docs, f"{name}_{x}") for x in ("text", "words", "lines", "windows"))
    whole = F.coalesce(F.col(text), F.lit(""))
    with_words = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    prepared = (
        docs.withColumn(t, whole)
        .withColumn(w, F.transform(words(F.col(text)), lambda x: F.xxhash64(x)))
        .withColumn(lines, with_words)
        .withColumn(
            pairs,
            F.when(
                F.size(w) >= WINDOW,
                F.transform(
                    F.sequence(F.lit(0), F.size(w) - WINDOW),
                    lambda i: F.xxhash64(*(F.get(F.col(w), i + k) for k in range(WINDOW))),
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        )
    )
    distinct = F.size(F.array_distinct(pairs)) == F.size(pairs)
    counts = F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.translate(F.col(t), WHITE_SPACE, "")).cast("long").alias("word_chars"),
        count_of(F.col(t), SYMBOLS).cast("long").alias("n_symbols"),
        (F.length(t) - F.length(F.regexp_replace(t, "\\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(distinct, 0).otherwise(_repeated_window_words(F.col(pairs), F.size(w))).cast("long").alias("n_repeat_words"),
    )
    # A generated column keeps filters on the counts above them; pushed below, they would
    # repeat the whole computation inside the filter.
    return prepared.select(*docs.columns, F.explode(F.array(counts)).alias(name))


def _shares(counts: Column) -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(counts[part], counts[whole]), F.lit(0.0))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "capitals": share("n_capitals", "word_chars"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
    }


def base_failed(counts: Column) -> Column:
    """Too short to judge, or mostly repetition, whatever the group."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def thresholds(measured: DataFrame, name: str, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per language and source: (lang, source, limits), limits a struct over SHARES.

    Documents that already fail the fixed base rules do not shape the thresholds.
    """
    usable = ~base_failed(F.col(name))
    sketched = (
        measured.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source"))
        .agg(
            F.count_if(usable).alias("n"),
            *(F.kll_sketch_agg_double(F.when(usable, v)).alias(k) for k, v in _shares(F.col(name)).items()),
        )
    )
    # The sketches are a few kilobytes per group; fixing them keeps the counts from being read
    # again for the merge by language.
    sketched = sketched.checkpoint()
    by_lang = sketched.groupBy("lang").agg(*(F.kll_merge_agg_double(k).alias(f"lang_{k}") for k in SHARES))
    weight = F.col("n") / (F.col("n") + EVEN_GROUP)

    def limit(share: str, least: float) -> Column:
        def quartiles(sketch: str) -> list[Column]:
            return [F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (0.25, 0.75)]

        (lang_low, lang_high), (low, high) = quartiles(f"lang_{share}"), quartiles(share)
        blend = lambda own, whole: weight * own + (1 - weight) * whole
        # A blend lies between the two; how far they are apart widens the usual range accordingly.
        apart = weight * (1 - weight) * F.abs(high - lang_high)
        distance = F.greatest(blend(high - low, lang_high - lang_low), F.lit(least)) + apart
        whole = lang_high + FENCE * F.greatest(lang_high - lang_low, F.lit(least))
        return F.when(F.col("n") == 0, whole).otherwise(blend(high, lang_high) + FENCE * distance).alias(share)

    joined = sketched.alias("g").join(by_lang.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
    return joined.select("g.lang", "g.source", F.struct(*(limit(k, v) for k, v in SHARES.items())).alias("limits"))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> tuple[DataFrame, str]:
    """``docs`` with one struct column of counts, base_failed and kept; also returns its name.

    Every row is judged by itself, so repeated rows get the same verdict.  Null languages and
    sources form groups of their own.  A group without thresholds (all its documents fail the
    base rules) keeps nothing.  An empty table gives an empty result.
    """
    name = free_name(docs, "quality")
    # Counting is most of the work, and the thresholds need all counts before the first verdict.
    return verdicts(stored(measure(docs, name, text), "quality"), name, lang, source), name


def verdicts(measured: DataFrame, name: str, lang: str = "lang", source: str = "source") -> DataFrame:
    """``measured`` with base_failed and kept added to its struct column ``name`` of counts."""
    limits = thresholds(measured, name, lang, source).select(
        F.col("lang").alias(f"{name}_lang"), F.col("source").alias(f"{name}_source"), F.col("limits").alias(f"{name}_limits")
    )
    joined = measured.join(
        limits,
        F.col(lang).eqNullSafe(F.col(f"{name}_lang")) & F.col(source).eqNullSafe(F.col(f"{name}_source")),
        "left",
    )
    usual = F.lit(True)
    for share, value in _shares(F.col(name)).items():
        usual = usual & (value <= F.col(f"{name}_limits")[share])
    failed = base_failed(F.col(name))
    verdict = F.col(name).withField("base_failed", failed).withField("kept", ~failed & F.coalesce(usual, F.lit(False)))
    return joined.withColumn(name, verdict).select(*measured.columns)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The counts and the verdict for every document."""
    q = "quality"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang", "source")
    judged = verdicts(stored(measure(docs, q).drop("text"), q), q)
    wanted = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *(F.col(q)[c].alias(c) for c in wanted))
