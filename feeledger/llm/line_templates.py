"""Drop lines and passages that recur across documents, such as notices, licences and navigation.

Lines are sorted into templates by a tree: lines that are equal but for their numbers are one
entry, and an entry goes to a leaf by its number of words and its leading words, and to another by
its number of words and its last ones, so that a changing field at either end does not part two
entries.  In a leaf, entries that agree in most of their words share a template.  Only distinct
lines are compared, so a line that a third of all documents share costs one row per task.

What is left is searched for long passages at any place of a text.  Of all runs of half a passage's
words the one with the least hash is chosen in every passage.  Passages are looked up where several
documents have that run: stretches of them at once if all documents agree there, else one by one.

Lines and passages are places in the original text until the end, when texts are cut once.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm.columns import free_name, stored
from feeledger.llm.shingles import run_hashes, span_hashes, word_hashes

#: A template recurs when this many documents have it.
DOCUMENTS = 3
#: Lines with fewer words say little: they must be equal but for numbers, in more documents.
FEW_WORDS, FEW_WORDS_DOCUMENTS = 5, 10
#: Lines of one template share this much of the longer one's words, and the words at one end.
AGREE_PERCENT, END_WORDS = 70, 2
#: A passage of this many words recurs from two documents on; it is first looked for by shorter runs.
PASSAGE_WORDS, RUN_WORDS = 50, 25
#: Texts are hashed together up to about this length.
LETTERS_AT_ONCE = 200_000

_number, _letter = re.compile(r"\d+"), re.compile(r"\w")


def _line_words(text: str, starts: np.ndarray) -> np.ndarray:
    """The first word of each line, and the number of words at the end."""
    ends = np.flatnonzero(np.frombuffer(text.encode("utf-8", "replace"), "uint8") == 10)
    return np.concatenate([[0], np.searchsorted(starts, ends), [len(starts)]])


def _together(texts: list[str], rows: Iterable[int]) -> Iterator[list[int]]:
    """The rows in parts that are hashed at once, as a call for each text would take longer than its words."""
    part, letters = [], 0
    for i in rows:
        part.append(i)
        letters += len(texts[i])
        if letters >= LETTERS_AT_ONCE:
            yield part
            part, letters = [], 0
    if part:
        yield part


class _Entries:
    """The lines of several texts whose numbers are masked, which are joined by line breaks.

    For each line: its text, its position there, its hash, the hashes of its leading and its last
    words, and its words[low:high].  Lines of marks alone, such as a bracket, are left out.
    """

    def __init__(self, joined: str, breaks: list[int], words: np.ndarray, starts: np.ndarray):
        lines, cuts = joined.split("\n"), _line_words(joined, starts)
        size = np.diff(cuts)
        wanted = size >= FEW_WORDS
        for i in np.flatnonzero((size > 0) & ~wanted).tolist():
            wanted[i] = _letter.search(lines[i]) is not None
        at, n = np.flatnonzero(wanted), np.array(breaks) + 1
        self.text = np.repeat(np.arange(len(n)), n)[at]
        self.line = at - (np.cumsum(n) - n)[self.text]
        self.words, self.low, self.high, self.size = words, cuts[at], cuts[at + 1], size[at]
        self.entry = span_hashes(words, self.low, self.high).view("int64")
        self.head = span_hashes(words, self.low, np.minimum(self.low + END_WORDS, self.high)).view("int64")
        self.tail = ~span_hashes(words, np.maximum(self.high - END_WORDS, self.low), self.high).view("int64")


def _masked_entries(texts: list[str]) -> _Entries:
    masked = [_number.sub("0", t) for t in texts]
    words, starts, _ = word_hashes(joined := "\n".join(masked))
    return _Entries(joined, [t.count("\n") for t in masked], words, starts)


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, lines, runs) of each text: its lines as entries, and the least run of each of its passages."""
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        numbered = [_number.search(t) is not None for t in texts]
        for masks in (False, True):
            for rows in _together(texts, (i for i, n in enumerate(numbered) if n == masks)):
                own = [texts[i] for i in rows]
                breaks = [t.count("\n") for t in own]
                words, starts, _ = word_hashes(joined := "\n".join(own))
                e = _masked_entries(own) if masks else _Entries(joined, breaks, words, starts)
                # An entry counts once for a text, at its first line there.
                order = np.lexsort((e.entry, e.text))
                first = np.ones(len(order), bool)
                first[order[1:]] = (e.entry[order[1:]] != e.entry[order[:-1]]) | (e.text[order[1:]] != e.text[order[:-1]])
                few = e.size < FEW_WORDS
                columns = [pa.array(e.line, pa.int32()), pa.array(first), pa.array(e.entry), pa.array(e.size, pa.int32())]
                columns += [pa.array(e.head, mask=few), pa.array(e.tail, mask=few)]
                lines = pa.StructArray.from_arrays(columns, ["line", "first", "entry", "size", "head", "tail"])
                cuts = _line_words(joined, starts)[np.concatenate([[0], np.cumsum(np.array(breaks) + 1)])]
                least = least_runs(words)
                text = np.searchsorted(cuts, np.arange(len(least)), "right") - 1
                inside = np.arange(len(least)) + PASSAGE_WORDS <= cuts[text + 1]
                new = inside.copy()
                new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
                lists = [
                    pa.ListArray.from_arrays(_offsets(np.bincount(e.text, minlength=len(rows))), lines),
                    pa.ListArray.from_arrays(_offsets(np.bincount(text[new], minlength=len(rows))), pa.array(least[new])),
                ]
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows)), *lists], ["key", "lines", "runs"])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(entry, words): the distinct words of the wanted entries of each text."""
    for batch in batches:
        texts, wanted = [t or "" for t in batch.column("text").to_pylist()], batch.column("wanted").to_pylist()
        for rows in _together(texts, range(len(texts))):
            e = _masked_entries([texts[i] for i in rows])
            asked = {(n, entry) for n, i in enumerate(rows) for entry in wanted[i]}
            line = {pair: at for at, pair in enumerate(zip(e.text.tolist(), e.entry.tolist())) if pair in asked}
            at = np.array(list(line.values()), "int64")
            size = e.size[at]
            place = np.arange(size.sum()) + np.repeat(e.low[at] - (np.cumsum(size) - size), size)
            of_line = np.repeat(np.arange(len(at), dtype="uint64"), size) << np.uint64(32)
            distinct = np.unique(of_line | e.words[place] & np.uint64(0xFFFFFFFF))
            ends = _offsets(4 * np.bincount((distinct >> np.uint64(32)).astype("int64"), minlength=len(at)))
            data = pa.py_buffer(distinct.astype("uint32").tobytes())
            words = pa.Array.from_buffers(pa.binary(), len(at), [None, ends.buffers()[1], data])
            yield pa.RecordBatch.from_arrays([pa.array(e.entry[at]), words], ["entry", "words"])


def same_template(entries: list[frozenset[int]]) -> list[list[int]]:
    """Groups of entries that agree with the first of their group; an entry may be in several.

    Two sets that share enough have one of their rarest words in common, so only entries that do
    are compared.
    """
    usual = Counter(w for e in entries for w in e)
    groups: list[list[int]] = []
    by_word: dict[int, list[int]] = defaultdict(list)
    for i, e in enumerate(entries):
        rare = sorted((w for w in e), key=lambda w: (usual[w], w))[: len(e) - -(-AGREE_PERCENT * len(e) // 100) + 1]
        rare = [w for w in rare if usual[w] > 1]
        near = {g for w in rare for g in by_word.get(w, ())}
        agree = [g for g in near if 100 * len(e & (first := entries[groups[g][0]])) >= AGREE_PERCENT * max(len(e), len(first))]
        for g in agree:
            groups[g].append(i)
        if not agree:
            for w in rare:
                by_word[w].append(len(groups))
            groups.append([i])
    return groups


def _may_agree(leaf: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Whether enough of each entry's words stand in other entries of its leaf; leaves are numbered."""
    size = np.array([len(w) // 4 for w in words], "int64")
    row = np.repeat(np.arange(len(words)), size)
    held = leaf[row].astype("uint64") << np.uint64(32) | np.frombuffer(b"".join(words), "uint32")
    _, place, usual = np.unique(held, return_inverse=True, return_counts=True)
    return 100 * np.bincount(row[usual[place] > 1], minlength=len(words)) >= AGREE_PERCENT * size


def _owners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(entry, leader, owner) for each recurring template; the batches hold whole leaves.

    The leader is the entry that the least document has, which is the owner.
    """
    rows = list(batches)
    if not rows:
        return
    ordered = pd.concat(rows, ignore_index=True).sort_values(["leaf", "least", "entry"])
    ordered = ordered[_may_agree(pd.factorize(ordered["leaf"])[0], ordered["words"].tolist())]
    ids, documents, least, most, words = (ordered[c].tolist() for c in ("entry", "documents", "least", "most", "words"))
    leaves = ordered["leaf"].to_numpy()
    cuts = [0, *(np.flatnonzero(leaves[1:] != leaves[:-1]) + 1).tolist(), len(leaves)]
    found = []
    for low, high in zip(cuts, cuts[1:]):
        for group in same_template([frozenset(np.frombuffer(w, "uint32").tolist()) for w in words[low:high]]) if high - low > 1 else ():
            # An entry that fewer than three documents have is in its least and its greatest one.
            having = {d for i in group for d in (least[low + i], most[low + i])}
            if len(group) > 1 and (len(having) >= DOCUMENTS or documents[low + group[0]] >= DOCUMENTS):
                found += [(ids[low + i], ids[low + group[0]], least[low + group[0]]) for i in group]
    if found:
        yield pd.DataFrame(found, columns=["entry", "leader", "owner"])


def _leaves() -> Column:
    """The leaves of an entry: one for either end at two levels of the number of words.

    Levels are as far apart as two lines of one template may be, so such lines meet at one of them.
    """
    level = F.floor(F.log("size") / -math.log(AGREE_PERCENT / 100))
    return F.array(*[F.xxhash64(end, level + i) for end in ("head", "tail") for i in (0, 1)])


def scanned(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lines, runs) of each document with a key, as `recurring_lines` and `recurring_passages` take them."""
    own = _own(docs, key, text)
    lines = "array<struct<line:int,first:boolean,entry:bigint,size:int,head:bigint,tail:bigint>>"
    return stored(own.mapInArrow(_scan, f"key {own.schema['key'].dataType.simpleString()}, lines {lines}, runs array<bigint>"), "lines")


def _own(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))


def recurring_lines(docs: DataFrame, scan: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lines): for each document, the positions of its lines that another one had first.

    The document with the least key keeps its lines.  A line goes only for one that stays: what is
    itself judged a copy of a third line stands for no other, so no text is lost in between.
    Documents without such lines, and rows with a null key, are not returned.
    """
    lines = scan.select("key", F.explode("lines").alias("l")).select("key", "l.*")
    of_entry = [F.max(c).alias(c) for c in ("size", "head", "tail")]
    entries = lines.groupBy("entry").agg(F.count_if("first").alias("documents"), F.min("key").alias("least"), F.max("key").alias("most"), *of_entry)
    entries = stored(entries, "lines")
    leaves = entries.where("head is not null").select("entry", "documents", "least", "most", F.explode(_leaves()).alias("leaf"))
    shared = leaves.groupBy("leaf").agg(F.count("*").alias("n"), F.sum("documents").alias("documents"))
    shared = shared.where((F.col("n") > 1) & (F.col("documents") >= DOCUMENTS)).select("leaf")
    leaves = stored(leaves.join(shared, "leaf"), "lines")
    # Each entry's words are read from the first document that has it.
    wanted = leaves.groupBy(F.col("least").alias("key")).agg(F.collect_set("entry").alias("wanted"))
    read = _own(docs, key, text).join(wanted, "key").select("text", "wanted")
    words = stored(read.mapInArrow(_words, "entry long, words binary"), "lines")
    kind = docs.schema[key].dataType.simpleString()
    merged = leaves.join(words, "entry").repartition("leaf").mapInPandas(_owners, f"entry long, leader long, owner {kind}")
    merged = stored(merged, "lines")
    copies = merged.where("entry != leader").select(F.col("entry").alias("leader")).distinct()
    merged = merged.join(copies, "leader", "left_anti").select("entry", "owner")
    enough = F.when(F.col("head").isNull(), FEW_WORDS_DOCUMENTS).otherwise(DOCUMENTS)
    equal = entries.where(F.col("documents") >= enough).select("entry", F.col("least").alias("owner"))
    recurring = merged.unionByName(equal).groupBy("entry").agg(F.min("owner").alias("owner"))
    repeated = lines.select("key", "line", "entry").join(recurring, "entry").where("key != owner")
    return repeated.groupBy("key").agg(F.collect_set("line").alias("lines")).withColumnRenamed("key", key)


def least_runs(words: np.ndarray) -> np.ndarray:
    """The least hash of a run in each passage, from the words' hashes."""
    least, width, wanted = run_hashes(words, RUN_WORDS), 1, PASSAGE_WORDS - RUN_WORDS + 1
    if len(least) < wanted:
        return np.empty(0, "int64")
    while width < wanted:  # the least of two stretches that cover a longer one
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least.view("int64")


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, run, word, passages): stretches of passages with the same least run, if it is a given one.

    A stretch has its first word and the hashes of its passages.  It leaves out those in lines that go.
    """
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for rows in _together(texts, range(len(texts))):
            found = []
            for i in rows:
                words, starts, _ = word_hashes(texts[i])
                least, shared, lines = least_runs(words), batch.column("runs")[i].values, batch.column("lines")[i].values
                whole = np.isin(least, shared.to_numpy())
                if lines is not None:
                    cuts = _line_words(texts[i], starts)
                    for line in lines.to_pylist():
                        if cuts[line] < cuts[line + 1]:
                            whole[max(0, cuts[line] - PASSAGE_WORDS + 1) : cuts[line + 1]] = False
                new = whole.copy()
                new[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
                at, first = np.flatnonzero(whole), np.flatnonzero(new)
                sizes = np.diff(np.append(np.searchsorted(at, first), len(at)))
                found.append((np.full(len(first), i), least[first], first, sizes, run_hashes(words, PASSAGE_WORDS).view("int64")[at]))
            row, run, word, sizes, passages = map(np.concatenate, zip(*found))
            lists = pa.ListArray.from_arrays(_offsets(sizes), pa.array(passages))
            columns = [batch.column("key").take(pa.array(row)), pa.array(run), pa.array(word, pa.int32()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["key", "run", "word", "passages"])


def recurring_passages(docs: DataFrame, scan: DataFrame, lines: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, passages): for each document, the first words of passages that one with a lesser key has.

    ``lines`` (key, lines) are the lines that go: a passage in them is not there to stay for others.
    """
    runs = scan.select("key", F.explode("runs").alias("run"))
    shared = runs.groupBy("run").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least != most").select("run")
    shared = runs.join(shared, "run").groupBy("key").agg(F.collect_set("run").alias("runs"))
    shared = stored(shared.join(lines.withColumnRenamed(key, "key"), "key", "left"), "lines")
    own = _own(docs, key, text).join(shared, "key")
    kind = own.schema["key"].dataType.simpleString()
    stretches = stored(own.mapInArrow(_passages, f"key {kind}, run long, word int, passages array<bigint>"), "lines")
    # Equal passages have the same least run.  If all stretches of a run are equal, so are their owners' passages.
    least, most = F.min("key").alias("owner"), F.max("key").alias("most")
    content = F.xxhash64("passages")
    of_run = stretches.groupBy("run").agg(least, most, (F.min(content) == F.max(content)).alias("equal")).where("owner != most")
    of_run = stored(of_run.select("run", "owner", "equal"), "lines")
    equal = stretches.join(of_run.where("equal"), "run").where("key != owner")
    equal = equal.select("key", F.sequence("word", F.col("word") + F.size("passages") - 1).alias("at"))
    unlike = stretches.join(of_run.where("not equal"), "run").select("key", "word", F.posexplode("passages").alias("i", "passage"))
    unlike = stored(unlike.select("key", "passage", (F.col("word") + F.col("i")).alias("word")), "lines")
    first = unlike.groupBy("passage").agg(least, most).where("owner != most").select("passage", "owner")
    repeated = unlike.join(first, "passage").where("key != owner").select("key", F.array("word").alias("at"))
    return equal.unionByName(repeated).groupBy("key").agg(F.flatten(F.collect_list("at")).alias("passages")).withColumnRenamed("key", key)


def without(text: str, lines: Collection[int], first_words: np.ndarray) -> tuple[str, int]:
    """The text without the given lines and the passages that start at the given words, and how
    many lines went or lost a passage.

    A line goes with its last word.
    """
    _, starts, _ = word_hashes(text)
    gone = np.zeros(len(starts) + 1, "int64")
    np.add.at(gone, first_words, 1)
    np.add.at(gone, np.minimum(first_words + PASSAGE_WORDS, len(starts)), -1)
    gone = np.cumsum(gone)[:-1] > 0
    raw, kept, touched, at, word = text.encode("utf-8", "replace"), [], 0, 0, 0
    for number, line in enumerate(raw.split(b"\n")):
        end = at + len(line)
        last = int(np.searchsorted(starts, end))
        if number in lines:
            touched += 1
        elif gone[word:last].any():
            touched += 1
            edge = np.diff(np.concatenate([[0], gone[word:last], [0]]))
            left, since = [], at
            for a, b in zip((word + np.flatnonzero(edge == 1)).tolist(), (word + np.flatnonzero(edge == -1)).tolist()):
                left.append(raw[since : starts[a]])
                since = int(starts[b]) if b < last else end
            if line := b"".join([*left, raw[since:end]]).rstrip():
                kept.append(line)
        else:
            kept.append(line)
        at, word = end + 1, last
    return b"\n".join(kept).decode("utf-8", "replace"), touched


def _without(texts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    none = np.empty(0, "int64")
    for batch in texts:
        rows = [
            (None, 0) if text is None else without(text, frozenset(none if lines is None else lines.tolist()), none if passages is None else passages)
            for text, lines, passages in zip(*batch)
        ]
        yield pd.DataFrame(rows, columns=["text", "touched"])


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` without recurring lines and passages, and a column with the number of lines that
    went or lost a passage; also its name.

    All rows and columns stay, in particular null texts and rows whose every line was dropped:
    their text is then empty.
    """
    dropped, own = free_name(docs, "n_dropped"), free_name(docs, "recurring")
    scan = scanned(docs, key, text)
    lines = stored(recurring_lines(docs, scan, key, text), "lines")
    places = lines.join(recurring_passages(docs, scan, lines, key, text), key, "full")
    places = stored(places.select(F.struct(F.col(key).alias("key"), "lines", "passages").alias(own)), "lines")
    joined = docs.join(places, docs[key] == places[own]["key"], "left")
    # Texts that stay as they are do not leave the JVM.
    touched = F.when(F.col(own).isNotNull(), F.col(text))
    joined = joined.withColumn(own, F.pandas_udf(_without, "text string, touched long")(touched, f"{own}.lines", f"{own}.passages"))
    columns = [F.coalesce(F.col(own)["text"], F.col(text)).alias(c) if c == text else F.col(c) for c in docs.columns]
    return joined.select(*columns, F.col(own)["touched"].alias(dropped)), dropped


def line_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without recurring lines, and how many lines went."""
    cleaned, dropped = drop_recurring_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return cleaned.withColumnRenamed(dropped, "n_dropped")
