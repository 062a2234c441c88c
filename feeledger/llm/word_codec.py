"""Encode texts to token ids and back with a word-level BPE tokenizer.

The most frequent words of the corpus are compiled, with their ids, into one minimal acyclic
automaton: words share their prefixes and suffixes, and counting the words passed on the way
gives each its place in a table of ids.  The file is shipped to every executor once and mapped
into memory, so its pages are shared by the workers of a machine.  Words that it lacks are
merged by the tokenizers library, so the ids are exactly the library's.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from itertools import tee

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feeledger.sources.store import fresh_dir

#: Words compiled into the lexicon, and words tracked while counting them.  Neither changes
#: any result: they decide only how many words need no merging.
LEXICON_WORDS, TRACKED_WORDS = 20_000, 50_000
#: Chunks of text that a worker remembers before it starts anew.
REMEMBERED = 500_000
#: Texts encoded or decoded before their results leave the worker.
TEXTS_AT_ONCE = 250


# --- the automaton ---------------------------------------------------------------------------


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """A minimal acyclic automaton over the keys, followed by the ids of every key.

    Keys are added in order.  Once a key leaves a branch, no later key can change it, so its
    states are replaced by equal ones seen before; that keeps the automaton minimal throughout.
    """
    seen: dict[tuple, int] = {}
    states: list[tuple[bool, list[tuple[int, int]]]] = []
    below: list[int] = []  # words accepted from each state onwards

    def settle(final: bool, edges: list[tuple[int, int]]) -> int:
        state = (final, tuple(edges))
        if state not in seen:
            seen[state] = len(states)
            states.append((final, edges))
            below.append(final + sum(below[target] for _, target in edges))
        return seen[state]

    keys = sorted(entries)
    open_states: list[list] = [[False, []]]  # the states along the latest key
    last = b""
    for key in [*keys, b""]:
        shared = len(os.path.commonprefix([last, key]))
        while len(open_states) > shared + 1:
            final, edges = open_states.pop()
            open_states[-1][1].append((last[len(open_states) - 1], settle(final, edges)))
        open_states.extend([False, []] for _ in key[shared:])
        if key:
            open_states[-1][0] = True
        last = key
    root = settle(*open_states[0])

    edges = [
        (state << 8 | byte, target, final + sum(below[t] for b, t in out if b < byte))
        for state, (final, out) in enumerate(states)
        for byte, target in sorted(out)
    ]
    ids = [entries[k] for k in keys]
    ends = np.cumsum([0, *map(len, ids)])
    parts = [
        np.array([root, len(edges), len(states), len(keys)]),
        *np.array(edges, dtype="int64").reshape(-1, 3).T,
        np.array([final for final, _ in states]),
        ends,
        np.array([i for word in ids for i in word]),
    ]
    return b"".join(p.astype("<i8").tobytes() for p in parts)


class Lexicon:
    """Looks up many words at once in a compiled lexicon."""

    def __init__(self, data: np.ndarray):
        self.root, n_edges, n_states, n_words = (int(x) for x in data[:4])
        sizes = [4, n_edges, n_edges, n_edges, n_states, n_words + 1]
        _, self.edge, self.target, self.skipped, self.final, self.ends, self.ids = np.split(data, np.cumsum(sizes))

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word as packed 32-bit integers, or None for a word it does not hold."""
        if not words or not len(self.edge):
            return [None] * len(words)
        lengths = np.fromiter(map(len, words), "int64", len(words))
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(words), "uint8")
        state = np.full(len(words), self.root)
        place = np.zeros(len(words), "int64")
        walking = np.arange(len(words))
        for step in range(int(lengths.max())):
            ended = lengths[walking] <= step
            walking = walking[~ended]
            wanted = state[walking] << 8 | letters[starts[walking] + step]
            at = np.minimum(np.searchsorted(self.edge, wanted), len(self.edge) - 1)
            there = self.edge[at] == wanted
            state[walking[~there]] = -1
            walking, at = walking[there], at[there]
            if not len(walking):
                break
            state[walking] = self.target[at]
            place[walking] += self.skipped[at]
        found = (state >= 0) & (self.final[state] == 1)
        return [
            self.ids[self.ends[p] : self.ends[p + 1]].astype("<u4").tobytes() if ok else None
            for ok, p in zip(found.tolist(), place.tolist())
        ]


# --- encoding and decoding -------------------------------------------------------------------


class _Rules:
    """How a tokenizer file cuts texts: special strings, then white space, then its pattern."""

    def __init__(self, config: str):
        parts = json.loads(config)
        splits = [p for p in (parts["pre_tokenizer"] or {}).get("pretokenizers", []) if p["type"] == "Split"]
        if parts["model"].get("end_of_word_suffix") is None or len(splits) != 1 or parts["decoder"]:
            raise ValueError("not a word-level BPE tokenizer with one split pattern and no decoder")
        suffix, vocabulary = parts["model"]["end_of_word_suffix"], parts["model"]["vocab"]
        if any(letter + suffix not in vocabulary for letter in vocabulary if len(letter) == 1):
            raise ValueError("some words could end without an end-of-word token")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith(suffix)]] = True
        self.pieces = regex.compile(splits[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None


def _parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.iloc[start : start + TEXTS_AT_ONCE]


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _encode(texts: Iterator[pd.Series], config: str, lexicon: Lexicon) -> Iterator[pd.Series]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    tokenizer, rules = Tokenizer.from_str(config), _Rules(config)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    normal = tokenizer.normalizer.normalize_str
    special = {text: _packed([i]) for text, i in rules.special.items()}
    known: dict[str, bytes] = {}  # ids by chunk of text between spaces

    def merge(words: list[str]) -> list[bytes]:
        """Ids of words, merged in one text: every word's last token marks its end."""
        ids = np.array(tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = (np.flatnonzero(rules.ends_word[ids]) + 1) * ids.itemsize
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def learn(unseen: list[str]) -> None:
        # ASCII letters alone are one word; only their case can change.
        cut = [[c.lower()] if c.isascii() and c.isalpha() else rules.pieces.findall(normal(c)) for c in unseen]
        words = list({w for c in cut for w in c})
        ids = dict(zip(words, lexicon.find([w.encode() for w in words])))
        rest = [w for w, found in ids.items() if found is None]
        ids.update(zip(rest, merge(rest), strict=True))
        known.update((c, b"".join(map(ids.__getitem__, ws))) for c, ws in zip(unseen, cut))

    def chunks_of(text: str) -> list[str]:
        if not rules.cut or not rules.cut.search(text):
            return text.replace("\n", " ").split(" ")
        parts = rules.cut.split(text)
        return [c for p in parts for c in ([p] if p in special else p.replace("\n", " ").split(" "))]

    for batch in _parts(texts):
        cut = [chunks_of(t) if t else [] for t in batch]
        unseen = set().union(*cut).difference(known, special)
        if len(known) > REMEMBERED:
            known.clear()
            unseen = set().union(*cut).difference(special)
        learn(list(unseen))
        known.update(special)
        yield pd.Series([b"".join(map(known.__getitem__, chunks)) for chunks in cut], dtype=object)


def _decode(packed: Iterator[pd.Series], config: str) -> Iterator[pd.Series]:
    parts = json.loads(config)
    token = {i: t for t, i in parts["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parts["added_tokens"]}
    del parts
    for batch in _parts(packed):
        yield pd.Series([" ".join(map(token.__getitem__, np.frombuffer(p or b"", "<u4").tolist())) for p in batch], dtype=object)


def frequent_words(texts: DataFrame, text: str) -> list[str]:
    """What stands most often between spaces, lower-cased, from one mergeable sketch over all texts."""
    words = F.explode(F.split(F.lower(text), " "))
    top = texts.select(words.alias("word")).agg(F.expr(f"approx_top_k(word, {LEXICON_WORDS}, {TRACKED_WORDS})").alias("top"))
    return [r["item"] for r in top.first()["top"] or []]


def ship_lexicon(docs: DataFrame, config: str, text: str = "text") -> str:
    """Compile the corpus's frequent words and give every executor the file; returns its name."""
    spark = docs.sparkSession
    tokenizer, pieces = Tokenizer.from_str(config), _Rules(config).pieces
    # A word that another normal form or the split pattern would change is left to merging.
    words = [w for w in frequent_words(docs, text) if tokenizer.normalizer.normalize_str(w) == w and pieces.fullmatch(w)]
    encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    data = compile_lexicon({w.encode(): e.ids for w, e in zip(words, encoded)})
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{fresh_dir(spark, 'lexicon')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def _encode_and_decode(texts: Iterator[pd.Series], config: str, lexicon: Lexicon) -> Iterator[pd.DataFrame]:
    packed, again = tee(_encode(texts, config, lexicon))
    for ids, decoded in zip(packed, _decode(again, config)):
        yield pd.DataFrame({"ids": ids.array, "decoded": decoded.array})


def encoder(docs: DataFrame, tokenizer_path: str, text: str = "text", read_back: bool = False):
    """A column function giving the token ids of a text, packed as little-endian 32-bit integers.

    With ``read_back`` it gives a struct of these ids and the text that they decode to, made in
    one pass of one worker.

    Null and empty texts have no ids.  Special strings inside texts become their special token,
    as in the library; no begin or end token is added.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        config = file.read()
    name = ship_lexicon(docs, config, text)

    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _encode(texts, config, Lexicon(np.memmap(SparkFiles.get(name), "<i8", "r")))

    def encode_and_decode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return _encode_and_decode(texts, config, Lexicon(np.memmap(SparkFiles.get(name), "<i8", "r")))

    return F.pandas_udf(encode_and_decode, "ids binary, decoded string") if read_back else F.pandas_udf(encode, "binary")


def decoder(tokenizer_path: str):
    """A column function giving the text of packed token ids, special tokens included."""
    with open(tokenizer_path, encoding="utf-8") as file:
        config = file.read()

    def decode(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _decode(packed, config)

    return F.pandas_udf(decode, "string")


def token_digests(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, number of tokens, and digests of its ids and of the text they decode to."""
    encode = encoder(docs, tokenizer_path, text, read_back=True)
    encoded = docs.select(F.col(key), encode(F.col(text)).alias("both")).select(key, "both.*")
    return encoded.select(
        key,
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encoding_report(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and read it back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), path)
