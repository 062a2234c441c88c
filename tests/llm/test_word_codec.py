"""Ids and decoded texts equal what the library gives for whole texts."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feeledger.llm import word_codec as wc

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
CONFIG = open(PATH, encoding="utf-8").read()
LIBRARY = Tokenizer.from_str(CONFIG)


def lexicon(words):
    data = wc.compile_lexicon({w.encode(): LIBRARY.encode(w, add_special_tokens=False).ids for w in words})
    return wc.Lexicon(np.frombuffer(data, "<i8"))


@settings(deadline=None)
@given(st.dictionaries(st.binary(min_size=1, max_size=6), st.lists(st.integers(0, 60000), max_size=3)), st.lists(st.binary(min_size=1, max_size=6)))
def test_lexicon_holds_exactly_its_words(entries, others):
    lex = wc.Lexicon(np.frombuffer(wc.compile_lexicon(entries), "<i8"))
    words = [*entries, *others]
    assert lex.find(words) == [wc._packed(entries[w]) if w in entries else None for w in words]


# Made-up texts: several scripts, letters that change with case, control strings and symbols.
PARTS = [*" \n\t'aethnéÉßΑΣσİ日½²٣.,!<>|\x00😀́", "The", "'ll", "<|endoftext|>", " and ", "　"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS)).map("".join), min_size=40, max_size=80))
def test_any_text_encodes_as_in_the_library(texts):
    packed = pd.concat(wc._encode(iter([pd.Series(texts, dtype=object)]), CONFIG, lexicon(["the", "and", "ae"])))
    expected = [LIBRARY.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(p, "<u4").tolist() for p in packed] == expected
    assert next(wc._decode(iter([packed]), CONFIG)).tolist() == [LIBRARY.decode(i, skip_special_tokens=False) for i in expected]


def test_rows_with_odd_values(spark):
    rows = [(1, None, b"x"), (2, "", b"x"), (3, "A long text " * 9000, b"x"), (4, "same", b"x"), (4, "same", b"x")]
    rows += [(i, f"text {i}", None) for i in range(10, 1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    sha = lambda b: hashlib.sha256(b).hexdigest()
    expected = []
    for i, t, _ in rows:
        ids = LIBRARY.encode(t or "", add_special_tokens=False).ids
        text = LIBRARY.decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text.encode())))
    assert sorted(tuple(r) for r in wc.token_digests(docs, PATH).collect()) == sorted(expected)
    encode, decode = wc.encoder(docs, PATH), wc.decoder(PATH)
    assert docs.where("doc_id = 4").select(decode(encode("text"))).first()[0] == "same</w>"
    assert wc.token_digests(docs.limit(0), PATH).collect() == []
