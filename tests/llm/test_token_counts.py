"""Counts equal what the library gives for whole texts."""

from __future__ import annotations

import os

import pandas as pd
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from feeledger.llm import token_counts as tc

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


# Made-up texts: letters of several scripts, runs of white space, control strings and symbols.
@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*" \n\t\r▁aethnéß日本Σ.,!<>/s0x\x00😀", "the", " and", "</s>"])).map("".join), min_size=40, max_size=80))
def test_any_text_counts_as_in_the_library(texts):
    data = open(PATH, "rb").read()
    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    counted = next(tc._count(iter([pd.Series(texts, dtype=object)]), data, tc.whole_tokens(model)))
    assert counted.tolist() == [len(model.encode(t)) for t in texts]


def test_rows_with_odd_values(spark, model):
    rows = [(1, None, 5), (2, "", 5), (3, "word " * 9000, 5), (4, "same", 5), (4, "same", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(tuple(r) for r in tc.count_tokens(docs, PATH, limit=4096).collect())
    expected = [(i, len((t or "").encode()), n := len(model.encode(t or "")), n > 4096) for i, t, _ in rows]
    assert got == sorted(expected)
    assert tc.count_tokens(docs.limit(0), PATH, limit=4096).collect() == []
