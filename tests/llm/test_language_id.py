"""The best path equals trying all paths; held-out texts and mixed texts get the right labels."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from feeledger.llm import language_id as li


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(*[st.integers(-9, 0)] * 3), min_size=1, max_size=7), st.integers(1, 12))
def test_best_path_equals_trying_all(rows, penalty):
    scores = np.array(rows, dtype=float)
    value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))
    best = max(value(p) for p in product(range(3), repeat=len(rows)))
    assert value(li.best_path(scores, penalty).tolist()) == best


def test_held_out_and_odd_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = li.language_report(spark, f"{data_dir}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    held = got[got.held_out & got.lang.notna()]
    assert 150 < len(held) < 350 and (held.lang == held.lang_pred).mean() > 0.97
    assert got.score.between(0, 1).all()


def test_mixed_and_empty_texts(spark):
    # Made-up training texts in two scripts and two languages of one script.
    rows = [(1, "the house and the garden with the old tree " * 20, "en"), (2, "das haus und der garten mit dem alten baum " * 20, "de")]
    rows += [(3, "дом и сад со старым деревом " * 20, "ru"), (4, None, "en"), (5, "text", None)]
    model = li.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en", "ru"]
    texts = ["the garden with the old house " * 3 + "und der alte garten mit dem baum " * 3 + "старый дом и сад " * 4, None, "", "12 !", "²", "x" * 50_000]
    found = next(li._label(iter([pd.Series(texts, dtype=object)]), model))
    assert [s["lang"] for s in found.spans[0]] == ["en", "de", "ru"]
    assert found.lang.tolist()[1:5] == ["und"] * 4
    empty = li.learn(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert next(li._label(iter([pd.Series(["word"])]), empty)).lang.tolist() == ["und"]


def test_a_text_is_labelled_by_itself(spark):
    rows = [(1, "the house and the garden " * 9, "en"), (2, "das haus und der garten " * 9, "de"), (3, "дом и сад " * 9, "ru")]
    model = li.learn(spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string"))
    texts = ["i я a", "unbelievablylongwords " * 5, "сад garden", "der", "x я", None, "i я a"]
    label = lambda batches: [tuple(r) for found in li._label(map(pd.Series, batches), model) for r in found.itertuples(index=False)]
    alone = [label([[t]])[0] for t in texts]
    for order in ([0, 1, 2, 3, 4, 5, 6], [6, 5, 4, 3, 2, 1, 0], [1, 3, 5, 0, 2, 4, 6]):
        assert label([[texts[i] for i in order]]) == [alone[i] for i in order]
        assert label([[texts[i] for i in order[:3]], [texts[i] for i in order[3:]]]) == [alone[i] for i in order]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, lang string")
    got = docs.select("text", li.label(docs["text"], model).alias("l")).collect()
    assert [(r.l.lang, r.l.score) for r in got] == [a[:2] for a in alone]
    assert docs.limit(0).select(li.label(docs["text"], model)).collect() == []


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(li, "SAMPLE", 5)
    rows = [(i, "the house and the garden", "en") for i in range(500)] + [(500, "das haus und der garten", "de")]
    model = li.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert next(li._label(iter([pd.Series(["und das haus"])]), model)).lang.tolist() == ["de"]
