"""Benchmark passages are found exactly, checked against a search by plain string comparison."""

from __future__ import annotations

import random
import re

from feeledger.llm import decontamination as dc


def brute(texts, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    out = {}
    for key, text in texts:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        out[key] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    return out


def test_equals_plain_search(spark):
    r = random.Random(7)
    prose = lambda n: " ".join(r.choice(["a", "b", "Céd", "d'e", "F2"]) for _ in range(n))
    items = [(i, prose(r.choice([13, 14, 30]))) for i in range(20)] + [(50, "only three words"), (51, None), (52, "..."), (53, "only three words")]
    texts = [(0, None), (1, ""), (2, "ONLY three, words"), (3, "only three"), (4, prose(12))]
    for i in range(5, 80):
        item = r.choice(items)[1] or ""
        texts.append((i, prose(r.randint(0, 300)) + " " + item[r.randint(0, 5) :].upper() + "\n" + prose(r.randint(0, 300))))
    docs = spark.createDataFrame([(*t, "x") for t in texts] + [(2, "ONLY three, words", "x")], "doc_id long, text string, words string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {x.doc_id: (x.n_words, x.n_hit, x["items"], x.contaminated) for x in dc.find_passages(docs, bench).collect()}
    expected = brute(texts, items)
    assert got == expected
    kept = sorted(x.doc_id for x in dc.drop_contaminated(docs, bench).collect())
    assert kept == sorted(k for k, v in expected.items() if not v[3])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[2:] for r in dc.find_passages(docs, bench).collect()] == [(3, 0, [], False)]
    assert dc.find_passages(docs.limit(0), docs.select(docs.doc_id.alias("item_id"), "text")).collect() == []
