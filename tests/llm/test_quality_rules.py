"""Documents are judged by what is usual for their source, whatever its size."""

from __future__ import annotations

import random
import re
from collections import Counter

from feeledger.llm.quality_rules import judge


def test_a_source_is_judged_alike_just_below_and_above_any_size(spark):
    prose = [(" ".join(f"word{chr(97 + i % 26)}{chr(97 + k)}" for k in range(20)), "en", "news") for i in range(2000)]
    # Made-up program code: every fifth character or so is a symbol.
    code = [(" ".join(f"a{chr(97 + k)}{'&' * (1 + (i + k) % 2)}" for k in range(20)), "en", f"code{n}") for n in (199, 200) for i in range(n)]
    judged, q = judge(spark.createDataFrame(prose + code, "text string, lang string, source string"))
    kept = {r.source: r["count"] for r in judged.where(f"{q}.kept").groupBy("source").count().collect()}
    assert kept == {"news": 2000, "code199": 199, "code200": 200}


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_a_plain_version(spark):
    r = random.Random(3)
    # Made-up texts of few different words, so that windows and lines repeat in many ways.
    parts = ["a ", "b ", "É ", "日本 ", "#$ ", "<x> ", "\n", "\t", "\x0b", "\x1f", "\xa0", "😀 "]
    texts = [None, "", " \n ", "one", "a b c d e " * 2, "same line\n" * 3, "long words here " * 20_000]
    texts += ["".join(r.choices(parts, k=r.randint(0, 60))) for _ in range(300)]
    rows = [(i, t, r.choice(["en", None]), r.choice(["web", None]), "x") for i, t in enumerate(texts)] + [(0, None, "en", "web", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality string")
    judged, name = judge(docs)
    assert name != "quality" and judged.columns == [*docs.columns, name]
    got = judged.collect()
    assert len(got) == len(rows)
    for row in got:
        q, expected = row[name], plain_counts(row.text)
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == expected
        assert q.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0]) and not (q.kept and q.base_failed)
    assert judge(docs.limit(0))[0].collect() == []
