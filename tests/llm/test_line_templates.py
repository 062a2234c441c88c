"""Recurring lines go from all documents but the first; everything else stays as it was."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from feeledger.llm import line_templates
from feeledger.llm.line_templates import AGREE_PERCENT, PASSAGE_WORDS, drop_recurring_lines
from feeledger.llm.shingles import word_hashes

NOTICE = "Copyright {} by the authors of this page"
PASSAGE = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))


def test_drops_templates_and_keeps_the_rest(spark):
    edited = PASSAGE.split()
    edited[40:45] = ["other"] * 5  # the same passage with a variable field
    texts = {
        1: f"own one\n{NOTICE.format(2001)}\nmore of one",
        2: f"{NOTICE.format(2024)}\nown two",
        3: f"own three\n\n{NOTICE.format(7)}",
        4: f"own four\n{PASSAGE}",
        5: f"{' '.join(edited)}\nown five",
        6: "a line that only two documents have",
        7: "a line that only two documents have",
        8: None,
        9: "",
        10: "same words here again and again\n" * 5,
        11: PASSAGE,
        12: "x " * 50_000,
    }
    expected = dict(texts) | {2: "own two", 3: "own three\n", 5: "own five", 11: ""}
    rows = [(i, t, 0) for i, t in texts.items()] + [(2, texts[2], 0), (None, texts[2], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_dropped int")
    cleaned, name = drop_recurring_lines(docs)
    assert name != "n_dropped" and cleaned.columns == [*docs.columns, name]
    got = cleaned.collect()
    assert len(got) == len(rows)
    assert all(r.text == (texts[2] if r.doc_id is None else expected[r.doc_id]) for r in got)
    assert {r.doc_id: r[name] for r in got if r[name]} == {2: 1, 3: 1, 5: 1, 11: 1}
    assert drop_recurring_lines(docs.limit(0))[0].collect() == []


def cleaned_texts(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return {r.doc_id: r.text for r in drop_recurring_lines(docs)[0].collect()}


def test_fields_may_change_anywhere(spark):
    lines = [
        "Posted by {} on 3 March 2024",
        "{} wrote this page for the readers of our little gazette and keeps every right to it",
        "Sent from the office of {} to all members who asked for news about {} before the end of spring",
    ]
    names = ["Ada", "Grace Hopper", "Edsger", "Barbara"]
    texts = {i: "\n".join([f"own {i}", *(line.format(n, n[::-1]) for line in lines)]) for i, n in enumerate(names)}
    assert cleaned_texts(spark, texts) == {i: texts[0] if i == 0 else f"own {i}" for i in texts}


def test_passages_go_from_inside_longer_lines(spark):
    other = [" ".join(f"{c}{i}" for i in range(70)) for c in "pqrs"]
    texts = {1: f"{other[0]} {PASSAGE} {other[1]}", 2: f"{other[2]} {PASSAGE} {other[3]}\nlast", 3: " ".join(PASSAGE.split()[:49])}
    assert cleaned_texts(spark, texts) == texts | {2: f"{other[2]} {other[3]}\nlast"}


def test_short_lines_recur_from_more_documents_on(spark):
    texts = {i: f"All rights reserved.\n}}\n{'Home' if i < 9 else 'Back'}\n{chr(97 + i) * 3}" for i in range(12)}
    assert cleaned_texts(spark, texts) == {i: t if i == 0 else t.removeprefix("All rights reserved.\n") for i, t in texts.items()}


def test_no_text_is_lost_in_between(spark):
    # Made-up lines: each chain changes two words a step, so its ends are unlike but joined by lines in between.
    r = random.Random(8)
    word = lambda kind, chain, i: kind + chr(97 + chain) + chr(97 + i)
    texts = {}
    for chain in range(12):
        line = [word("w", chain, i) for i in range(12)]
        for step in range(6):
            for _ in range(r.choice([1, 3])):
                texts[r.randrange(10**6)] = " ".join(line)
            for i in (2 * step, 2 * step + 1):
                line[i] = word("c", chain, i)
    cleaned = cleaned_texts(spark, texts)
    stay = [set(t.split()) for t in cleaned.values() if t]
    gone = {texts[k] for k, t in cleaned.items() if not t}
    assert gone and all(t in (texts[k], "") for k, t in cleaned.items())
    assert all(any(100 * len(set(t.split()) & s) >= AGREE_PERCENT * 12 for s in stay) for t in gone)


def test_passages_against_every_window(spark):
    # Made-up words: each document mixes its own with stretches of 45 to 70 words that others share.
    r = random.Random(5)
    shared = [[f"s{chr(97 + i)}{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(90)] for i in range(6)]
    texts = {}
    for key in r.sample(range(10_000), 40):
        words = []
        for stretch in r.sample(shared, 2):
            start, length = r.randrange(20), r.randint(45, 70)
            own = [f"o{key}x{len(words) + i}".translate(str.maketrans("0123456789", "ghijklmnpq")) for i in range(r.randint(80, 120))]
            words += own + stretch[start : start + length]
        texts[key] = " ".join(words)

    first: dict[tuple[str, ...], int] = {}
    expected = {}
    for key in sorted(texts):
        words = texts[key].split()
        gone = set()
        for i in range(len(words) - PASSAGE_WORDS + 1):
            if first.setdefault(tuple(words[i : i + PASSAGE_WORDS]), key) != key:
                gone.update(range(i, i + PASSAGE_WORDS))
        expected[key] = [w for i, w in enumerate(words) if i not in gone]
    assert any(len(expected[k]) < len(texts[k].split()) for k in texts)
    assert {k: t.split() for k, t in cleaned_texts(spark, texts).items()} == expected


def test_a_copied_text_makes_a_row_per_stretch_of_passages():
    # Made-up words without a repeat, so that each passage is there once.
    text = " ".join(f"w{i}" for i in range(5000))
    runs = np.unique(line_templates.least_runs(word_hashes(text)[0])).tolist()
    batch = pa.RecordBatch.from_pylist(
        [{"key": k, "text": text, "runs": runs, "lines": None} for k in (1, 2)],
        pa.schema({"key": pa.int64(), "text": pa.string(), "runs": pa.list_(pa.int64()), "lines": pa.list_(pa.int32())}),
    )
    rows = [r for b in line_templates._passages(iter([batch])) for r in b.to_pylist() if r["key"] == 2]
    starts = [r["word"] + i for r in rows for i in range(len(r["passages"]))]
    assert starts == list(range(5000 - PASSAGE_WORDS + 1)) and 5 * len(rows) < len(starts)
