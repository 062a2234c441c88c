"""Fingerprints are equal for equal texts, alike for edited ones, and compared by edit distance."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from feeledger.llm import fingerprints as fp


def edit_distance(a, b):
    """Insertions and deletions that turn one into the other."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last if x == y else 1 + min(row[j], row[j - 1])
    return row[-1]


@given(st.lists(st.sampled_from("abcd"), max_size=70), st.lists(st.sampled_from("abcde"), max_size=70))
def test_common_part_and_edit_distance_agree(a, b):
    assert len(a) + len(b) - 2 * fp._in_common(a, b) == edit_distance(a, b)


def test_cuts_do_not_depend_on_blocks(monkeypatch):
    data = random.Random(5).randbytes(5000)
    places, hashes = fp._places(data)
    assert len(places) > 1000 and places.max() <= len(data)
    monkeypatch.setattr(fp, "BLOCK", 64)
    again = fp._places(data)
    assert np.array_equal(places, again[0]) and np.array_equal(hashes, again[1])


def test_likeness_follows_the_share_that_is_kept():
    r = random.Random(9)
    # Made-up prose of words of letters.
    prose = lambda n: " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(n))
    kept, other = [], []
    for n in [20, 50, 200, 1000, 5000] * 20:
        text, apart = prose(n), prose(n)
        changed = text[: 2 * len(text) // 3] + apart[: len(text) // 3]
        kept.append(fp.likeness(fp.fingerprint(text), fp.fingerprint(changed)))
        other.append(fp.likeness(fp.fingerprint(text), fp.fingerprint(apart)))
        moved = prose(3) + text
        assert n < 200 or fp.likeness(fp.fingerprint(text), fp.fingerprint(moved)) > 0.8
    assert min(kept) > 0.3 and 0.55 < sum(kept) / len(kept) < 0.8
    assert sum(other) / len(other) < 0.05
    assert len(fp.fingerprint("spam " * 100_000)) < 300 and len(fp.fingerprint("\0" * 5000)) < 300


def test_report_equals_plain_version(spark, scratch):
    r = random.Random(2)
    # Made-up texts, null, empty and very long ones among them.
    texts = [None, "", "é", "😀" * 7, "long words " * 20_000, *("".join(r.choices("ab é\n", k=r.randint(0, 400))) for _ in range(60))]
    keys = r.sample(range(-50, 10_000), len(texts))
    rows = [(k, t, "x") for k, t in zip(keys, texts)]
    spark.createDataFrame(rows, "doc_id long, text string, next string").write.parquet(f"{scratch}/documents.parquet")
    ordered = [(k, t or "") for k, t, _ in sorted(rows, key=lambda x: -x[0])]
    expected = []
    for (key, text), (_, after) in zip(ordered, [*ordered[1:], ordered[0]]):
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        a, b, c = map(fp.fingerprint, (text, edited, after))
        expected.append((key, len(text), hashlib.sha256(edited.encode()).hexdigest(), a, b, fp.likeness(a, b), fp.likeness(a, c)))
    got = fp.edit_report(spark, scratch)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_next_row_with_odd_keys(spark):
    rows = [(5, "b"), (5, "a"), (None, "c"), (7, "d"), (5, "a")]
    df = spark.createDataFrame(rows, "id long, next string")
    got, name = fp.with_next(df, "id", ["next"])
    ordered = ["d", "a", "a", "b", "c"]
    assert sorted((r.next, r[name].next) for r in got.collect()) == sorted(zip(ordered, [*ordered[1:], "d"]))
    one, name = fp.with_next(df.limit(1), "id", ["next"])
    assert [r[name].next == r.next for r in one.collect()] == [True]
    assert fp.with_next(df.limit(0), "id", ["next"])[0].collect() == []
