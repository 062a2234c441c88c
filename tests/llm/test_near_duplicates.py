"""Groups equal those of comparing all pairs of documents on their full word shingles."""

from __future__ import annotations

import math
import random
import re

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from feeledger.llm.components import components
from feeledger.llm.near_duplicates import HASHES, LEAST_PREFIX, PERCENT, POSSIBLE, _crowd_links, _crowds, duplicate_groups, signature
from feeledger.llm.shingles import shingle_set


def plain_set(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def least_reachable(nodes, links):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


@given(st.lists(st.sampled_from([*"aAbé \t\n\x0b\x1f ", "word "]), max_size=60).map("".join))
def test_sets_have_one_hash_per_shingle(text):
    assert len(shingle_set(text)) == len(plain_set(text))


def test_hardly_a_linked_pair_is_taken_for_unlike():
    same = PERCENT / 100 + (1 - PERCENT / 100) / 256  # one byte of each minimum is compared
    missed = sum(math.comb(HASHES, k) * same**k * (1 - same) ** (HASHES - k) for k in range(math.ceil(POSSIBLE * HASHES)))
    assert missed < 1e-4


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 150), (150, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == least_reachable({n for l in links if l[0] != l[1] for n in l}, links)
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_documents_of_a_crowd_are_read_once_and_compared_in_full():
    # Made-up texts: most pairs are about two thirds alike, so nearly all are possible and few are linked.
    r = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    texts = {}
    for i in range(80):
        copy = list(base)
        for at in r.sample(range(200), r.choice([2, 3, 4, 5])):
            copy[at] = f"own{i}"
        texts[i] = " ".join(copy)
    keys = [bytes(LEAST_PREFIX) + signature(shingle_set(t))[LEAST_PREFIX:] for t in texts.values()]
    region = pd.DataFrame({"order": 0, "key": keys, "id": texts.keys(), "group": texts.keys()}).sort_values("key")
    crowds = pd.concat(_crowds(iter([region])))
    assert len(crowds) == crowds["id"].nunique() <= len(texts)
    found = pd.concat(_crowd_links(c) for _, c in crowds.assign(text=crowds["id"].map(texts)).groupby("crowd"))
    sets = {i: plain_set(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = least_reachable(sets, links)
    assert len(set(expected.values())) > 5 and len(links) > len(found)
    assert least_reachable(sets, list(zip(found["a"], found["b"]))) == expected


def test_equals_comparing_all_pairs(spark):
    r = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n ", "two words", "Two  WORDS", "a b c d", "long " * 30000]
    for _ in range(12):  # made-up texts, each with copies that have a few words replaced
        base = r.choices(vocabulary, k=r.choice([30, 80, 200]))
        for _ in range(r.choice([1, 2, 25])):
            copy = list(base)
            for _ in range(r.randint(0, len(base) // 30)):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rows.append(rows[-1])
    sets = {i: plain_set(t) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = least_reachable(sets, links)
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = duplicate_groups(docs).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), expected[i], expected[i] == i) for i, _, _ in rows)
    assert duplicate_groups(docs.limit(0)).collect() == []
