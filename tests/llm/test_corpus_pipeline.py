"""The stages together: bad documents go, clean ones arrive encoded."""

from __future__ import annotations

import random

import corpus_pipeline


def test_keeps_exactly_the_clean_documents(spark, scratch):
    r = random.Random(11)
    # Made-up documents: clean ones, and one of each kind that a stage is there to remove.
    prose = lambda n: " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 9))) for _ in range(n))
    clean = {i: prose(80) for i in range(30)}
    test_item = prose(40)
    notice = "All rights reserved by the owner of this page"
    bad = {100: "too short", 101: "spam " * 300, 102: clean[3], 103: clean[4] + " end", 104: test_item, 105: notice + "\n" + notice}
    texts = clean | bad | {i: f"{clean[i]}\n{notice}" for i in (0, 1, 2)} | {106: None, 107: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/t/documents.parquet")
    spark.createDataFrame([(1, test_item)], "item_id long, text string").write.parquet(f"{scratch}/t/benchmark.parquet")
    got = {x.doc_id: x.n_tokens for x in corpus_pipeline.run(spark, f"{scratch}/t").collect()}
    assert set(got) == set(clean) and min(got.values()) >= 80
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), f"{scratch}/t").collect() == []
