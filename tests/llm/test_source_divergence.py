"""Differences between sources equal those worked out term by term."""

from __future__ import annotations

import random

import duckdb

from feeledger.llm import source_divergence as sd


def plain(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet/*.parquet')")
    return con.sql(sd.DIVERGENCE_SQL)


def same(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    got, expected = sd.divergence_report(spark, folder), plain(folder)
    assert got.columns == expected.columns
    assert got.schema.simpleString() == "struct<lang:string,source:string,part:string,item:string,value:bigint,rank:int>"
    rows = sorted(map(tuple, got.collect()))
    assert rows == sorted(expected.fetchall())
    return rows


def test_equals_comparing_every_term(spark, data_dir, scratch):
    for folder in ("sf0.001", "odd"):
        assert same(spark, spark.read.parquet(f"{data_dir}/{folder}/documents.parquet"), f"{scratch}/{folder}")


def test_rows_with_odd_values(spark, scratch, monkeypatch):
    monkeypatch.setattr(sd, "COUNTED", 50)
    r = random.Random(4)
    # Made-up words with letters of several scripts, digits and marks.
    word = lambda: "".join(r.choices(["a", "B", "é", "É", "日", "1", "'", "_", "\x1f", "\xa0"], k=r.randint(1, 3)))
    rows = [(r.choice(["en", None, "", "x"]), r.choice(["web", "Web", "é", None]), " ".join(word() for _ in range(r.randint(0, 40)))) for _ in range(150)]
    rows += [("rare", "one", "seen once"), ("rare", "two", None), ("rare", "three", ""), ("en", "long", "many words " * 30_000), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, term int")
    found = same(spark, docs, scratch)
    assert [x[4] for x in found if x[0] == "rare"] == [0] * 6
    assert sd.divergence(docs.limit(0)).collect() == []
