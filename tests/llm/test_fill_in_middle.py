"""Rearranged texts hold the parts of their document, and read back to it exactly."""

from __future__ import annotations

import hashlib

import duckdb
from hypothesis import given
from hypothesis import strategies as st

from feeledger.llm import fill_in_middle as fim

# Made-up texts that come as close to a sentinel as they may.
near_sentinel = st.lists(st.sampled_from(["<", ">", "P", "<P", "S>", "M", "é", "日", "😀", "\n"]), max_size=30).map("".join)


@given(near_sentinel.filter(lambda t: not any(s in t for s in ("<P>", "<S>", "<M>"))), st.data())
def test_every_cut_reads_back(text, data):
    a = data.draw(st.integers(0, len(text)))
    b = data.draw(st.integers(a, len(text)))
    parts = {"<P>": text[:a], "<M>": text[a:b], "<S>": text[b:]}
    for form, order in (("psm", ["<P>", "<S>", "<M>"]), ("spm", ["<S>", "<P>", "<M>"])):
        output, digest = fim.written(fim.arrange(fim.cut(fim.Piece(text, 0, len(text)), a, b), form))
        assert output == "".join(s + parts[s] for s in order)
        assert digest == hashlib.sha256(output.encode()).hexdigest()
        assert fim.written(fim.parts_of(output, form))[0] == text


def test_rows_with_odd_values(spark):
    texts = [None, "", "x", "holds <S> itself", "é😀" * 100_000, *[f"text {i} of many" for i in range(60)]]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(5, texts[5], "own"), (None, "no key", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rearranged string")
    written, name = fim.rearrange(docs)
    assert written.columns == [*docs.columns, name]
    got = written.withColumn("back", fim.restored(written[name]["output"]["text"], written[name]["form"])).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((i or -1, t or "") for i, t, _ in rows)
    assert all(r.back.text == (r.text or "") and r[name].n == len(r.text or "") for r in got)
    assert {r[name].form for r in got} == {"plain", "psm", "spm"}
    assert all(r[name].form == "plain" for r in got if r.text in (None, "", "holds <S> itself"))
    assert len({tuple(r[name].output) for r in got if r.doc_id == 5}) == 1
    assert fim.rearrange(docs.limit(0))[0].collect() == []


def test_equals_string_functions(spark, data_dir):
    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
        report = fim.middle_report(spark, folder)
        expected = con.sql(fim.MIDDLE_DIGESTS_SQL)
        assert report.columns == expected.columns
        assert sorted(map(str, map(tuple, report.collect()))) == sorted(map(str, expected.fetchall()))
