"""Parts, rules and the classifier of page addresses."""

from __future__ import annotations

from feeledger.llm import url_filter as uf


def judged(spark, urls, weights=None):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return uf.judge_urls(pages, weights or [0.0] * uf.BUCKETS + [-1.0]).orderBy("page_id").collect()


def test_parts_and_rules(spark):
    cases = [
        ("http://WWW.Example.COM/en/A?q=/x#y", "www.example.com", "/en/A", "www.example.com/en/"),
        ("https://example.com/en/", "example.com", "/en/", "example.com/en/"),
        ("https://m.example.com/en/b", "m.example.com", "/en/b", "example.com/en/"),
        ("https://badexample.com/en/b", "badexample.com", "/en/b", "com/"),
        ("https://example.com", "example.com", "", None),
        ("https://example.com?x=/en/", "example.com", "", None),
        ("a://b.net/fr/://c", "b.net", "/fr/://c", "net/fr/"),
        ("a://net/es/x", "net", "/es/x", "net/es/"),
        ("a://net/es", "net", "/es", None),
        ("no scheme", "", "", None),
        ("://", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        ("http://a.org/x\ny?z", "a.org", "/x\ny", None),
    ]
    got = [(r.host, r.path, r.rule) for r in judged(spark, [c[0] for c in cases])]
    assert got == [c[1:] for c in cases]
    assert [r.verdict for r in judged(spark, [c[0] for c in cases])][:4] == ["allow", "block", "block", "allow"]
    assert judged(spark, ["a://" + "x" * 100_000])[0].verdict == "allow"


def test_classifier_separates_kinds_it_has_not_seen(spark):
    rows = [(u, 1) for u in uf.BLOCKED] + [(u, 0) for u in uf.ALLOWED] + [(None, 1), ("http://a.test", None)]
    weights = uf.fit(spark.createDataFrame(rows, "url string, blocked int"))
    bad = ["http://www.cheap-pills.example.org/xx", "http://spam-farm.example.org/a", "http://casino-offer.example.org"]
    good = ["http://blog.history.example.org/articles", "http://thther.example.org/fr/414", "http://news.example.org/today"]
    assert [r.verdict for r in judged(spark, bad + good, weights)] == ["block"] * 3 + ["allow"] * 3
    assert uf.fit(spark.createDataFrame([], "url string, blocked int"))[-1] == -1.0
