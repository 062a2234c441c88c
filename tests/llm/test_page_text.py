"""Articles come out whole and without what surrounds them."""

from __future__ import annotations

from feeledger.llm.page_text import _hash, _templates, article, blocks, extract_articles

MENU = "<nav><ul><li><a href='/a'>Home</a></li></ul></nav>"


def test_blocks_and_markup():
    html = f"""<!DOCTYPE html><html><head><title>t</title><script>var t="</p><p>no";</script></head><body>{MENU}<!-- <p>no</p> -->
    <div class="ad">Buy</div><article><header><h1>Head &amp; more</h1></header><p>One <b>t<i>w</i>o</b>&nbsp; three<br>four<p>a &lt; b < c
    <form>no</form><div id="comments"><p>no</p></div><section class="wide">last &eacute;</section></article><footer>no</footer>"""
    template = frozenset(map(_hash, blocks(html)[1]))
    assert article(html, template) == "Head & more One two three four a < b < c last é"
    assert article(None, frozenset()) == article("", frozenset()) == article("<p>", frozenset()) == ""
    assert article("<div>" * 5000 + "deep" + "</div>" * 5000, frozenset()) == "deep"
    assert article("<a '" * 20_000, frozenset()) != "x"


def test_template_texts_go(spark):
    page = "<body>{}<div class='top'>Welcome to our site</div><div class='text'><p>Story {}</p><p>It happened {}</p></div></body>"
    rows = [(i, f"http://A.test/{i}", page.format(MENU, i, "word " * i), "x") for i in range(6)]
    rows += [(10, "http://b.test/", page.format(MENU, 1, "alone"), "x"), (11, None, None, "x"), (12, "", "", "x"), (5, *rows[5][1:])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(tuple(r) for r in extract_articles(pages).select("page_id", "text", "n_chars").collect())
    texts = [(i, " ".join(f"Story {i} It happened {'word ' * i}".split())) for i in [0, 1, 2, 3, 4, 5, 5]]
    texts += [(10, "Story 1 It happened alone"), (11, ""), (12, "")]
    assert got == [(i, t, len(t)) for i, t in texts]
    assert extract_articles(pages.limit(0)).collect() == []


def test_ordinary_pages_keep_their_article():
    for html in (
        "<head><title>x</title><body><article><p>text</p></article>",
        "<body><svg><p>text</p>",
        "<body class='single has-sidebar'><p>text</p><div class='sidebar'>no</div>",
        "<body class='menu'><main id='comments'><article class='related'><p>text</p></article></main>",
        "<article><header class='entry-header header'><h1>text</h1></header></article>",
    ):
        assert article(html, frozenset(map(_hash, blocks(html)[1]))) == "text"


def test_tokens_of_rare_classes_are_never_gathered(spark):
    rows = [(1, True, 10, 100), (2, False, 10, 100), (3, True, 11, 50)] + [(t, True, t, 49) for t in range(100, 200)]
    vectors = spark.createDataFrame(rows, "token long, element boolean, vector long, pages long")
    found = _templates(vectors, [])
    assert sorted(found.first().template) == [1, 2, 3]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list") == 1 and plan.index("collect_list") < plan.index("Join")


def test_numbered_posts_and_comments(spark):
    # Made-up pages: the article has its number in its id, and readers left a few comments or none.
    page = """<body><div class="stats">Viewed {n} times by readers</div><article id="post-{n}" class="post-{n} hentry"><h1>Story {n}</h1></article>
    <div id="comments" class="comments-area"><p>Nice post</p></div><div class="comment-list">{said}</div><div class="share-buttons">Tell others {n}</div></body>"""
    plain = """<body><div class="has-sidebar"><div class="text" id="p{n}"><p>Story {n}</p></div><div class="site-sidebar">Read {n} more</div></div><div class="comment_thread">{said}</div></body>"""
    rows = [(i, f"http://a.test/{i}", page.format(n=17 * i, said="<div class='comment'>Well said</div>" * (i % 3))) for i in range(8)]
    rows += [(i, f"http://b.test/{i}", plain.format(n=17 * i, said="<div>Well said</div>" * (i % 3))) for i in range(8, 16)]
    got = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {17 * i}" for i in range(16)}
