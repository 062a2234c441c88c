"""Extract the article of web pages by deducing the template of each host.

The elements that hold blocks, and the texts outside an article, are tokens.  Tokens that occur
equally often on every page of a host were made by the same part of its template: they form an
equivalence class.  A class is valid when it spans most of the host's pages and has elements in it;
the elements' paths nest the valid classes into the template.  Texts of the template are the
same for all pages and go, as do the slots that menus, adverts or footers enclose.  The slots
left inside the template's article element, or without one all that are left, make the article.
Hosts with too few pages to deduce anything from use the template of all pages together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: A valid class occurs on this many pages of its host, and on at least half of them.
LEAST_PAGES = 3
#: Tasks that the pages of one host are spread over.
HOST_PARTS = 64

#: Elements whose content is never read as text.  Those of the first kind hold no markup and reach to
#: the end of the page when left open; of the others left open, only the tag itself is skipped.
RAW, UNREAD = "script|style|iframe|textarea|title", "noscript|template|svg|math|select|object"
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<({UNREAD})\b[^>]*>(?:(?!<\2\b).)*?</\2\s*>|<(/?)([a-zA-Z][\w:-]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>|[^<]+|<""",
    re.S | re.I,
)
#: Elements that hold other blocks, elements that end a block, and elements without content.
HOLDERS = set("html body main article section div nav header footer aside form ul ol dl table figure details dialog menu".split())
BLOCKS = HOLDERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption blockquote pre address figcaption summary hr br center".split())
EMPTY = {"hr", "br"}
ARTICLE = {"article", "main"}
#: Elements, and whole names in a class, id or role, of what surrounds an article.
AROUND = set("nav header footer aside form menu dialog".split())
#: Elements that hold an article or are one, whatever their names say.
NEVER_AROUND = {"html", "body"} | ARTICLE
_AROUND_WORD = (
    r"(?:nav(?:bar|igation)?|menu|header|masthead|footer|sidebar|ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|share|social|comments?|replies|disqus|related|recommended|breadcrumbs?|newsletter|subscribe|login|search|pagination)"
)
#: Words that stand beside these in a name and say nothing by themselves, as in comment-list or share-buttons.
_PLAIN_WORD = r"(?:area|bar|block|box|buttons?|container|form|group|items?|links?|lists?|posts?|section|site|thread|widget|wrapper)"
NAMED = re.compile(rf"(?:{_PLAIN_WORD}[-_]+)*{_AROUND_WORD}(?:[-_]+(?:{_AROUND_WORD}|{_PLAIN_WORD}))*", re.I)
_number = re.compile(r"\d+")
_names = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def blocks(html: str) -> tuple[list[tuple[str, str, str, bool]], list[str]]:
    """The page's blocks of text as (path, text, path of the article around it or "",
    whether it surrounds an article), and all paths.

    A path names the open elements that hold blocks, with their classes.  Numbers in them, as in the
    id of a post, differ from page to page and count as equal.  Elements left open end with the
    element around them.
    """
    found, paths = [], []
    open_elements: list[tuple[str, str, str, bool]] = [("", "", "", False)]
    text: list[str] = []

    def end_block() -> None:
        if text:
            if words := " ".join(unescape("".join(text)).split()):
                _, path, article, around = open_elements[-1]
                found.append((path, words, article, around))
            text.clear()

    for token in TOKEN.finditer(html):
        name = (token[4] or "").lower()
        if not name:
            if token[1] or token[2]:
                end_block()
            elif token[0][0] != "<" or token[0] == "<":
                text.append(token[0])
        elif name in BLOCKS:
            end_block()
            if name not in HOLDERS:
                continue
            if token[3]:
                at = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == name), None)
                if at:
                    del open_elements[at:]
                continue
            _, path, article, around = open_elements[-1]
            named = " ".join(m.strip("\"'") for m in _names.findall(token[5]))
            path = f"{path}/{name}.{_number.sub('0', named)}" if len(open_elements) < 200 else path
            # The header of an article belongs to it.
            if not (article and name == "header" or name in NEVER_AROUND):
                around = around or name in AROUND or any(map(NAMED.fullmatch, named.split()))
            open_elements.append((name, path, article or (path if name in ARTICLE else ""), around))
            paths.append(path)
    end_block()
    return found, paths


def _hash(token: str) -> int:
    return xxh3_64_intdigest(token) - 2**63


def _tokens(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        rows = []
        for html in batch:
            found, paths = blocks(html or "")
            counts: dict[tuple[int, bool], int] = {}
            texts = (f"{path}\n{text}" for path, text, article, _ in found if not article)
            for token in [*((_hash(p), True) for p in paths), *((_hash(t), False) for t in texts)]:
                counts[token] = counts.get(token, 0) + 1
            rows.append([{"token": t, "element": e, "times": n} for (t, e), n in counts.items()])
        yield pd.Series(rows, dtype=object)


def _templates(vectors: DataFrame, by: list[str]) -> DataFrame:
    """The tokens of the valid classes, from rows (token, element, vector, pages)."""
    classes = vectors.groupBy(*by, "vector", "pages").agg(F.bool_or("element").alias("valid"))
    classes = classes.where(F.col("valid") & (F.col("pages") >= LEAST_PAGES))
    # Rare classes go before any tokens are gathered, as every host adds some of its own.
    most = classes.groupBy(*by).agg(F.max("pages").alias("most"))
    classes = (classes.join(most, by) if by else classes.crossJoin(most)).where("2 * pages >= most").drop("valid", "most")
    return vectors.join(classes, [*by, "vector", "pages"]).groupBy(*by).agg(F.collect_list("token").alias("template"))


def host_templates(pages: DataFrame, host: str, html: str = "html") -> tuple[DataFrame, DataFrame]:
    """(host, template) for every host with enough pages, and one row (template) for all pages.

    A token's occurrences on all pages are folded into one number, so classes are found by
    grouping equal numbers, however many pages a host has.
    """
    tokens = F.pandas_udf(_tokens, "array<struct<token:bigint,element:boolean,times:int>>")
    rows = pages.select(F.col(host).alias("host"), F.xxhash64(html).alias("page"), F.explode(tokens(html)).alias("t"))
    vector, number = F.bit_xor(F.xxhash64("page", "t.times")).alias("vector"), F.count(F.lit(1)).alias("pages")
    vectors = rows.groupBy("host", "t.token", "t.element").agg(vector, number)
    # Texts of one page belong to no template, but every text outside articles is counted first.
    vectors = vectors.checkpoint()
    everywhere = vectors.groupBy("token", "element").agg(F.bit_xor("vector").alias("vector"), F.sum("pages").alias("pages"))
    return _templates(vectors, ["host"]), _templates(everywhere, [])


def article(html: str | None, template: frozenset[int]) -> str:
    """The text in the page's slots, without what the template repeats or what surrounds an article."""
    found, _ = blocks(html or "")
    inside = [text for _, text, own, around in found if own and not around and _hash(own) in template]
    if inside:
        return " ".join(inside)
    return " ".join(text for path, text, _, around in found if not around and _hash(f"{path}\n{text}") not in template)


def _extract(pages: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for html, templates in pages:
        yield pd.Series([article(h, frozenset(() if t is None else t)) for h, t in zip(html, templates)], dtype=object)


def extract_articles(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text, n_chars) for every row; the text is empty for a null or empty page.

    Character references are decoded, white space inside a block is one space, and blocks are
    joined by one space.  Pages without a host share a template, like those of any host.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))
    own = pages.select(F.col(key), F.col(url), F.col(html).alias("html"), host.alias("host"))
    by_host, of_all = host_templates(own, "host")
    # A host's pages are dealt to several tasks, each with a copy of the template.
    own = own.withColumn("part", F.pmod(F.xxhash64("html"), F.lit(HOST_PARTS)).cast("int"))
    by_host = by_host.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    joined = own.join(by_host, ["host", "part"], "left").withColumn("template", F.coalesce("template", of_all.scalar()))
    text = F.pandas_udf(_extract, "string")("html", "template")
    return joined.select(key, url, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_report(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page."""
    return extract_articles(spark.read.parquet(f"{root}/pages.parquet"))
