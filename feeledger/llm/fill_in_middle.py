"""Rearrange documents for training a model to fill in a missing middle.

A document is a piece table: a list of descriptors, each a range of a buffer that never changes.
One buffer is the text, the other holds the sentinels.  Cutting splits a descriptor, an
arrangement orders the parts and puts a sentinel before each, and reading back cuts the written
text at its sentinels and puts the parts in their first order again.  Digests are taken over the
descriptors in turn, so no second copy of a text is made for them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm.columns import free_name


class Piece(NamedTuple):
    buffer: str
    start: int
    end: int


SENTINELS = "<P><S><M>"
PARTS = {"prefix": Piece(SENTINELS, 0, 3), "middle": Piece(SENTINELS, 6, 9), "suffix": Piece(SENTINELS, 3, 6)}
#: The order in which each form writes the parts; a plain text has no parts.
FORMS = {"plain": (), "psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
#: Of a hundred documents this many are rearranged, and of a hundred of those this many start with the suffix.
REARRANGED_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
#: Code points that are encoded at once for a digest.
BLOCK = 1 << 16

WRITTEN = "text string, sha256 string"


def cut(piece: Piece, *at: int) -> list[Piece]:
    """The piece split after the given numbers of code points."""
    return [Piece(piece.buffer, a, b) for a, b in pairwise([piece.start, *(piece.start + i for i in at), piece.end])]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each after its sentinel."""
    own = dict(zip(PARTS, parts))
    return [piece for name in FORMS[form] for piece in (PARTS[name], own[name])] or parts


def parts_of(output: str, form: str) -> list[Piece]:
    """The parts of a written text in the order of the document that it came from."""
    at, starts = 0, []
    for name in FORMS[form]:
        buffer, start, end = PARTS[name]
        at = output.index(buffer[start:end], at)
        starts.append(at)
    ranges = pairwise([*starts, len(output)])
    own = {name: Piece(output, a + len("<P>"), b) for name, (a, b) in zip(FORMS[form], ranges)}
    return [own[name] for name in PARTS] if own else [Piece(output, 0, len(output))]


def written(pieces: list[Piece]) -> tuple[str, str]:
    """The text that the pieces describe, and its SHA-256."""
    digest = hashlib.sha256()
    for buffer, start, end in pieces:
        for at in range(start, end, BLOCK):
            digest.update(buffer[at : min(at + BLOCK, end)].encode())
    return "".join(buffer[start:end] for buffer, start, end in pieces), digest.hexdigest()


def _rearrange(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            written([Piece(text, 0, len(text))] if form == "plain" else arrange(cut(Piece(text, 0, len(text)), a, b), form))
            for text, form, a, b in zip(*batch)
        ]
        yield pd.DataFrame(rows, columns=["text", "sha256"])


def _restore(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([written(parts_of(*row)) for row in zip(*batch)], columns=["text", "sha256"])


def restored(output: Column, form: Column) -> Column:
    """The document that a written text came from, as a struct of text and sha256."""
    return F.pandas_udf(_restore, WRITTEN)(output, form)


def rearrange(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> tuple[DataFrame, str]:
    """``docs`` with one struct column for the rearranged text; also returns its name.

    Its fields are n (code points of the text), form (plain, psm or spm), prefix_chars and
    middle_chars (null if plain) and output (a struct of text and sha256).  The cuts and the form
    follow from the seed and the key, so a second run gives the same and rows that repeat a key
    and text are written alike.  Null and empty texts stay plain and empty, and so does a text
    that holds a sentinel, as it could not be read back.  A null key counts as an empty one.
    """
    name = free_name(docs, "rearranged")
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = F.transform(F.array(*map(F.lit, (1, 9, 17, 25))), lambda at: F.conv(F.substr(digest, at, F.lit(8)), 16, 10).cast("long"))
    drawn = docs.withColumn(name, F.struct(whole.alias("text"), F.length(whole).cast("long").alias("n"), draws.alias("draws")))

    n, draw = F.col(name)["n"], lambda i: F.get(F.col(name)["draws"], F.lit(i))
    ends = [draw(i) % (n + 1) for i in (0, 1)]
    plain = (n == 0) | F.col(name)["text"].rlike("<[PSM]>") | (draw(2) % 100 >= REARRANGED_PERCENT)
    form = F.when(plain, "plain").when(draw(3) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    drawn = drawn.withColumn(
        name, F.struct(F.col(name)["text"].alias("text"), n.alias("n"), form.alias("form"), F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
    )

    own = F.col(name)
    output = F.pandas_udf(_rearrange, WRITTEN)(own["text"], own["form"], own["a"], own["b"])
    cuts = [F.when(own["form"] != "plain", c) for c in (own["a"], own["b"] - own["a"])]
    fields = [own["n"].alias("n"), own["form"].alias("form"), cuts[0].alias("prefix_chars"), cuts[1].alias("middle_chars")]
    return drawn.withColumn(name, F.struct(*fields, output.alias("output"))), name


#: The same digests, worked out with string functions alone.
MIDDLE_DIGESTS_SQL = """
WITH hashed AS (
  SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n, sha256('1:' || doc_id) AS h FROM documents
), drawn AS (
  SELECT *, ('0x' || h[1:8])::BIGINT % (n + 1) AS x, ('0x' || h[9:16])::BIGINT % (n + 1) AS y,
    ('0x' || h[17:24])::BIGINT % 100 AS turned, ('0x' || h[25:32])::BIGINT % 100 AS first
  FROM hashed
), formed AS (
  SELECT doc_id, text, n, least(x, y) AS a, greatest(x, y) AS b,
    CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR turned >= 90 THEN 'plain' WHEN first < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM drawn
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN a END AS prefix_chars, CASE WHEN form <> 'plain' THEN b - a END AS middle_chars,
  sha256(CASE form WHEN 'plain' THEN text
    WHEN 'psm' THEN '<P>' || substr(text, 1, a) || '<S>' || substr(text, b + 1) || '<M>' || substr(text, a + 1, b - a)
    ELSE '<S>' || substr(text, b + 1) || '<P>' || substr(text, 1, a) || '<M>' || substr(text, a + 1, b - a) END) AS output_sha256,
  sha256(text) AS restored_sha256
FROM formed
"""


def middle_report(spark: SparkSession, root: str) -> DataFrame:
    """How every document was cut, with digests of what was written and of what it reads back to."""
    written_docs, r = rearrange(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    own = F.col(r)
    again = restored(own["output"]["text"], own["form"])["sha256"]
    fields = [own[c].alias(c) for c in ("n", "form", "prefix_chars", "middle_chars")]
    return written_docs.select("doc_id", *fields, own["output"]["sha256"].alias("output_sha256"), again.alias("restored_sha256"))
