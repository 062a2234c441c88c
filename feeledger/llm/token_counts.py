"""Token counts of whole texts under a SentencePiece BPE model, mostly by table lookup.

Which vocabulary strings encode, alone, as one token is worked out once from the model.  Texts
are cut where no merge can reach across, so a piece of text that is such a string counts one,
and only the other pieces are merged by the model.  The sum is exactly what the library gives
for the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside the vocabulary
#: Merged pieces that a worker remembers before it starts anew.
REMEMBERED = 400_000


#: Texts are cut before spaces and around line breaks.
PIECE = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")


def _merged(model: sentencepiece.SentencePieceProcessor, pieces: list[str]) -> list[int]:
    """Tokens of each piece.  The model puts a space in front of a text, so a piece that has one
    gives it up (a lone space is one token), and any other follows a line break and is counted
    less these two tokens."""
    leading = [p[0] == SPACE for p in pieces]
    encoded = model.encode([p[1:] if a else "\n" + p for p, a in zip(pieces, leading)], num_threads=1)
    return [max(1, len(ids)) if a else len(ids) - 2 for ids, a in zip(encoded, leading)]


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> frozenset[str]:
    """Vocabulary strings that encode as one token on their own.

    Raises ValueError where a vocabulary string would be cut, for then a merge could reach over
    a cut and pieces could not be counted apart.
    """
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    if not all(PIECE.fullmatch(p) for p in pieces):
        raise ValueError("this vocabulary has strings that reach over words")
    return frozenset(p for p, n in zip(pieces, _merged(model, pieces)) if n == 1)


def _count(texts: Iterator[pd.Series], model_bytes: bytes, whole: frozenset[str]) -> Iterator[pd.Series]:
    model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    known = dict.fromkeys(whole, 1)
    for batch in texts:
        counts = []
        for text in batch:
            normal = model.normalize(text) if text else ""
            pieces = PIECE.findall(normal)
            if unseen := list(set(pieces).difference(known)):
                if len(known) > REMEMBERED:
                    known = dict.fromkeys(whole, 1)
                    unseen = list(set(pieces).difference(known))
                known.update(zip(unseen, _merged(model, unseen)))
            counts.append(normal.count("\n") + sum(map(known.__getitem__, pieces)))
        yield pd.Series(counts, dtype="int64")


def token_count(text: Column, model_path: str) -> Column:
    """Tokens of ``text`` without begin, end or added special tokens; null and empty texts have 0."""
    with open(model_path, "rb") as file:
        model_bytes = file.read()
    whole = whole_tokens(sentencepiece.SentencePieceProcessor(model_proto=model_bytes))

    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _count(texts, model_bytes, whole)

    return F.pandas_udf(count, "long")(text)


def count_tokens(docs: DataFrame, model_path: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, UTF-8 bytes, tokens and whether the tokens exceed ``limit``.

    Repeated rows are counted each for itself; further columns are not read.
    """
    counted = docs.select(
        F.col(key),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text), model_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and which do not fit a context of 4096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), model, limit=4096)
