"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every distinct set of word shingles gets a signature.  The signatures are sorted in several
orders, each reading them from another position, so similar documents come to stand close
together in some of them.  In each order, documents with a long common prefix form a region;
where a region is crowded the prefix is taken deeper, as far as its size demands.  The closest
neighbours within a region are compared on their full sets first.  Where the links found so far do
not connect all that may be linked, these documents of a region are brought together and compared
at once, so a document is read once for each order and not for each neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm.components import components
from feeledger.llm.shingles import common_sizes, linked, shingle_set
from feeledger.sources.store import fresh_dir

PERCENT = 75
HASHES, ORDERS = 160, 16
#: A region has at least this common prefix, and a longer one while it holds more documents.
LEAST_PREFIX, REGION = 3, 400
#: Signatures of linked documents agree at least this much (but for less than one in ten thousand
#: pairs that barely reach 75%), and signatures that agree as much as the second belong to linked documents.
POSSIBLE, CERTAIN = 0.61, 0.90

_random = np.random.default_rng(77)
_FACTORS = _random.integers(0, 2**64, HASHES, "uint64") | np.uint64(1)


def signature(hashes: np.ndarray) -> bytes:
    """One byte of each of HASHES minima of the set under different hash functions."""
    least = np.full(HASHES, 2**64 - 1, "uint64")
    for start in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[start : start + 4096, None] * _FACTORS).min(0))
    return ((least * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(56)).astype("uint8").tobytes()


def _sketch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        sets = [shingle_set(t) for t in batch]
        yield pd.DataFrame(
            {
                "n": [len(s) for s in sets],
                # Equal sets have equal sums; two sums keep different sets apart.
                "low": [int(s.sum(dtype="uint64").astype("int64")) for s in sets],
                "high": [int((s * s).sum(dtype="uint64").astype("int64")) for s in sets],
                "signature": [signature(s) if len(s) else b"" for s in sets],
            }
        )


def _regions(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of sorted signatures to compare, each with as short a common prefix as fits."""
    differ = keys[1:] != keys[:-1]
    common = np.where(differ.any(1), differ.argmax(1), keys.shape[1])
    waiting = [(0, len(keys), LEAST_PREFIX)]
    while waiting:
        low, high, depth = waiting.pop()
        cuts = np.flatnonzero(common[low : high - 1] < depth) + low + 1
        for a, b in zip([low, *cuts.tolist()], [*cuts.tolist(), high]):
            if b - a <= REGION:
                if b - a > 1:
                    yield a, b
            elif depth < keys.shape[1]:
                waiting.append((a, b, depth + 1))
            else:  # equal signatures: a chain of ranges that share one document links them all
                yield from ((i, min(i + REGION, b)) for i in range(a, b - 1, REGION - 1))


def _agreements(signatures: np.ndarray) -> np.ndarray:
    """How many minima each two signatures of a region have in common."""
    return np.stack([(signatures == s).sum(1) for s in signatures])


def _closest(signatures: np.ndarray) -> Iterator[tuple[int, int]]:
    """Each document's closest neighbour in one region, and the pairs that are certainly linked.

    The most alike come first; documents that certain links already connect need no comparison.
    """
    alike = _agreements(signatures)
    first, second = np.nonzero(np.triu(alike >= POSSIBLE * HASHES, 1))
    agreed = alike[first, second]
    same = list(range(len(signatures)))
    met = [False] * len(signatures)

    def root(i: int) -> int:
        while same[i] != i:
            same[i] = i = same[same[i]]
        return i

    for k in np.argsort(-agreed, kind="stable").tolist():
        a, b = int(first[k]), int(second[k])
        if (x := root(a)) != (y := root(b)):
            certain = agreed[k] >= CERTAIN * HASHES
            if certain or not (met[a] and met[b]):
                yield a, b
            met[a] = met[b] = True
            if certain:
                same[x] = y


def _least_reachable(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the least row that links lead to."""
    least = np.arange(len(near))
    while True:
        further = np.minimum(least, np.where(near, least, len(near)).min(1))
        further = further[further]
        if (further == least).all():
            return least
        least = further


def _in_regions(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, groups and signatures of each region of one range partition."""
    rows = pd.concat(list(batches), ignore_index=True)
    for _, own in rows.groupby("order", sort=False):
        keys = np.frombuffer(b"".join(own["key"]), "uint8").reshape(-1, HASHES)
        ids, groups = own["id"].to_numpy(), own["group"].to_numpy()
        for low, high in _regions(keys):
            yield ids[low:high], groups[low:high], keys[low:high]


def _closest_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for ids, _, signatures in _in_regions(batches):
        if found := list(_closest(signatures)):
            first, second = (ids[np.array(end)] for end in zip(*found))
            yield pd.DataFrame({"a": np.minimum(first, second), "b": np.maximum(first, second)})


def _crowds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(crowd, id): documents of a region that are possibly linked across groups, to be compared together.

    A crowd is named by its members, so one that several orders find is compared once.
    """
    for ids, groups, signatures in _in_regions(batches):
        near = (_agreements(signatures) >= POSSIBLE * HASHES) & (groups[:, None] != groups)
        if near.any():
            least = _least_reachable(near)
            members = [np.unique(ids[least == i]) for i in np.unique(least[near.any(1)])]
            names = [hash(tuple(m.tolist())) for m in members]
            yield pd.DataFrame({"crowd": np.repeat(names, [len(m) for m in members]), "id": np.concatenate(members)})


def _by_order(sets: DataFrame) -> DataFrame:
    """Rows (id, group, signature) sorted in each of the orders."""
    step = HASHES // ORDERS
    turned = [
        F.struct(F.lit(i).alias("order"), F.expr(f"substring(signature, {i * step + 1}) || substring(signature, 1, {i * step})").alias("key"))
        for i in range(ORDERS)
    ]
    rows = sets.select("id", "group", F.explode(F.array(*turned)).alias("k")).select("id", "group", "k.*")
    return rows.repartitionByRange("order", "key", "id").sortWithinPartitions("order", "key", "id")


def _confirm(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for first, second in pairs:
        yield pd.Series([linked(shingle_set(a), shingle_set(b), PERCENT) for a, b in zip(first, second)], dtype=bool)


def _crowd_links(crowd: pd.DataFrame) -> pd.DataFrame:
    """Each document of a crowd with the least place that links of full sets lead to."""
    sets = [shingle_set(t) for t in crowd["text"]]
    size, common = np.array([len(s) for s in sets]), common_sizes(sets)
    least = _least_reachable((common > 0) & (100 * common >= PERCENT * (size[:, None] + size - common)))
    ids = crowd["id"].to_numpy()
    return pd.DataFrame({"a": ids[least], "b": ids})[least != np.arange(len(ids))]


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``docs``.

    Documents are linked when their sets of five-word shingles share at least 75% of their union;
    component_id is the least key that links lead to, and kept marks that document.  Null and
    empty texts are linked with nothing.  Keys are whole numbers; rows that repeat a key and text
    get the same answer each.
    """
    sketch = F.pandas_udf(_sketch, "n long, low long, high long, signature binary")
    sketched = docs.select(F.col(key).cast("long").alias("id"), sketch(text).alias("s")).select("id", "s.*").checkpoint()
    same_set = sketched.where("n > 0").groupBy("n", "low", "high").agg(F.min("id").alias("first"), F.min("signature").alias("signature"))
    same_set = same_set.checkpoint()

    sets = same_set.select(F.col("first").alias("id"), F.col("first").alias("group"), "signature")
    pairs = _by_order(sets).mapInPandas(_closest_pairs, "a long, b long").distinct().checkpoint()
    # A document without a possible neighbour is in no pair, and needs no second look.
    alike = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(alike, "id", "left_semi")
    texts.dropDuplicates(["id"]).write.parquet(folder := fresh_dir(docs.sparkSession, "compared-texts"))
    texts = docs.sparkSession.read.schema(texts.schema).parquet(folder)

    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    near = components(both.where(F.pandas_udf(_confirm, "boolean")("text_a", "text_b")).select("a", "b")).checkpoint()
    group_of = near.select(F.col("node").alias("id"), F.col("component").alias("group"))
    rest = sets.drop("group").join(alike, "id", "left_semi").join(group_of, "id", "left").withColumn("group", F.coalesce("group", "id"))
    crowds = _by_order(rest).mapInPandas(_crowds, "crowd long, id long").distinct().checkpoint()
    apart = crowds.join(texts, "id").groupBy("crowd").applyInPandas(_crowd_links, "a long, b long")
    for end in ("a", "b"):
        own = group_of.select(F.col("id").alias(end), F.col("group").alias("own"))
        apart = apart.join(own, end, "left").withColumn(end, F.coalesce("own", end)).drop("own")
    far = components(apart.select("a", "b"))
    group = F.coalesce(near["component"], "first")
    found = same_set.join(near, F.col("first") == near["node"], "left").select("n", "low", "high", "first", group.alias("group"))
    groups = found.join(far, F.col("group") == far["node"], "left").select(
        "n", "low", "high", F.coalesce(far["component"], "group").alias("component")
    )
    found = sketched.join(groups, ["n", "low", "high"], "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
