"""Allow or block web pages by their address.

Rules for hosts and paths decide first.  Every other address is judged by a logistic regression
over hashed character n-grams of its host and path, fitted on a small table of labelled
addresses.  The weights have a fixed number, and scoring is one expression per row.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules as (verdict, host, path): a rule fits the host and all its subdomains, and the paths
#: that start with its own.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
NGRAMS = (3, 4)
BUCKETS = 4096
#: Penalty on large weights, and the score from which an address is blocked.
PENALTY, BLOCK_FROM = 0.01, 0.5

#: Made-up addresses that show the two kinds: traps for clicks and sales, and ordinary sites.
BLOCKED = [
    "http://cheap-pills.test/buy-now", "http://best-casino-bonus.test/free-spins", "http://spam-farm.test/offer",
    "http://free-money.test/win-cash", "http://hot-singles.test/xxx", "http://payday-loans.test/instant-cash",
    "http://discount-pharmacy.test/cheap-viagra", "http://slots-jackpot.test/casino", "http://click-farm.test/traffic",
    "http://replica-watches.test/cheap", "http://adult-video.test/porn", "http://link-farm.test/seo-spam",
    "http://miracle-diet.test/pills-offer", "http://poker-bonus.test/bet-now", "http://crack-keygen.test/free-download",
    "http://lottery-winner.test/claim-prize",
]
ALLOWED = [
    "http://library.test/catalogue/history", "http://university.test/research/physics", "http://blog.gardening.test/roses",
    "http://news.test/2024/elections", "http://museum.test/visit/opening-hours", "http://www.cityhall.test/services",
    "http://docs.python.test/tutorial", "http://weather.test/forecast/today", "http://recipes.test/bread/sourdough",
    "http://m.travel.test/guide/lisbon", "http://school.test/timetable", "http://science.test/articles/climate",
    "http://blog.books.test/reviews", "http://www.hospital.test/departments", "http://forum.cycling.test/thread/12",
    "http://encyclopedia.test/wiki/mathematics",
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host (A-Z) and the path; both empty without a scheme or for a null."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    path = F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; null where none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, own_host, own_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(own_path)
        name, verdict = F.when(fits, own_host + own_path).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _with_buckets(addresses: DataFrame) -> DataFrame:
    """Adds the distinct hash buckets of the character n-grams of columns host and path."""
    letters = F.split(F.concat(F.lit("^"), "host", F.lower("path"), F.lit("$")), "")

    def grams(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("letters") - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.slice("letters", i, n)), F.lit(BUCKETS)).cast("int"))

    # The letters are a column of their own so that they are cut once per row, not per n-gram.
    return addresses.withColumn("letters", letters).withColumn("buckets", F.array_distinct(F.concat(*map(grams, NGRAMS)))).drop("letters")


def _features(buckets: Column) -> Column:
    """One value per bucket, scaled so that long addresses weigh no more than short ones."""
    places = F.sequence(F.lit(0), F.lit(BUCKETS - 1))
    return F.transform(places, lambda i: F.array_contains(buckets, i).cast("double") / F.sqrt(F.size(buckets)))


def fit(labelled: DataFrame) -> list[float]:
    """The weight of every bucket and, last, the constant, from a table (url, blocked 0 or 1).

    Rows with a null are left out.  Without labelled rows of both kinds there is nothing to
    learn, and the weights block nothing.
    """
    rows = labelled.where("url is not null and blocked is not null")
    if rows.select("blocked").distinct().count() < 2:
        return [0.0] * BUCKETS + [-1.0]
    host, path = host_and_path(F.col("url"))
    rows = _with_buckets(rows.select("blocked", host.alias("host"), path.alias("path")))
    examples = rows.select(array_to_vector(_features(F.col("buckets"))).alias("features"), F.col("blocked").cast("double").alias("label"))
    model = LogisticRegression(regParam=PENALTY, standardization=False).fit(examples)
    return [*map(float, model.coefficients), float(model.intercept)]


def judge_urls(
    pages: DataFrame, weights: list[float], rules: list[tuple[str, str, str]] = RULES, key: str = "page_id", url: str = "url"
) -> DataFrame:
    """(key, host, path, rule, score, verdict) for every row; rows are judged each for itself.

    An address without a host is judged by its empty host and path like any other.
    """
    fitted = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    host, path = host_and_path(F.col(url))
    parts = _with_buckets(pages.select(F.col(key), host.alias("host"), path.alias("path")))
    total = F.aggregate("buckets", F.lit(0.0), lambda s, b: s + F.get(fitted, b))
    score = 1 / (1 + F.exp(-(total / F.sqrt(F.size("buckets")) + F.lit(weights[-1]))))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_score = F.when(F.col("score") >= BLOCK_FROM, "block").otherwise("allow")
    return parts.withColumn("score", score).select(
        key, "host", "path", rule.alias("rule"), F.coalesce(verdict, by_score).alias("verdict"), "score"
    )


def url_report(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's address."""
    labelled = spark.createDataFrame([(u, 1) for u in BLOCKED] + [(u, 0) for u in ALLOWED], "url string, blocked int")
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), fit(labelled))
