"""URL filter: explicit rules first, then naive Bayes over the words of a host and path.

Host names often run words together. A unigram model splits them by the most probable
segmentation (Viterbi), and multinomial naive Bayes scores the words of host and path.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Verdict and pattern (host, then path) of each explicit rule.
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/")]
#: Words that name a category of unwanted hosts when they stand alone in a host name.
UNWANTED = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "malware", "phishing", "pills",
            "poker", "porn", "sex", "spam", "tracker", "viagra", "warez", "xxx")
LONGEST = 24
WORD = re.compile("[a-z]+|[0-9]+")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty for NULL or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(pattern, verdict) of the longest rule that fits, or NULL.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda x: (len(x[1]), x[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


@dataclass
class UrlModel:
    """Word frequencies for segmentation, and the weights of tokens for and against a URL.

    ``weights`` holds the log odds of frequent tokens over those of a token never seen,
    ``unseen``; the table at ``rare`` holds those of all other tokens (token, weight).
    """

    words: dict[str, int]
    weights: dict[str, float] = field(default_factory=dict)
    rare: str | None = None
    prior: float = -math.inf
    unseen: float = 0.0

    def __post_init__(self) -> None:
        self.total = sum(self.words.values()) + 1
        self.split = lru_cache(1 << 16)(self._split)

    def __reduce__(self):
        return UrlModel, (self.words, self.weights, self.rare, self.prior, self.unseen)

    def _split(self, name: str) -> tuple[str, ...]:
        """The most probable words that make up ``name``; unknown words cost more by length."""
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(max(
                (best[start][0] + (math.log(self.words[word] / self.total) if (word := name[start:end]) in self.words
                                   else math.log(0.1 / self.total) - 2.5 * (end - start)), start)
                for start in range(max(0, end - LONGEST), end)))
        out, end = [], len(name)
        while end:
            out.append(name[best[end][1]:end])
            end = best[end][1]
        return tuple(out[::-1])

    def tokens(self, host: str, path: str) -> list[str]:
        """Segmented words of the host, without its last label, and of the path; numbers are one token."""
        names = WORD.findall(host.rpartition(".")[0] or host)
        words = ["0" if name[0].isdigit() else part for name in names for part in (
            [name] if name[0].isdigit() else self.split(name))]
        return words + ["/0" if x[0].isdigit() else "/" + part for x in WORD.findall(path.lower())
                        for part in ([x] if x[0].isdigit() else self.split(x))]

    def unwanted(self, host: str, path: str) -> tuple[float, list[str]]:
        """Log odds that a URL is unwanted, as far as frequent tokens tell, and its other tokens."""
        tokens = self.tokens(host, path) if host else []
        odds = self.prior + self.unseen * len(tokens) + sum(self.weights.get(t, 0.0) for t in tokens)
        return odds if host else -math.inf, [t for t in tokens if t not in self.weights]


def _tokenized(shared):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("host", "path"))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([shared.value.tokens(h, p) for h, p in rows], pa.list_(pa.string())),
                 batch.column("unwanted"), batch.column("urls")], ["tokens", "unwanted", "urls"])
    return tokenize


def most_frequent(counts: DataFrame, limit: int) -> Column:
    """Condition for the rows of ``counts`` with the highest ``n``, ``limit`` at most.

    Counts that differ by about one percent stay or go together.
    """
    level = F.floor(F.log2("n") * 64)
    lowest, taken = None, 0
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).orderBy(F.desc("level")).collect():
        taken += row["rows"]
        if taken > limit:
            break
        lowest = row["level"]
    return F.lit(False) if lowest is None else level >= lowest


def train_url_model(pages: DataFrame, folder: str, unwanted: tuple[str, ...] = UNWANTED,
                    rating: Column | None = None, vocabulary: int = 50_000) -> UrlModel:
    """Learn words from all ``pages`` (url, html), and what sets unwanted URLs apart.

    ``rating`` is a condition on pages that holds for unwanted URLs; where it is NULL, the
    URL is no example. Without it, a URL is an example of the unwanted class if its host has
    one of the ``unwanted`` words between separators, of the wanted class otherwise; so the
    classifier finds the company these words keep, and finds them inside longer names.

    The most frequent words of URLs and pages, ``vocabulary`` at most, segment names. All
    tokens of all URLs count: the model carries the weights of the ``vocabulary`` most
    frequent ones, and a table under ``folder`` holds the rest.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col("url"))
    if rating is None:
        rating = F.arrays_overlap(F.split(host, "[^a-z]+"), F.array(*map(F.lit, unwanted)))
    urls = pages.select(host.alias("host"), F.regexp_replace(F.lower(path), "[0-9]+", "0").alias("path"),
                        rating.alias("unwanted"))
    texts = urls.select(F.concat_ws(" ", "host", "path").alias("text")).unionByName(
        pages.select(F.lower("html").alias("text")))
    (texts.select(F.explode(F.regexp_extract_all("text", F.lit(f"[a-z]{{2,{LONGEST}}}"), F.lit(0))).alias("word"))
     .groupBy("word").agg(F.count("*").alias("n")).write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    known = {x["word"]: x["n"] for x in words.filter(most_frequent(words, vocabulary)).collect()}
    for word in unwanted:
        known.setdefault(word, 1)
    shared = spark.sparkContext.broadcast(UrlModel(known))
    examples = urls.filter("host != '' AND unwanted IS NOT NULL").groupBy("host", "path", "unwanted").agg(
        F.count("*").alias("urls")).mapInArrow(_tokenized(shared), "tokens array<string>, unwanted boolean, urls bigint")
    tokens = examples.select(F.explode(F.concat(F.array(F.lit("")), "tokens")).alias("token"), "unwanted", "urls")
    tokens.groupBy("token").agg(
        F.sum(F.when(~F.col("unwanted"), F.col("urls")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("unwanted"), F.col("urls")).otherwise(0)).alias("bad"),
        F.sum("urls").alias("n")).write.parquet(f"{folder}/tokens")
    counts = spark.read.parquet(f"{folder}/tokens")
    weights = counts.filter("token != ''").select(
        "token", "n", (F.log(F.col("bad") + 1.0) - F.log(F.col("good") + 1.0)).alias("weight"))
    often = most_frequent(weights, vocabulary)
    weights.filter(~often).select("token", "weight").write.parquet(f"{folder}/rare")
    model = UrlModel(known, {x["token"]: x["weight"] for x in weights.filter(often).collect()}, f"{folder}/rare")
    sums = counts.groupBy((F.col("token") == "").alias("urls")).agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"), F.count("*").alias("rows")).collect()
    for row in sums:
        if not row["urls"]:
            model.unseen = math.log(row["good"] + row["rows"] + 1) - math.log(row["bad"] + row["rows"] + 1)
        elif row["good"] and row["bad"]:
            model.prior = math.log(row["bad"] / row["good"])
    return model


def _judged(shared):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.unwanted(h, p)
                     for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([odds for odds, _ in found], pa.float64()),
                 pa.array([others for _, others in found], pa.list_(pa.string()))],
                [*batch.schema.names, "log_odds", "others"])
    return judge


def judge_urls(pages: DataFrame, model: UrlModel, folder: str, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and log_odds for every row.

    ``pages`` needs page_id and url; other columns are ignored. The longest rule that fits
    decides; without one, URLs that are more likely unwanted are blocked. A URL that is
    NULL or has no ``://`` has an empty host and path and is allowed. log_odds is the
    classifier's score for all URLs with a host. An intermediate table is written under ``folder``.
    """
    spark = pages.sparkSession
    kind = pages.schema["page_id"].dataType.simpleString()
    host, path = split_url(F.col("url"))
    pages.select("page_id", host.alias("host"), path.alias("path")).mapInArrow(
        _judged(spark.sparkContext.broadcast(model)),
        f"page_id {kind}, host string, path string, log_odds double, others array<string>").write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    # Only URLs with rare tokens are joined, and those are rare themselves: no key is hot.
    unsure = judged.filter("size(others) > 0")
    rare = spark.read.schema("token string, weight double").parquet(model.rare) if model.rare else spark.createDataFrame(
        [], "token string, weight double")
    more = (unsure.select("host", "path", "others").distinct().select("host", "path", F.explode("others").alias("token"))
            .join(rare, "token").groupBy("host", "path").agg(F.sum("weight").alias("more")))
    scored = judged.filter("size(others) = 0").drop("others").unionByName(
        unsure.join(more, ["host", "path"], "left").select(
            "page_id", "host", "path", (F.col("log_odds") + F.coalesce("more", F.lit(0.0))).alias("log_odds")))
    ruled = scored.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    return ruled.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(
        "found.verdict", F.when(F.col("log_odds") > 0, "block").otherwise("allow")).alias("verdict"), "log_odds")
