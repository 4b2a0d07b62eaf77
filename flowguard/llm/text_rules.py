"""Quality rules: base limits, then robust multivariate outliers per language and source.

Every text gives a vector of transformed statistics. For each group, a minimum
covariance determinant estimate is found by concentration steps: the mean and covariance of
the half of the texts nearest to the last estimate, again and again. They run from several
starts, and the estimate with the smallest determinant stays, so that it withstands almost
half of a group being poor. Texts far from their group's estimate, by Mahalanobis distance,
are rejected. All of it is built-in column expressions and aggregates; no step gathers a
group in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

SPACES = " \t\n\u000b\f\r"
GAP = r"[\x20\x09-\x0D]+"
#: Standard deviations, in transformed units, that every group is granted at least: a repeated line is common.
FLOORS = {"length": 0.1, "signs": 0.07, "lines": 0.2, "repeats": 0.2, "capitals": 0.1}
STATISTICS = list(FLOORS)
#: Points of each statistic's distribution that the starts are read from: 0, 1/40, ..., 1.
POINTS = 40


def chi_square_share(value: float, degrees: int) -> float:
    """Share of the chi-square distribution below ``value``, for odd ``degrees`` of freedom."""
    share, term = math.erf(math.sqrt(value / 2)), math.sqrt(2 * value / math.pi) * math.exp(-value / 2)
    for k in range(3, degrees + 1, 2):
        share, term = share - term, term * value / k
    return share


def chi_square_quantile(share: float) -> float:
    """Squared distance within which ``share`` of a normal sample of the statistics lies."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, len(STATISTICS)) < share else (low, middle)
    return high


def _widening(share: float) -> float:
    """Covariance of a normal sample over that of the ``share`` of it nearest to the centre."""
    return share / chi_square_share(chi_square_quantile(share), len(STATISTICS) + 2)


def word_array(text: Column) -> Column:
    """Runs of characters other than ASCII white space; empty for NULL."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, GAP))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every whole text.

    n_words; word_chars: characters in words; n_symbols: characters of ``#*$%&|<>``;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words
    inside three-word windows that occur more than once; n_lines: lines with a word;
    n_capitals: capital letters. A NULL text has none of them.
    """
    def window_key(word: Column, at: Column) -> Column:
        return F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2))

    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id", "lang", "source", word_array(F.col("text")).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
    ).select(
        "doc_id", "lang", "source", "n_symbols", "n_capitals", F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") > 3, F.slice(F.transform("words", window_key), F.lit(1), F.size("words") - 2))
        .otherwise(F.array().cast("array<bigint>")).alias("windows"))
    order = F.sort_array(F.transform("windows", lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
    sorted_windows = counted.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), order)).drop("windows")
    again = F.filter("ordered", lambda x, i: F.coalesce(
        (x["key"] == F.get("ordered", i - 1)["key"]) | (x["key"] == F.get("ordered", i + 1)["key"]),
        x["key"] == F.get("ordered", i + 1)["key"], x["key"] == F.get("ordered", i - 1)["key"], F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(
        again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_capitals"]
    return sorted_windows.select(
        "doc_id", "lang", "source", *[F.col(c).cast("bigint").alias(c) for c in longs],
        F.when(F.col("ordered").isNull(), 0).otherwise(F.size(covered)).cast("bigint").alias("n_repeat_words"))


def _vector() -> dict[str, Column]:
    """The transformed statistics; each grows slowly, so that long tails shrink."""
    def root(part: str, whole: str) -> Column:
        return F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))

    return {"length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
            "signs": root("n_symbols", "word_chars"), "lines": root("n_dup_lines", "n_lines"),
            "repeats": root("n_repeat_words", "n_words"), "capitals": root("n_capitals", "word_chars")}


def _distance(table: DataFrame) -> DataFrame:
    """``table`` with the squared Mahalanobis distance, from mean_* and the factor l_i_j."""
    total = F.lit(0.0)
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"mean_{name}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        table = table.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
        total = total + F.col(f"z_{i}") * F.col(f"z_{i}")
    return table.withColumn("distance", total).drop(*[f"z_{i}" for i in range(len(STATISTICS))])


def _factored(estimate: DataFrame) -> DataFrame:
    """Cholesky factor l_i_j of each group's covariance c_i_j, with a diagonal of at least the floors."""
    for i, name in enumerate(STATISTICS):
        for j in range(i + 1):
            rest = F.coalesce(F.col(f"c_{i}_{j}"), F.lit(0.0))
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(FLOORS[name] ** 2))) if i == j else rest / F.col(f"l_{j}_{j}")
            estimate = estimate.withColumn(f"l_{i}_{j}", value)
    return estimate.drop(*[f"c_{i}_{j}" for i in range(len(STATISTICS)) for j in range(i + 1)])


def _starts(rows: DataFrame, folder: str) -> DataFrame:
    """Four first estimates of each pool, all with the spread of each statistic's shortest half.

    Their centres are the middle of that half, the median and both quartiles.
    """
    half = POINTS // 2
    points = rows.groupBy("pool").agg(*[
        F.percentile_approx(c, [i / POINTS for i in range(POINTS + 1)], 10_000).alias(c) for c in STATISTICS])
    points.write.parquet(f"{folder}/points")

    def shortest_half(c: str) -> Column:
        return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(half)), lambda i: F.struct(
            (F.get(c, i + half) - F.get(c, i)).alias("width"), ((F.get(c, i + half) + F.get(c, i)) / 2).alias("middle"))))

    rows.sparkSession.read.parquet(f"{folder}/points").select(
        "pool", *STATISTICS, *[shortest_half(c).alias(f"half_{c}") for c in STATISTICS]).write.parquet(f"{folder}/halves")
    shortest = rows.sparkSession.read.parquet(f"{folder}/halves")
    centres = [[F.col(f"half_{c}.middle") for c in STATISTICS],
               *[[F.col(c)[at] for c in STATISTICS] for at in (half, half // 2, half + half // 2)]]
    return shortest.select(
        "pool", *[F.pow(F.col(f"half_{c}.width") / 1.349, 2).alias(f"c_{i}_{i}") for i, c in enumerate(STATISTICS)],
        *[F.lit(0.0).alias(f"c_{i}_{j}") for i in range(len(STATISTICS)) for j in range(i)],
        F.inline(F.array(*[F.struct(F.lit(start).alias("start"), *[
            x.alias(f"mean_{c}") for c, x in zip(STATISTICS, centre)]) for start, centre in enumerate(centres)])))


def _moments(near: DataFrame, share: float) -> DataFrame:
    """Mean and covariance of each estimate's nearest texts, which are ``share`` of a normal sample."""
    return near.groupBy("pool", "start").agg(*[F.avg(c).alias(f"mean_{c}") for c in STATISTICS], *[
        (F.covar_samp(a, b) * _widening(share)).alias(f"c_{i}_{j}")
        for i, a in enumerate(STATISTICS) for j, b in enumerate(STATISTICS[:i + 1])])


def _pools(counted: DataFrame, key: Column, least_rows: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """The pool that judges each source_group, and the source_groups whose texts make up each pool."""
    spark = counted.sparkSession
    language = F.xxhash64(F.col("lang"), F.col("lang").isNull(), F.lit("language"))
    rest = F.xxhash64(F.col("lang"), F.col("lang").isNull(), F.lit("small sources"))
    counted.filter("NOT base_failed").groupBy("lang", "source").agg(F.count("*").alias("n")).select(
        key.alias("source_group"), language.alias("language"), "n",
        F.when(F.col("n") >= least_rows, key).otherwise(rest).alias("own")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    own = sizes.groupBy("own").agg(F.sum("n").alias("own_n"))
    languages = sizes.groupBy("language").agg(F.sum("n").alias("language_n"))
    everything = F.lit(0).cast("bigint")
    sizes.join(own, "own").join(languages, "language").select(
        "source_group", "own", "language", F.when(F.col("own_n") >= least_rows, F.col("own")).when(
            F.col("language_n") >= least_rows, F.col("language")).otherwise(everything).alias("pool"),
    ).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    members = groups.select("source_group", F.explode(F.array("own", "language", everything)).alias("pool")).join(
        groups.select("pool").distinct(), "pool", "left_semi")
    return groups.select("source_group", "pool"), members


def judge_texts(docs: DataFrame, folder: str, core: float = 0.5, steps: int = 4, quantile: float = 0.999,
                least_rows: int = 50) -> DataFrame:
    """doc_id, the counts of ``text_statistics``, base_failed, distance and kept for every row.

    ``docs`` needs doc_id, text, lang and source; other columns are ignored.
    base_failed: fewer than 50 words, or more than half of them in repeated windows.
    The others of a (lang, source) form a group, NULL counting as a value of its own;
    groups with fewer than ``least_rows`` texts are joined within their language. What is
    still smaller is judged by the estimate of its whole language, or by that of all
    documents if the language has too few texts as well. distance is the squared Mahalanobis
    distance; a text is rejected beyond the ``quantile`` of the chi-square distribution, which
    a normal sample exceeds in one of a thousand texts. ``core`` is the share of a group
    that the estimate rests on, ``steps`` the number of concentration steps from each
    start; the texts within the 97.5% quantile of the best one give the final estimate.
    Tables are written under ``folder``.
    """
    spark = docs.sparkSession
    counted = text_statistics(docs).withColumn("base_failed", (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    counted.write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    key = F.xxhash64(F.struct("lang", "source"), F.col("lang").isNull(), F.col("source").isNull())
    groups, members = _pools(counted, key, least_rows, folder)
    counted.filter("NOT base_failed").select(
        key.alias("source_group"), *[v.alias(k) for k, v in _vector().items()]).join(
        members, "source_group").drop("source_group").write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    spread = _starts(rows, folder)
    for step in range(steps):
        _factored(spread).write.parquet(f"{folder}/estimate-{step}")
        measured = _distance(rows.join(spark.read.parquet(f"{folder}/estimate-{step}"), "pool")).select(
            "pool", "start", "distance", *STATISTICS)
        measured.groupBy("pool", "start").agg(F.percentile_approx("distance", core, 10_000).alias("cut")).write.parquet(
            f"{folder}/cut-{step}")
        spread = _moments(measured.join(spark.read.parquet(f"{folder}/cut-{step}"), ["pool", "start"]).filter(
            "distance <= cut"), core)
    size = sum((F.log(f"l_{i}_{i}") for i in range(len(STATISTICS))), F.lit(0.0))
    found = _factored(spread)
    found.groupBy("pool").agg(F.min_by(F.struct(*[c for c in found.columns if c != "pool"]), F.struct(
        size, "start")).alias("best")).select("pool", "best.*").write.parquet(f"{folder}/best")
    near = _distance(rows.join(spark.read.parquet(f"{folder}/best"), "pool")).filter(
        F.col("distance") <= chi_square_quantile(0.975))
    _factored(_moments(near, 0.975)).write.parquet(f"{folder}/estimate")
    judges = groups.join(spark.read.parquet(f"{folder}/estimate"), "pool")
    judged = _distance(counted.withColumn("source_group", key).join(judges, "source_group", "left").withColumns(
        _vector())).withColumn("distance", F.when(~F.col("base_failed"), F.col("distance")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= chi_square_quantile(quantile))).alias("kept"))


def keep_good_texts(docs: DataFrame, folder: str, **options) -> DataFrame:
    """The documents that ``judge_texts`` keeps, with all columns.

    Rows that share a doc_id go together if one of them is rejected; rows without doc_id stay.
    """
    judge_texts(docs, folder, **options).filter("NOT kept").select("doc_id").distinct().write.parquet(
        f"{folder}/rejected")
    return docs.join(docs.sparkSession.read.parquet(f"{folder}/rejected"), "doc_id", "left_anti").select(docs.columns)
