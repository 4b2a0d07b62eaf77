"""Spelling variants: words one letter apart, found by walking a trie of all words as a relation.

The trie is a table of edges (node, letter, child). A frontier of states (word, letters
left, node, edits) starts half-way down each word and is joined with the edges level by
level; a state may once replace, insert or leave out a letter. States that have used up
their word after one edit end at a neighbour. Edits in the first half of a word are found
the same way in the trie of the reversed words, so no walk starts near the crowded root.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from flowguard.llm.fingerprints import LOWER
from flowguard.llm.word_hashes import BASE, SLICE_BYTES, mix, parts, powers

RUN = re.compile("[a-z\u00c0-\u00ff]+")
LONG = 40


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: Counter[str] = Counter()
        for text in batch.column("text"):
            data = (text.as_py() or "").encode().translate(LOWER)
            pieces = [data] if len(data) <= SLICE_BYTES else (x.tobytes() for x in parts(np.frombuffer(data, np.uint8)))
            for piece in pieces:
                found.update(RUN.findall(piece.decode()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Words of ``shortest`` letters or more that occur ``least`` times or more: word and n.

    ``docs`` needs text; other columns are ignored. Words are runs of Latin letters, with A-Z in
    lower case. NULL texts have none; repeated rows count again.
    """
    return docs.select("text").mapInArrow(_counted, "word string, n bigint").filter(
        F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _first(text: Column) -> Column:
    return F.substring(text, 1, 1)


def _rest(text: Column) -> Column:
    return F.substring(text, 2, LONG)


def _bit(letters: Column) -> Column:
    """A bit for the next letter, or for the end of a word."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(letters) % 63)


def _pair_bit(letters: Column) -> Column:
    """A bit for the next two letters."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"),
                           (F.ascii(letters) * 31 + F.ascii(F.substring(letters, 2, 1))) % 63)


def _node(side: Column, path: Column) -> Column:
    return F.xxhash64(side, path)


def _trie(sided: DataFrame) -> DataFrame:
    """Edges below the second level: node, letter and child, and bits for what follows the child.

    ``follows`` has a bit for each next letter, ``pairs`` one for each two; different ones may share a bit.
    """
    text, depth = F.col("text"), F.col("depth")
    after = F.substr(text, depth + 2, F.lit(2))
    return sided.select("side", "text", F.explode(F.sequence(F.lit(2), F.length("text") - 1)).alias("depth")).groupBy(
        _node(F.col("side"), F.substr(text, F.lit(1), depth)).alias("node"),
        F.substr(text, depth + 1, F.lit(1)).alias("letter"),
        _node(F.col("side"), F.substr(text, F.lit(1), depth + 1)).alias("child"),
    ).agg(F.bit_or(_bit(after)).alias("follows"), F.bit_or(_pair_bit(after)).alias("pairs"))


def _state(rest: Column, node: Column, edits: int | Column) -> Column:
    edits = F.lit(edits) if isinstance(edits, int) else edits
    return F.struct(rest.alias("rest"), node.alias("node"), edits.alias("edits"))


def _advanced(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """The frontier one level further down the trie."""
    rest, edits = F.col("rest"), F.col("edits")
    same, fresh = F.col("letter") == _first(rest), edits == 0
    child, behind = F.col("child"), _rest(rest)
    steps = F.array(
        F.when(same, _state(behind, child, edits)),
        F.when(same & fresh & (behind != ""), _state(_rest(behind), child, 1)),       # leave out the next letter
        F.when(~same & fresh & (rest != ""), _state(behind, child, 1)),               # replace this letter
        F.when(~same & fresh, _state(rest, child, 1)),                                # insert a letter before it
    )
    possible = F.filter(steps, lambda s: s.isNotNull() & (
        (s["edits"] == 0) | ((F.col("follows").bitwiseAND(_bit(s["rest"])) != 0)
                             & (F.col("pairs").bitwiseAND(_pair_bit(s["rest"])) != 0))))
    return frontier.join(edges, "node").select("word", F.inline(possible))


def _walk(words: DataFrame, folder: str) -> DataFrame:
    """Pairs (word, near) of words of at most LONG letters."""
    spark = words.sparkSession
    sided = words.select("word", F.inline(F.array(
        F.struct(F.lit(0).alias("side"), F.col("word").alias("text")),
        F.struct(F.lit(1).alias("side"), F.reverse("word").alias("text")))))
    _trie(sided).write.parquet(f"{folder}/trie")
    edges = spark.read.parquet(f"{folder}/trie")
    half = F.floor(F.length("text") / 2).cast("int")
    start = F.when(F.col("side") == 0, half).otherwise(F.length("text") - half)
    node = _node(F.col("side"), F.substr(F.col("text"), F.lit(1), start))
    rest = F.substr(F.col("text"), start + 1, F.lit(LONG))
    frontier = sided.select("word", F.inline(F.array(_state(rest, node, 0), _state(_rest(rest), node, 1))))
    levels = []
    while True:
        levels.append(f"{folder}/level-{len(levels)}")
        frontier.write.parquet(levels[-1])
        frontier = spark.read.parquet(levels[-1])
        ongoing = frontier.filter("edits = 0 OR rest != ''")
        if ongoing.isEmpty():
            break
        frontier = _advanced(ongoing, edges)
    ends = sided.select(_node(F.col("side"), F.col("text")).alias("node"), F.col("word").alias("near"))
    return spark.read.parquet(*levels).filter("edits = 1 AND rest = ''").join(ends, "node").select("word", "near")


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each word and of the word without any one of its letters."""
    back = np.uint64(pow(BASE, -1, 1 << 64))
    for batch in batches:
        for key, word in zip(batch.column("key"), batch.column("word")):
            letters = np.frombuffer(word.as_py().encode("utf-32-le"), np.uint32).astype(np.uint64)
            sums = np.append(np.uint64(0), np.cumsum(letters * powers(len(letters))[:len(letters)], dtype=np.uint64))
            without = np.unique(mix(np.append(sums[:-1] + (sums[-1] - sums[1:]) * back, sums[-1])))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(key, len(without)), pa.array(without.view(np.int64))], ["key", "variant"])


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of long words, which would need too many levels: they share a shortened form."""
    keyed = words.select(F.xxhash64("word").alias("key"), "word")
    forms = keyed.mapInArrow(_shortened, "key bigint, variant bigint")
    pairs = forms.join(forms.withColumnRenamed("key", "other"), "variant").filter("key != other").select(
        "key", "other").distinct()
    return pairs.join(keyed, "key").join(keyed.select(F.col("key").alias("other"), F.col("word").alias("near")),
                                         "other").select("word", "near")


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """Distinct pairs (word, near) that differ by one inserted, deleted or replaced letter, in both directions."""
    size = F.length("word")
    pairs = _walk(words.filter(size <= LONG), folder).unionByName(_long_pairs(words.filter(size >= LONG)))
    return pairs.filter(F.levenshtein("word", "near", 1) == 1).distinct()


def spelling_variants(words: DataFrame, folder: str) -> DataFrame:
    """Each word with its most frequent neighbour, if that is at least twice as frequent.

    ``words`` has word (distinct, four letters or more) and n, its number of occurrences. One row per word:

    - form: the neighbour with the largest n (ties: smallest word) if its n is 2 * n or more, else NULL,
    - root: the last word reached from form to form; the word itself if it has no form,
    - n, n_near (number of neighbours) and form_n.

    Levels of the walk and intermediate tables are written under ``folder``.
    """
    spark = words.sparkSession
    words.select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(words.select("word"), folder).join(counts, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= 2 * F.col("n")
    words.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    # Every step doubles the way that a word has gone towards its root; n at least doubles from form to form.
    ahead = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    for step in range(64):
        path = f"{folder}/roots-{step}"
        ahead.write.parquet(path)
        ahead = spark.read.parquet(path)
        if ahead.filter("moved").isEmpty():
            break
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = ahead.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
    return forms.join(ahead.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
