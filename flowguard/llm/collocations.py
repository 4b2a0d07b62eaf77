"""Collocations: phrases whose words meet more often than their parts suggest.

Phrases are counted one length at a time. Every task cuts its texts into words and
numbers them by how frequent they are in its portion of text, so that frequent pairs
share a few tiles of the pair table. Crowded tiles are counted in a dense array, all
other pairs by sorting their codes. Frequent pairs are then numbered in the same way
and paired with the word that follows. Spark adds up the counts of all portions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from flowguard.llm.word_hashes import mix, parts, word_hashes

PORTION_BYTES = 1 << 22
TILE = 1024
FILTER_BITS = 1 << 25
GAP, STOP = 32, 10
# Every byte as itself, but A-Z in lower case, tabs as spaces, and what ends a piece of text as a line end.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[9] = GAP
PLAIN[list(b".,;:!?\n\x0b\x0c\r")] = STOP


def _word_starts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and which of them begin one; texts begin at ``starts``."""
    solid = (data != GAP) & (data != STOP)
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    begins[starts] = solid[starts]
    return solid, begins


def _portions(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Bytes of consecutive texts, where each text begins, and how many words were seen before.

    A text beyond PORTION_BYTES comes in parts; each repeats the last ``size`` - 1 words before it.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PORTION_BYTES, "right")) - 1)
        own = PLAIN[data[offsets[row]:offsets[end]]]
        if len(own) <= PORTION_BYTES:
            starts = offsets[row:end] - offsets[row]
            yield own, starts[starts < len(own)], 0
        else:
            known, seen = own[:0], 0
            for part in parts(own):
                part = np.concatenate([known, part])
                yield part, np.zeros(1, np.int64), seen
                begins = np.flatnonzero(_word_starts(part, np.zeros(1, np.int64))[1])
                seen = min(size - 1, len(begins))
                known = part[begins[-seen]:] if seen else part[:0]
        row = end


def _hashes(words: pa.Array) -> np.ndarray:
    """One hash for each of the words."""
    return np.concatenate([h for h, _ in word_hashes(words)]) if len(words) else np.zeros(0, np.uint64)


def _phrase_places(words: list[np.ndarray]) -> np.ndarray:
    """The filter bits of phrases, given the hashes of their first words, second words and so on."""
    total = np.zeros(len(words[0]), np.uint64)
    for word in words:
        total = mix(total + word)
    return total % np.uint64(FILTER_BITS)


def _marked(length: int):
    """Words of a bitmap in which each phrase of ``length`` words has its bit."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for batch in batches:
            places = _phrase_places(list(_hashes(batch.column("phrase")).reshape(-1, length).T))
            np.bitwise_or.at(bits, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))
        words = bits.view(np.int64)
        used = np.flatnonzero(words)
        for low in range(0, len(used), 1 << 16):
            own = used[low:low + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(words[own])], ["word", "bits"])
    return mark


def _filter_of(phrases: DataFrame, length: int) -> np.ndarray:
    """A bitmap of fixed size that has the bits of all ``phrases`` set."""
    found = phrases.select("phrase").mapInArrow(_marked(length), "word bigint, bits bigint").groupBy("word").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint8)


def _by_frequency(ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` renumbered, the most frequent first, and the old id of every new one."""
    order = np.argsort(-np.bincount(ids, minlength=count), kind="stable")
    place = np.empty(count, np.int64)
    place[order] = np.arange(count)
    return place[ids], order


def count_pairs(left: np.ndarray, right: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes left * width + right in order, and how often each occurs.

    Tiles of TILE x TILE pairs that hold many pairs are counted by address, the rest by sorting.
    """
    tile = left // TILE * (width // TILE + 1) + right // TILE
    often = np.bincount(tile)
    crowded = often >= TILE * TILE // 16
    codes, counts = [], []
    for own in np.flatnonzero(crowded):
        inside = tile == own
        cells = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE)
        used = np.flatnonzero(cells)
        row, column = divmod(int(own), width // TILE + 1)
        codes.append((row * TILE + used // TILE) * width + column * TILE + used % TILE)
        counts.append(cells[used])
    rest = ~crowded[tile]
    sparse, times = np.unique(left[rest] * width + right[rest], return_counts=True)
    codes, counts = np.concatenate([*codes, sparse]), np.concatenate([*counts, times])
    order = np.argsort(codes, kind="stable")
    return codes[order], counts[order]


def _count_phrases(data: np.ndarray, starts: np.ndarray, seen: int, size: int,
                   filters: list[np.ndarray]) -> tuple[pa.Array, np.ndarray, int]:
    """Phrases of ``size`` words in a portion, their counts, and the number of words."""
    solid, begins = _word_starts(data, starts)
    letters = data[solid]
    offsets = np.append(np.flatnonzero(begins[solid]), len(letters)).astype(np.int32)
    coded = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    total = len(coded) - seen
    if size == 1:
        counts = np.bincount(coded.indices.to_numpy()[seen:], minlength=len(coded.dictionary))
        return coded.dictionary.filter(pa.array(counts > 0)), counts[counts > 0], total
    word, order = _by_frequency(coded.indices.to_numpy(), len(coded.dictionary))
    words = coded.dictionary.take(pa.array(order))
    hashes, width = _hashes(words), len(words)
    ends = data == STOP
    piece = np.cumsum(ends, dtype=np.int32)[begins] + np.searchsorted(starts, np.flatnonzero(begins), "right")
    members, unit = [np.arange(width)], word      # the words of each phrase; the phrase at each place, or -1
    for length in range(2, size + 1):
        places = _phrase_places([hashes[m] for m in members])
        frequent = filters[length - 2][places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 == 1
        good = np.append(frequent, False)[unit]
        last = length - 1
        at = np.flatnonzero(good[:-last] & good[1:len(good) - last + 1] & (piece[:-last] == piece[last:]))
        if length == size:
            at = at[at + last >= seen]
        codes, counts = count_pairs(unit[at], word[at + last], width)
        members = [m[codes // width] for m in members] + [codes % width]
        if length < size:
            place = np.searchsorted(codes, unit[at] * width + word[at + last])
            place, order = _by_frequency(place, len(codes))
            members = [m[order] for m in members]
            unit = np.full(len(word), -1)
            unit[at] = place
    return pc.binary_join_element_wise(*[words.take(pa.array(m)) for m in members], " "), counts, total


def _counted(size: int, shared: list):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [x.value for x in shared]
        for batch in batches:
            for lang in batch.column("lang").unique():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
                for data, starts, seen in _portions(texts, size):
                    phrases, counts, total = _count_phrases(data, starts, seen, size, filters)
                    if size == 1:
                        phrases = pa.concat_arrays([phrases, pa.nulls(1, phrases.type)])
                        counts = np.append(counts, total)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(phrases)), phrases, pa.array(counts, pa.int64())], ["lang", "phrase", "n"])
    return count


def _part(start: int, length: int) -> Column:
    """``length`` words of the phrase, from word ``start`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _scored(phrases: DataFrame, counts: dict[int, DataFrame], length: int) -> DataFrame:
    """Score and frequencies of the phrases of ``length`` words, at the cut that scores lowest."""
    cuts = []
    for first in range(1, length):
        left = counts[first].select("lang", F.col("phrase").alias("left"), F.col("n").alias(f"l{first}"))
        right = counts[length - first].select("lang", F.col("phrase").alias("right"), F.col("n").alias(f"r{first}"))
        phrases = (phrases.withColumns({"left": _part(1, first), "right": _part(first + 1, length - first)})
                   .join(left, ["lang", "left"]).join(right, ["lang", "right"]).drop("left", "right"))
        score = F.expr(f"(1000000BD * a * a) div (cast(l{first} as decimal(16,0)) * r{first})")
        cuts.append(F.struct(score.alias("score"), F.lit(first).alias("cut"), F.col(f"l{first}").alias("l"),
                             F.col(f"r{first}").alias("r")))
    lowest = F.least(*cuts) if len(cuts) > 1 else cuts[0]
    return phrases.withColumn("lowest", lowest).select(
        "lang", "phrase", F.col("a").cast("bigint").alias("a"), "lowest.l", "lowest.r", "lowest.score")


def collocations(docs: DataFrame, folder: str, longest: int = 3, least: int = 10, percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    ``docs`` needs text and lang; other columns are ignored. Texts are lower-cased (A-Z only) and cut
    into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs. A NULL language
    counts as ``und``, a NULL text as empty; repeated rows count again. Candidates are phrases of 2 to
    ``longest`` words within a piece that occur ``least`` times or more. One row for each phrase returned:

    - lang, rank (from 1; ties in score go to the larger a, then to the smaller phrase), phrase,
    - a: occurrences; l and r: those of the parts before and after the cut that scores lowest,
    - n: all words of the language,
    - score: floor(1,000,000 * a * a / (l * r)).

    A phrase that lies within a longer candidate with ``percent`` or more of its occurrences is left out.
    Counts of each length are written under ``folder``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts, shared, totals = {}, [], None
    for length in range(1, longest + 1):
        path = f"{folder}/phrases-{length}"
        (texts.mapInArrow(_counted(length, shared), "lang string, phrase string, n bigint")
         .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
         .filter((F.col("n") >= least) | F.col("phrase").isNull()).write.parquet(path))
        found = spark.read.parquet(path)
        if length == 1:
            totals = found.filter("phrase IS NULL").select("lang", "n")
        counts[length] = found.filter("phrase IS NOT NULL")
        if length < longest:
            shared.append(spark.sparkContext.broadcast(_filter_of(counts[length], length)))
    scored = None
    for length in range(2, longest + 1):
        own = counts[length].select("lang", "phrase", F.col("n").cast("decimal(16,0)").alias("a"))
        rows = _scored(own, counts, length)
        for longer in range(length + 1, longest + 1):
            inner = F.explode(F.array(*[_part(start, length) for start in range(1, longer - length + 2)]))
            within = counts[longer].select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(
                F.max("n").alias("longer"))
            rows = rows.join(within, ["lang", "phrase"], "left").filter(
                f"longer IS NULL OR 100 * longer < {percent} * a").drop("longer")
        scored = rows if scored is None else scored.unionByName(rows)
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share first, so that no task sorts a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = scored.withColumn("share", share).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best))).filter(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    return ranked.filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
