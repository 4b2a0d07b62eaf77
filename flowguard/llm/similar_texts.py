"""Join of documents with similar word n-grams: banded MinHash, then exact verification.

Every text gets the smallest hashes of its shingles under many permutations, in bands.
Texts that agree on a whole band are candidates. The bands are as long as they can be
while a pair just at the threshold still meets in one of them with the target recall.
Candidate pairs are then compared on their whole shingle sets, inside groups of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from flowguard.llm.connected import components
from flowguard.llm.word_hashes import shingles, word_hashes

DEPTH = 8
BLOCK = 512
FILTER_BITS = 1 << 24


def prefix_length(threshold: float, trees: int, recall: float, depth: int = DEPTH) -> int:
    """The longest prefix at which a pair of similarity ``threshold`` is met with ``recall``."""
    for length in range(depth, 1, -1):
        if 1 - (1 - threshold ** length) ** trees >= recall:
            return length
    return 1


def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    draw = rng.integers(1, 2 ** 63, (2, count), dtype=np.uint64)
    return draw[0] * np.uint64(2) + np.uint64(1), draw[1]


def _forest_keys(texts: pa.Array, size: int, trees: int, length: int) -> np.ndarray:
    """One row per text: for each tree, a hash of the path prefix; 0 for texts without words."""
    factors, shifts = _permutations(trees * length)
    out = []
    for hashes, counts in word_hashes(texts):
        grams, per_text = shingles(hashes, counts, size)
        keys = np.zeros((len(counts), trees), np.uint64)
        full = per_text > 0
        if full.any():
            first = (np.cumsum(per_text) - per_text)[full]
            own = np.zeros((int(full.sum()), trees), np.uint64)
            for k in range(trees * length):
                tree = k // length
                least = np.minimum.reduceat((grams * factors[k] + shifts[k]) >> np.uint64(32), first)
                own[:, tree] = (own[:, tree] + least + np.uint64(tree + 1)) * np.uint64(0x9E3779B97F4A7C15)
                own[:, tree] ^= own[:, tree] >> np.uint64(31)
            keys[full] = own
        out.append(keys)
    return np.concatenate(out) if out else np.zeros((0, trees), np.uint64)


def _signed(size: int, trees: int, length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _forest_keys(batch.column("text"), size, trees, length)
            offsets = np.arange(0, keys.size + 1, trees, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(keys.any(axis=1)),
                 pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64)))],
                ["doc_id", "text_key", "has_words", "prefixes"])
    return sign


def _place(text_key: str | Column, doc_id: str | Column) -> Column:
    """The bit that stands for one copy of a text."""
    return F.pmod(F.xxhash64(text_key, doc_id), F.lit(FILTER_BITS))


def _bit_words(places: DataFrame) -> DataFrame:
    """The bits at ``place``, 64 to a row: word and bits. There are at most FILTER_BITS / 64 rows."""
    return places.select(F.floor(F.col("place") / 64).alias("word"), (F.col("place") % 64).cast("int").alias("bit")).groupBy(
        "word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))).alias("bits"))


def _key_bits(copies: DataFrame) -> np.ndarray:
    """A bitmap of FILTER_BITS bits with one bit set for each (text_key, doc_id); its size is fixed."""
    words = _bit_words(copies.select(_place("text_key", "doc_id").alias("place"))).toPandas()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"]
    return out.view(np.uint64)


def _possibly(shared):
    """Texts whose bit is set: all wanted ones and few others, so that few texts are shuffled."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy().astype(np.uint64)
            hit = shared.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)
            yield batch.filter(pa.array(hit == 1)).select(["text_key", "copy", "text"])
    return choose


def _shingled(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for hashes, counts in word_hashes(batch.column("text")):
                grams, per_text = shingles(hashes, counts, size)
                sets += [np.unique(x).tobytes() for x in np.split(grams, np.cumsum(per_text)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), pa.array(sets, pa.binary())], ["text_key", "shingles"])
    return cut


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of every two of the sets (sorted arrays without repeats)."""
    sizes = np.array([len(x) for x in sets])
    values, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = often[column] > 1
    place = np.cumsum(often > 1) - 1
    row, column = row[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, (1 << 22) // len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        have = np.zeros((len(sets), width), np.float32)
        have[row[a:b], column[a:b] - low] = 1
        common += have @ have.T
    return common / (sizes[:, None] + sizes[None, :] - common)


def _verified(threshold: float):
    """Per group: each text's links found here first, and the smallest text it is linked to."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, links, roots = [], [], []
            for group in range(batch.num_rows):
                tree = batch.column("tree")[group].as_py()
                cross = batch.column("a")[group].as_py() != batch.column("b")[group].as_py()
                members = batch.column("members")[group].values
                names = members.field("text_key").to_pylist()
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in members.field("shingles")]
                linked = similarities(sets) >= threshold
                np.fill_diagonal(linked, False)
                prefixes = np.array(members.field("prefixes").to_pylist(), np.int64)
                for earlier in range(tree):
                    linked &= prefixes[:, earlier, None] != prefixes[None, :, earlier]
                if cross:
                    side = np.array(members.field("block").to_pylist())
                    linked &= side[:, None] != side[None, :]
                found = np.flatnonzero(linked.any(axis=1))
                if not len(found):
                    continue
                linked = linked[np.ix_(found, found)]
                order = sorted(range(len(found)), key=lambda i: names[found[i]])
                label = np.empty(len(found), np.int64)
                label[order] = np.arange(len(found))
                while True:
                    best = np.minimum(label, np.where(linked, label[None, :], len(found)).min(axis=1))
                    if (best == label).all():
                        break
                    label = best
                keys += [names[i] for i in found]
                links += linked.sum(axis=1).tolist()
                roots += [names[found[order[i]]] for i in label]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(links, pa.int64()), pa.array(roots, pa.binary())],
                ["text_key", "links", "root"])
    return verify


def similar_texts(docs: DataFrame, folder: str, threshold: float = 0.8, size: int = 5,
                  trees: int = 20, recall: float = 0.9995) -> DataFrame:
    """Classes of documents whose sets of ``size``-word shingles overlap by ``threshold``.

    ``docs`` needs doc_id and text; other columns are ignored. One row per input row:

    - class_id: smallest doc_id of the class (linked directly or through others),
    - n_copies: rows with exactly this text, itself included,
    - n_links: other texts with a similarity of ``threshold`` or more.

    A text without words (NULL, empty, white space) is alone in its class. A text of
    fewer than ``size`` words is one shingle. Repeated rows are copies. A candidate
    group of any size is compared completely: it is dealt over blocks of about
    BLOCK texts, and each two blocks meet in one task. Intermediate tables are
    written under ``folder``.
    """
    return _classed(docs, folder, threshold, size, trees, recall).select("doc_id", "class_id", "n_copies", "n_links")


def _classed(docs: DataFrame, folder: str, threshold: float = 0.8, size: int = 5,
             trees: int = 20, recall: float = 0.9995) -> DataFrame:
    """The rows of similar_texts with text_key (NULL without words) and class_key.

    class_key is the text_key of the document that stands for the class: the smallest by doc_id, then text_key.
    """
    spark = docs.sparkSession
    length = prefix_length(threshold, trees, recall)
    keyed = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"), "text")
    keyed.mapInArrow(
        _signed(size, trees, length),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key binary, "
        "has_words boolean, prefixes array<bigint>",
    ).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    texts = signed.filter("has_words").groupBy("text_key").agg(
        F.first("prefixes").alias("prefixes"), F.min("doc_id").alias("doc_id"))
    paths = texts.select("text_key", F.posexplode("prefixes").alias("tree", "prefix"))
    met = paths.groupBy("prefix").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = paths.join(met, "prefix").withColumn("block", F.pmod(F.xxhash64("text_key"), blocks)).select(
        "prefix", "tree", "block", "text_key",
        F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"))
    member = F.struct("text_key", "block")
    groups = (dealt.groupBy("prefix", "tree", F.least("block", "other").alias("a"),
                            F.greatest("block", "other").alias("b"))
              .agg(F.array_sort(F.collect_list(member)).alias("members")).filter("size(members) > 1")
              .groupBy(F.md5(F.to_json("members")).alias("group"), (F.col("a") != F.col("b")).alias("cross"))
              .agg(F.min_by(F.struct("tree", "a", "b", "members"), "tree").alias("own")))
    groups.select("group", "own.*").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    needed = groups.select("group", "tree", "a", "b", F.explode("members").alias("m")).select(
        "group", "tree", "a", "b", "m.*")
    # Of the copies of a text only that with the smallest doc_id is read again, so that no text piles up in a task.
    needed.select("text_key").distinct().join(texts.select("text_key", "doc_id"), "text_key").write.parquet(
        f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")
    likely = keyed.filter("text IS NOT NULL").select(
        "text_key", F.xxhash64("doc_id").alias("copy"), "text", _place("text_key", "doc_id").alias("place")).mapInArrow(
        _possibly(spark.sparkContext.broadcast(_key_bits(wanted))), "text_key binary, copy bigint, text string")
    (likely.join(wanted.select("text_key", F.xxhash64("doc_id").alias("copy")), ["text_key", "copy"], "left_semi")
     .dropDuplicates(["text_key", "copy"]).select("text_key", "text")
     .mapInArrow(_shingled(size), "text_key binary, shingles binary").write.parquet(f"{folder}/shingles"))
    sets = spark.read.parquet(f"{folder}/shingles").join(texts.drop("doc_id"), "text_key")
    full = needed.join(sets, "text_key").groupBy("group", "tree", "a", "b").agg(
        F.collect_list(F.struct("text_key", "block", "prefixes", "shingles")).alias("members"))
    full.drop("group").mapInArrow(
        _verified(threshold), "text_key binary, links bigint, root binary").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counted = links.groupBy("text_key").agg(F.sum("links").alias("n_links"))
    roots = components(links.select(F.col("text_key").alias("a"), F.col("root").alias("b")), folder)
    copies = signed.filter("has_words").groupBy("text_key").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n_copies"))
    known = (copies.join(counted, "text_key", "left")
             .join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
             .withColumn("root", F.coalesce("root", "text_key")))
    first = F.min(F.when(F.col("least").isNotNull(), F.struct("least", "text_key")))
    classes = known.groupBy("root").agg(first.alias("first")).select(
        "root", F.col("first.least").alias("class_id"), F.col("first.text_key").alias("class_key"))
    known.join(classes, "root").select("text_key", "class_id", "class_key", "n_copies", "n_links").write.parquet(
        f"{folder}/classes")
    known = spark.read.parquet(f"{folder}/classes")
    return signed.select("doc_id", F.when(F.col("has_words"), F.col("text_key")).alias("text_key")).join(
        known, "text_key", "left").select(
        "doc_id", "text_key", "class_key", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _split_marked(docs: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: rows that no mark (marked_id, marked_key) fits, and all others.

    The second part holds every marked row and few more. A bitmap of fixed size tells them
    apart where they are read, so the texts of the first part need not be shuffled.
    """
    words = F.broadcast(_bit_words(marks.select(_place("marked_key", "marked_id").alias("place"))))
    place = _place(F.unhex(F.md5(docs["text"])), docs["doc_id"])
    met = docs.join(words, F.floor(place / 64) == words["word"], "left")
    hit = F.coalesce(F.getbit(words["bits"], (place % 64).cast("int")), F.lit(0)) == 1
    columns = [docs[c] for c in docs.columns]
    return met.filter(~hit).select(columns), met.filter(hit).select(columns)


def one_of_each(docs: DataFrame, folder: str, **options) -> DataFrame:
    """The documents with one of each class of similar texts left: that of the smallest doc_id.

    Of several texts with that doc_id one stays, and of rows that repeat both doc_id and
    text one stays. Documents without words or doc_id stay. All columns are kept, in their order.
    """
    found = _classed(docs, folder, **options).filter("text_key IS NOT NULL AND doc_id IS NOT NULL")
    marks = found.groupBy(F.col("doc_id").alias("marked_id"), F.col("text_key").alias("marked_key")).agg(
        F.count("*").alias("n"), F.first((F.col("class_id") == F.col("doc_id")) & (
            F.col("class_key") == F.col("text_key"))).alias("stays"))
    marks.filter("n > 1 OR NOT stays").write.parquet(f"{folder}/marks")
    marks = docs.sparkSession.read.parquet(f"{folder}/marks")
    unmarked, others = _split_marked(docs, marks)
    same = (others["doc_id"] == marks["marked_id"]) & (F.unhex(F.md5(others["text"])) == marks["marked_key"])
    repeated = others.join(marks.filter("stays"), same, "left_semi")
    return unmarked.unionByName(others.join(marks, same, "left_anti")).unionByName(
        repeated.dropDuplicates(["doc_id", "text"]))
