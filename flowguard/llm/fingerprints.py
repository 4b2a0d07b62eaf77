"""Near copies of texts by SimHash fingerprints, compared through pivot distance tables.

Each bit of a fingerprint is the majority of that bit over the hashes of all shingles.
Fingerprints that agree on three of five blocks of bits meet in a group: two that differ
in two bits always do. Within a group, the distances of every fingerprint to a set of
reference fingerprints are looked up; a pair whose distances to any reference differ by
more than the limit is too far apart and is discarded, the others are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from flowguard.llm.connected import components
from flowguard.llm.word_hashes import SLICE_BYTES, parts

LIMIT = 2
CROWD = 256
BLOCKS = (13, 13, 13, 13, 12)
REFERENCES = np.random.default_rng(11).integers(0, 2 ** 64, 24, dtype=np.uint64)
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, size: int = 3) -> int:
    """SimHash of the runs of ``size`` words of a text; 0 if it has no words."""
    data = (text or "").encode().translate(LOWER)
    pieces = [data] if len(data) <= SLICE_BYTES else (x.tobytes() for x in parts(np.frombuffer(data, np.uint8)))
    ones, total, words = np.zeros(64, np.int64), 0, []
    for piece in pieces:
        words = words[max(0, len(words) - size + 1):] + piece.split()
        if len(words) < size:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.append(0, ends[:-1] + 1)
        runs = map(joined.__getitem__, map(slice, starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), 42) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _fingerprinted(size: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), size) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])
    return mark


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group of fingerprints: links (a, b) that join all members within LIMIT bits of each other."""
    for batch in batches:
        members = batch.column("members")
        prints = members.flatten().to_numpy().view(np.uint64)
        sizes = members.value_lengths().to_numpy()
        after = np.repeat(np.cumsum(sizes), sizes)
        table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
        left, right = [], []
        at = np.arange(len(prints))
        for step in range(1, int(sizes.max(initial=1))):
            at = at[at + step < after[at]]
            near = at[np.abs(table[at] - table[at + step]).max(axis=1) <= LIMIT]
            near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= LIMIT]
            left.append(near)
            right.append(near + step)
        left, right = (np.concatenate([np.zeros(0, int), *x]) for x in (left, right))
        root = np.arange(len(prints))
        while (root[left] != root[right]).any():
            least = np.minimum(root[left], root[right])
            np.minimum.at(root, left, least)
            np.minimum.at(root, right, least)
        own = np.flatnonzero(root != np.arange(len(prints)))
        prints = prints.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(prints[own]), pa.array(prints[root[own]])], ["a", "b"])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(prints: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) that join all of the distinct fingerprints which differ in at most LIMIT bits.

    Groups beyond CROWD members aren't compared pair by pair: their members are dealt to all
    values within one bit of them. Two that meet there differ in two bits at most, two that
    differ in two bits always meet, and no more than 65 fingerprints can meet in one place.
    """
    spark = prints.sparkSession
    edges = np.cumsum((0, *BLOCKS)).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    keys = F.array(*[
        F.struct(F.lit(place).alias("choice"),
                 F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(chosen))).cast("bigint")).alias("bits"))
        for place, chosen in enumerate(combinations(blocks, len(BLOCKS) - LIMIT))])
    dealt = prints.select("fingerprint", F.inline(keys))
    sizes = dealt.groupBy("choice", "bits").agg(F.count("*").alias("size")).filter("size > 1")
    dealt.join(sizes, ["choice", "bits"]).write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    near = met.filter(F.col("size") <= CROWD).groupBy("choice", "bits").agg(
        F.collect_list("fingerprint").alias("members")).select("members").mapInArrow(_linked, "a bigint, b bigint")
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(_signed(1 << bit)).cast("bigint") for bit in range(64)])
    crowded = met.filter(F.col("size") > CROWD).select("fingerprint").distinct().select(
        "fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"))
    around = crowded.groupBy("centre").agg(F.collect_list("fingerprint").alias("members")).select(
        F.explode("members").alias("a"), F.array_min("members").alias("b")).filter("a != b")
    return near.unionByName(around).distinct()


def close_texts(docs: DataFrame, folder: str, size: int = 3) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits, directly or through others.

    ``docs`` needs doc_id and text; other columns are ignored. Texts are lower-cased (A-Z only) and cut
    into words at ASCII white space. A text of fewer than ``size`` words is one shingle; texts without
    words (NULL, empty) have fingerprint zero and are linked like any other. One row per input row:

    - fingerprint: 16 hexadecimal digits,
    - component_id: smallest doc_id of the group; NULL if none of its rows has a doc_id.

    Intermediate tables are written under ``folder``.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text").mapInArrow(
        _fingerprinted(size), f"doc_id {kind}, fingerprint bigint").write.parquet(f"{folder}/prints")
    marked = spark.read.parquet(f"{folder}/prints")
    marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")).write.parquet(
        f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    links = fingerprint_links(distinct.select("fingerprint"), folder)
    roots = components(links, folder).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    # Documents alone with their fingerprint and without links need no lookup.
    rooted.join(groups, "root").filter("copies > 1 OR component_id != least").select(
        "fingerprint", "component_id").write.parquet(f"{folder}/groups")
    known = spark.read.parquet(f"{folder}/groups")
    return marked.join(known, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))
