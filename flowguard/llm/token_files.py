"""Token ids of a corpus in ORC files: one consecutive stream of ids, ordered by document.

ORC stores the ids in stripes with integer run-length encoding. Row indexes and a
Bloom filter on doc_id let a reader skip stripes, and stripes are read in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

#: White space before a space: there, splitting at spaces could change the tokens.
RAGGED = r"[\t-\r\x1c- \x{85}\p{Z}] "
#: Words joined into one text for the tokenizer.
JOINED_WORDS = 50_000
#: Words whose ids each Python worker remembers; a batch that goes beyond leaves only its own.
KNOWN_WORDS = 600_000


class ByteLevelEncoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library, word by word.

    Such a tokenizer never joins a space to what stands before it, so each distinct word
    is encoded with its leading space, once, and remembered for the next texts. Texts with runs of white space, or with one of the
    tokenizer's added tokens (such as an end mark) in them, are encoded whole.
    """

    def __init__(self, tokenizer_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        #: What keeps a text from being encoded word by word.
        self.whole = "|".join([RAGGED, *added])
        pieces = (self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size()))
        self.begins = np.array([piece.startswith("Ġ") for piece in pieces])
        self.known, self.known_ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def _ids(self, texts: list[str]) -> pa.ListArray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([x.ids for x in found], pa.list_(pa.int32()))

    def _spaced(self, words: list[str]) -> pa.ListArray:
        """Ids of each word with its leading space, from one text of all words.

        The token that holds the space shows where a word begins.
        """
        ids = self._ids(["".join([" " + w for w in words])]).values
        first = np.flatnonzero(self.begins[ids.to_numpy()])
        return pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()), ids)

    def _new_ids(self, words: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """The distinct ``words`` in another order, and the ids of each with its leading space."""
        names = words.to_pylist()
        # Words with white space at an end could merge with their neighbours and are encoded alone.
        plain = np.array([w != "" and w == w.strip() for w in names], bool)
        order = np.argsort(~plain, kind="stable")
        names = [names[i] for i in order]
        joined, alone = names[:plain.sum()], names[plain.sum():]
        return words.take(pa.array(order)), pa.concat_arrays([
            *(self._spaced(joined[i:i + JOINED_WORDS]) for i in range(0, len(joined), JOINED_WORDS)),
            self._ids([" " + w for w in alone])])

    def _word_ids(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Ids of words, and the place of each of the distinct ``words`` among them."""
        words = words.cast(pa.string())
        new, new_ids = self._new_ids(words.filter(pc.is_null(pc.index_in(words, value_set=self.known))))
        known, ids = pa.concat_arrays([self.known, new]), pa.concat_arrays([self.known_ids, new_ids])
        place = pc.index_in(words, value_set=known)
        if len(known) > KNOWN_WORDS:
            known, ids, place = words, ids.take(place), pa.array(np.arange(len(words)))
        self.known, self.known_ids = known, ids
        return ids, place.to_numpy()

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Ids of each text (none of them NULL), with ``end_id`` after them."""
        ragged = pc.match_substring_regex(texts, self.whole)
        split = pc.split_pattern(pc.if_else(ragged, pa.scalar("", texts.type), texts), " ")
        starts = split.offsets.to_numpy()
        heads = pc.if_else(ragged, texts, split.values.take(split.offsets[:-1]))
        words = split.values.dictionary_encode()
        ids, place = self._word_ids(words.dictionary)
        known = pa.concat_arrays([ids, self._ids(heads.to_pylist()), pa.array([[end_id]], pa.list_(pa.int32()))])
        place = place[words.indices.to_numpy()]
        place[starts[:-1]] = len(ids) + np.arange(len(texts))
        place = np.insert(place, starts[1:], len(known) - 1)
        ids = known.take(pa.array(place))
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(starts + np.arange(len(starts)))), ids.values)


def portions(lengths: np.ndarray, characters: int = 1 << 25) -> list[tuple[int, int]]:
    """Ranges of rows with at most so many characters each, but one row at least."""
    out, start, total = [], 0, np.append(0, np.cumsum(lengths, dtype=np.int64))
    while start < len(lengths):
        end = max(start + 1, int(np.searchsorted(total, total[start] + characters, "right")) - 1)
        out.append((start, end))
        start = end
    return out


@lru_cache(1)
def shared_encoder(tokenizer_path: str) -> ByteLevelEncoder:
    """The encoder of this Python worker, which serves all its tasks."""
    return ByteLevelEncoder(tokenizer_path)


def _encoded(tokenizer_path: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = shared_encoder(tokenizer_path), 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for low, high in portions(pc.utf8_length(texts).to_numpy()):
                ids = encoder.encode(texts[low:high], end_id)
                ends = ids.offsets.to_numpy().astype(np.int64) + start
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[low:high], pa.array(np.full(len(ids), part, np.int32)),
                     pa.array(ends[:-1]), pa.array(ends[1:]), ids],
                    ["doc_id", "part", "start_in_part", "end_in_part", "ids"])
                start = int(ends[-1])
    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text and write the ids under ``path`` in ascending doc_id order.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. Each document
    ends with ``end_id``; a NULL text counts as empty. Rows that repeat a doc_id follow
    each other, ordered by text; a NULL doc_id comes first. Columns written: doc_id,
    part (the file's place in the order), start_in_part and end_in_part (ids in its file
    before and up to the end of the document) and ids. An empty table writes an empty file set.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_encoded(tokenizer_path, end_id),
                 f"doc_id {kind}, part int, start_in_part bigint, end_in_part bigint, "
                 "ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.compress", "ZSTD").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it) and ids."""
    stored = spark.read.orc(path)
    sizes = stored.groupBy("part").agg(F.max("end_in_part").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return stored.join(starts, "part").select(
        "doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), "ids")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<u4")).cast("B")
        ends = ids.offsets.to_numpy() * 4
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), batch.column("start_in_part"),
             pa.array(np.diff(ends) // 4, pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "part", "start_in_part", "n_tokens", "ids_crc32"])


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start, n_tokens and the CRC-32 of its ids.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.orc(path)
    kind = stored.schema["doc_id"].dataType.simpleString()
    digests = stored.mapInArrow(_summed, f"doc_id {kind}, part int, start_in_part bigint, "
                                         "n_tokens bigint, ids_crc32 bigint")
    sizes = stored.groupBy("part").agg(F.max("end_in_part").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return digests.join(starts, "part").select(
        "doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
