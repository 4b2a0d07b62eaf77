"""SentencePiece encoding and decoding, with giant documents encoded in parallel chunks.

The encoder reproduces a BPE model of the sentencepiece library. In such an encoding
every two neighbouring pieces are themselves the encoding of their joint text, and
only one sequence has this property. So a giant document can be cut anywhere: the
states at a cut are the pieces that may lie across it, and a chunk is a max-plus
transfer matrix between the states at its two ends (0 where a valid sequence of
pieces leads from one to the other, minus infinity where none does). The matrices of a
document are combined in order, which fixes the state at every cut, and then each
chunk traces its own pieces independently.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from flowguard.llm.word_cache import WordCache, portions

SPACE = "▁"
CHUNK = 16_384
UNITS = re.compile(r" *[^ ]+| +$")
HARD = re.compile(f"(?<=[^{SPACE}]){SPACE}")
# Words and pairs of pieces that each Python worker remembers. A task may hold two workers at
# once, one that encodes and one that decodes, so both limits are kept low.
KNOWN_WORDS = 250_000
KNOWN_PAIRS = 1 << 16


class PieceEncoder:
    """One sentencepiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=model_path)
        if model.normalize(" a  B ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}B{SPACE}":
            raise ValueError("only models that keep texts as they are can be used")
        ids = range(model.get_piece_size())
        self.ids = {model.id_to_piece(i): i for i in ids
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.reach = max(map(len, self.ids))
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.texts = [model.id_to_piece(i).encode() if not model.is_control(i) else b"" for i in ids]
        for value, i in self.byte_ids.items():
            self.texts[i] = bytes([value])
        self.words = WordCache(self._words, KNOWN_WORDS)
        self.fits = lru_cache(KNOWN_PAIRS)(lambda a, b: self.merged(a + b) == [x for x in (a, b) if x])

    def _words(self, words: list[str]) -> list[bytes]:
        return [array("I", x if w else [self.ids[SPACE]]).tobytes()
                for w, x in zip(words, self.model.encode(words, num_threads=1))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers. No piece crosses into a next word."""
        texts = [text.replace(SPACE, " ") if SPACE in text else text for text in texts]
        split = [text.split(" ") if text else [] for text in texts]
        split = [[x[1:] for x in UNITS.findall(" " + text)] if "" in words else words
                 for text, words in zip(texts, split)]
        return self.words.joined(split)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.replace(SPACE, " ").removeprefix(" ")

    def merged(self, text: str) -> list[str]:
        """BPE pieces of a short text: the best-scored neighbours are joined first."""
        parts = list(text)
        while True:
            best = max(((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))),
                       default=(-np.inf, 0))
            if best[0] == -np.inf:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Spans of all pieces that end at ``cut`` or lie across it."""
        return [(a, b) for a in range(max(0, cut - self.reach), cut) for b in range(cut, min(len(text), a + self.reach) + 1)
                if b > a and (b - a == 1 or text[a:b] in self.ids)]

    def steps(self, text: str, at: int, last: str, stop: int) -> tuple[dict[int, str], dict[tuple[int, int], None]]:
        """Valid sequences after a piece ``last`` that ends at ``at``.

        Returns the piece that ends at each position reached before ``stop``, and the
        spans of the pieces that end at ``stop`` or cross it.
        """
        ends, leaving = {at: last}, {}
        for here in range(at, stop):
            if here in ends:
                for end in range(here + 1, min(len(text), here + self.reach) + 1):
                    piece = text[here:end]
                    if (end == here + 1 or piece in self.ids) and self.fits(ends[here], piece):
                        if end < stop:
                            ends[end] = piece
                        else:
                            leaving[here, end] = None
        return ends, leaving

    def hard(self, text: str, low: int, high: int) -> tuple[int, int] | None:
        """First and last place within the range where a word begins, which no piece crosses."""
        found = [m.start() for m in HARD.finditer(text, low, high)]
        return (found[0], found[-1]) if found else None

    def matrix(self, text: str, low: int, high: int, first: bool, final: bool) -> np.ndarray:
        """Max-plus transfer matrix of the chunk from ``low`` to ``high``."""
        enter = [(low, low)] if first else self.states(text, low)
        leave = [(high, high)] if final else self.states(text, high)
        out = np.full((len(enter), len(leave)), -np.inf, np.float32)
        column = {state: j for j, state in enumerate(leave)}
        bounds = self.hard(text, low + self.reach, high - self.reach)
        after = self.steps(text, bounds[1], "", high)[1] if bounds else {}
        for i, (a, b) in enumerate(enter):
            exits = self.steps(text, b, text[a:b], bounds[0] if bounds else high)[1] if b < high else [(a, b)]
            if bounds:
                exits = after if exits else {}
            for state in exits:
                j = 0 if final and state[1] == high else column.get(state)
                if j is not None:
                    out[i, j] = 0
        return out

    def trace(self, text: str, low: int, high: int, first: bool, final: bool, enter: int, leave: int) -> bytes:
        """Ids of the pieces after the entering piece, up to the leaving one with it."""
        a, b = (low, low) if first else self.states(text, low)[enter]
        span = None if final else self.states(text, high)[leave]
        bounds = self.hard(text, low + self.reach, high - self.reach)
        if not bounds:
            return self._pieces(self._walk(text, b, text[a:b], high, span))
        head = self._pieces(self._walk(text, b, text[a:b], bounds[0], None))
        middle = self.encode([text[bounds[0] + 1:bounds[1]].replace(SPACE, " ")])[0] if bounds[1] > bounds[0] else b""
        return head + middle + self._pieces(self._walk(text, bounds[1], "", high, span))

    def _walk(self, text: str, at: int, last: str, stop: int, span: tuple[int, int] | None) -> list[str]:
        if at >= stop:
            return []
        ends, leaving = self.steps(text, at, last, stop)
        here, end = span or next(x for x in leaving if x[1] == stop)
        out = [text[here:end]] if here >= at else []
        while here > at:
            out.append(ends[here])
            here -= len(ends[here])
        return out[::-1]

    def _pieces(self, pieces: list[str]) -> bytes:
        ids = []
        for piece in pieces:
            ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[x] for x in piece.encode()]
        return np.array(ids, "<u4").tobytes()


@lru_cache(1)
def shared_encoder(model_path: str) -> PieceEncoder:
    """The encoder of this Python worker, whose known words serve all its tasks."""
    return PieceEncoder(model_path)


def _array(ids: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
    values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def _short(model_path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model_path)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for low, high in portions(pc.utf8_length(texts).to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[low:high], _array(encoder.encode(texts[low:high].to_pylist()))],
                    ["doc_id", "ids"])
    return encode


def _cut(reach: int, chunk: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                text = SPACE + text.replace(" ", SPACE)
                starts = range(0, len(text), chunk)
                for low in range(0, len(starts), 64):
                    yield pd.DataFrame([
                        {"row": row, "doc_id": doc_id, "place": at // chunk, "low": min(at, 2 * reach),
                         "high": min(at, 2 * reach) + min(chunk, len(text) - at), "final": at + chunk >= len(text),
                         "text": text[max(0, at - 2 * reach):at + chunk + 2 * reach]}
                        for at in starts[low:low + 64]]).astype({"doc_id": batch["doc_id"].dtype})
    return cut


def _matrices(model_path: str):
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(model_path)
        for batch in batches:
            found = [encoder.matrix(x.text, x.low, x.high, x.place == 0, x.final) for x in batch.itertuples()]
            yield batch.assign(matrix=[x.tobytes() for x in found], width=[x.shape[1] for x in found])
    return measure


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus matrix product; associative, so runs of chunks can be combined in any order."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def _paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The state at each cut of a document, from its chunks' matrices."""
    for batch in batches:
        for row, chunks in zip(batch["row"], batch["chunks"]):
            each = [np.frombuffer(x["matrix"], np.float32).reshape(-1, x["width"]) for x in chunks]
            so_far = list(accumulate(each, product))
            leave = [0]
            for before, matrix in zip(so_far[-2::-1], each[:0:-1]):
                leave.append(int(np.argmax(before[0] + matrix[:, leave[-1]])))
            leave.reverse()
            yield pd.DataFrame({"row": row, "place": range(len(each)), "enter": [0] + leave[:-1], "leave": leave})


def _traced(model_path: str):
    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(model_path)
        for batch in batches:
            ids = [encoder.trace(x.text, x.low, x.high, x.place == 0, x.final, x.enter, x.leave)
                   for x in batch.itertuples()]
            yield batch[["row", "doc_id", "place"]].assign(ids=[np.frombuffer(x, np.int32) for x in ids])
    return trace


def encode_pieces(docs: DataFrame, model_path: str, folder: str, chunk: int = CHUNK) -> DataFrame:
    """Piece ids of every whole text: doc_id and ids, one row per input row.

    ``docs`` needs doc_id and text; other columns are ignored. The ids equal the
    sentencepiece library's. A NULL or empty text has no ids. Texts longer than
    ``chunk`` characters are encoded in chunks that any task can take; their
    intermediate tables are written under ``folder``. What meets in one task for a
    document are its transfer matrices, a few kilobytes for each chunk.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.char_length("text"), F.lit(0)) > chunk
    short = docs.filter(~is_long).mapInArrow(_short(model_path), f"doc_id {kind}, ids array<int>")
    reach = PieceEncoder(model_path).reach
    fields = f"row bigint, doc_id {kind}, place int, low int, high int, final boolean, text string"
    (docs.filter(is_long).withColumn("row", F.monotonically_increasing_id())
     .mapInPandas(_cut(reach, chunk), fields).repartition("row", "place")
     .mapInPandas(_matrices(model_path), f"{fields}, matrix binary, width int").write.parquet(f"{folder}/chunks"))
    chunks = spark.read.parquet(f"{folder}/chunks")
    paths = chunks.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("place", "matrix", "width"))).alias("chunks")).mapInPandas(
        _paths, "row bigint, place int, enter int, leave int")
    traced = chunks.drop("matrix", "width").join(paths, ["row", "place"]).mapInPandas(
        _traced(model_path), f"row bigint, doc_id {kind}, place int, ids array<int>")
    whole = traced.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("place", "ids"))).alias("parts"))
    return short.unionByName(whole.select("doc_id", F.flatten("parts.ids").alias("ids")))


def _decoded(model_path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model_path)
        for batch in batches:
            ids = batch.column("ids")
            values = ids.values.to_numpy(zero_copy_only=False)
            ends = ids.offsets.to_numpy()
            for low, high in portions(np.diff(ends).tolist()):
                texts = [encoder.decode(values[a:b]) for a, b in zip(ends[low:high], ends[low + 1:high + 1])]
                yield pa.RecordBatch.from_arrays([*batch[low:high].columns, pa.array(texts, pa.string())],
                                                 [*batch.schema.names, "text"])
    return decode


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """The (doc_id, ids) rows with their texts. A NULL text comes back as an empty one."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(
        _decoded(model_path), f"doc_id {kind}, ids array<int>, text string")
