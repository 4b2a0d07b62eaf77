"""Quality classifier: ordinal cumulative-link regression on graded ratings.

All grades share one weight per hashed text feature, and ordered thresholds cut the
weighted sum into grades: P(grade <= k) = logistic(threshold_k - sum). Features are the
words of a text, how large a share of its words has a given shape (letters, capitals,
digits and signs), and how often a word repeats the one before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flowguard.llm.word_hashes import mix, word_hashes

BITS = 18


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Byte tables: letters in lower case with all else as spaces; and shapes."""
    codes = np.arange(256, dtype=np.uint8)
    words, shapes = np.full(256, 32, np.uint8), codes.copy()
    upper, lower, digit = np.arange(65, 91), np.arange(97, 123), np.arange(48, 58)
    words[lower], words[upper], words[128:] = lower, upper + 32, codes[128:]
    shapes[lower], shapes[upper], shapes[digit], shapes[128:] = ord("a"), ord("A"), ord("0"), ord("a")
    return words, shapes


WORDS, SHAPES = _tables()


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(text, feature) pairs without repeats, and the number of texts, for consecutive groups."""
    words = word_hashes(texts, WORDS)
    shapes = word_hashes(texts, SHAPES, squeeze=True)
    for (word, per_text), (shape, shaped) in zip(words, shapes):
        count = len(per_text)
        text, shape_text = np.repeat(np.arange(count), per_text), np.repeat(np.arange(count), shaped)
        again = np.flatnonzero((word[1:] == word[:-1]) & (text[1:] == text[:-1]))
        kinds = np.concatenate([shape % np.uint64(1 << BITS), np.full(len(again), 1 << BITS, np.uint64)])
        owner = np.concatenate([shape_text, text[again]]).astype(np.uint64)
        pairs, often = np.unique(owner << np.uint64(32) | kinds, return_counts=True)
        owner = (pairs >> np.uint64(32)).astype(np.int64)
        share = np.floor(2 * np.log2(often / np.maximum(shaped[owner], 1))).clip(-16, 0).astype(np.int64)
        shares = mix((pairs & np.uint64(0xFFFFFFFF)) * np.uint64(64) + (share + 17).astype(np.uint64))
        both = np.unique(np.concatenate([
            text.astype(np.uint64) << np.uint64(BITS) | word % np.uint64(1 << BITS),
            owner.astype(np.uint64) << np.uint64(BITS) | shares % np.uint64(1 << BITS)]))
        yield (both >> np.uint64(BITS)).astype(np.int64), (both & np.uint64((1 << BITS) - 1)).astype(np.int64), count


@dataclass
class GradeModel:
    """Feature weights and ordered thresholds; grades are 0, 1, ... up to the number of thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def grades(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade and probability of the highest grade of each text."""
        sums = [np.bincount(text, self.weights[feature], count) for text, feature, count in text_features(texts)]
        above = 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - np.concatenate(sums or [[]])[:, None], -50, 50)))
        return above.sum(axis=1), above[:, -1]


def fit_grades(text: np.ndarray, feature: np.ndarray, grade: np.ndarray, steps: int = 250, penalty: float = 1e-3,
               support: int = 5) -> GradeModel:
    """Fit to the grades of texts, given their (text, feature) pairs.

    Gradient steps on the mean log likelihood, less ``penalty`` times the weights' sizes, which keeps the
    weights of features without a clear effect at 0. Features of fewer than ``support`` texts keep weight 0.
    """
    common = np.bincount(feature, minlength=1 << BITS) >= support
    text, feature = text[common[feature]], feature[common[feature]]
    n = len(grade)
    levels = max(1, int(grade.max()))
    share = np.array([(grade <= k).mean() for k in range(levels)]).clip(1 / (n + 1), 1 - 1 / (n + 1))
    first = np.log(share / (1 - share))
    gaps = np.log(np.maximum(np.diff(first), 1e-3))
    place = np.concatenate([first[:1], gaps])
    values = np.zeros((1 << BITS) + levels)
    values[-levels:] = place
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, place = values[:-levels], values[-levels:]
        thresholds = np.cumsum(np.concatenate([place[:1], np.exp(place[1:])]))
        total = np.bincount(text, weights[feature], n)
        below = 1 / (1 + np.exp(np.clip(total[:, None] - thresholds, -50, 50)))
        edges = np.column_stack([np.zeros(n), below, np.ones(n)])
        slope = edges * (1 - edges)
        rows = np.arange(n)
        chance = np.maximum(edges[rows, grade + 1] - edges[rows, grade], 1e-12)
        to_sum = (slope[rows, grade + 1] - slope[rows, grade]) / chance / n
        to_threshold = np.array([(((grade == k) * slope[:, k + 1] - (grade == k + 1) * slope[:, k + 1]) / chance).mean()
                                 for k in range(levels)])
        to_place = np.cumsum(to_threshold[::-1])[::-1] * np.concatenate([[1.0], np.exp(place[1:])])
        gradient = np.concatenate([np.bincount(feature, to_sum[text], 1 << BITS), -to_place])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        pace = 0.1 * (1 - step / (steps + 1)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-4)
        values -= pace * mean / (1 - 0.9 ** step)
        shrunk = np.abs(values[:-levels]) - pace[:-levels] * penalty
        values[:-levels] = np.sign(values[:-levels]) * np.maximum(shrunk, 0)
    place = values[-levels:]
    return GradeModel(values[:-levels].astype(np.float32), np.cumsum(np.concatenate([place[:1], np.exp(place[1:])])))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = []
        for text, feature, count in text_features(batch.column("text")):
            ends = np.append(0, np.cumsum(np.bincount(text, minlength=count)))
            lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature, pa.int32())))
        features = pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("grade"), features], ["doc_id", "grade", "features"])


def train_grades(docs: DataFrame, grades: DataFrame, rows: int = 8_000, longest: int = 20_000) -> GradeModel | None:
    """Fit on ``rows`` documents with a grade, the first in the order of a hash of doc_id.

    ``docs`` needs doc_id and text, ``grades`` has doc_id and grade (0, 1, ...). Texts of more than
    ``longest`` characters and rows without text or grade are no part of the sample, so it is bounded.
    Of rows that repeat a doc_id one counts. None if nothing is left. The sample is chosen without its
    texts; they are turned into features where they lie.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    usable = docs.filter(F.char_length("text") <= longest).select("doc_id", "text")
    chosen = (usable.select("doc_id", F.xxhash64("text").alias("text_hash"))
              .join(grades.filter("grade IS NOT NULL").select("doc_id", F.col("grade").cast("int").alias("grade")), "doc_id")
              .groupBy("doc_id").agg(F.min(F.struct("text_hash", "grade")).alias("own"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "own.*").toArrow())
    if not chosen.num_rows:
        return None
    # At most ``rows`` small rows, whatever the size of the tables.
    wanted = F.broadcast(docs.sparkSession.createDataFrame(chosen, f"doc_id {kind}, text_hash bigint, grade int"))
    sample = (usable.withColumn("text_hash", F.xxhash64("text")).join(wanted, ["doc_id", "text_hash"])
              .select("doc_id", "grade", "text").mapInArrow(_featured, f"doc_id {kind}, grade int, features array<int>")
              .dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow().combine_chunks())
    features = sample.column("features").combine_chunks()
    text = np.repeat(np.arange(len(features)), features.value_lengths().to_numpy())
    return fit_grades(text, features.flatten().to_numpy(), sample.column("grade").to_numpy())


def _graded(shared, columns: list[str], least: float | None):
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = shared.value
            if model is None:
                expected, top = np.full(batch.num_rows, np.nan), np.ones(batch.num_rows)
            else:
                expected, top = model.grades(batch.column(columns.index("text")))
            if least is None:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(columns.index("doc_id")), pa.array(expected, from_pandas=True), pa.array(top)],
                    ["doc_id", "expected_grade", "top_chance"])
            else:
                yield batch.filter(pa.array(top >= least))
    return grade


def grade_texts(docs: DataFrame, model: GradeModel | None) -> DataFrame:
    """doc_id, expected_grade and top_chance (probability of the highest grade) for every row.

    ``docs`` needs doc_id and text; other columns are ignored. A NULL text counts as
    empty. Without a model, the expected grade is NULL and every chance 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _graded(shared, ["doc_id", "text"], None), f"doc_id {kind}, expected_grade double, top_chance double")


def select_texts(docs: DataFrame, model: GradeModel | None, least: float = 0.5) -> DataFrame:
    """The rows whose probability of the highest grade is at least ``least``, with all columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_graded(shared, docs.columns, least), docs.schema)
