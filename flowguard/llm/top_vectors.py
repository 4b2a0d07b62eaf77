"""Exact top-k search by inner product, with term-at-a-time accumulation.

Components of a vector are its terms. For each block of vectors, every term has a
posting list of the rows that hold it and their weights. The queries of a block
scatter their weighted postings into dense score arrays, the best k of the block are
selected by partition, and the blocks' selections are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

BLOCK = 8192
QUERY_BLOCK = 512
LEAST = np.iinfo(np.int64).min


def _packed(size: int, scale: float):
    """Rows of at most ``size`` integer vectors: their ids and components as bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, size):
                part = batch.slice(low, size)
                vectors = part.column("vector")
                values = vectors.flatten().to_numpy(zero_copy_only=False)
                lengths = np.diff(vectors.offsets.to_numpy())
                width = int(lengths.max(initial=0))
                whole = np.zeros((len(lengths), width), np.int64)
                with np.errstate(invalid="ignore", over="ignore"):
                    scaled = np.clip(np.floor(values * scale), -2.0 ** 63, 2.0 ** 63 - 1024)
                whole[np.arange(width) < lengths[:, None]] = scaled.astype(np.int64)
                ids = part.column("vec_id").to_numpy(zero_copy_only=False).astype(np.int64)
                order = np.argsort(ids, kind="stable")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[order].tobytes()]), pa.array([whole[order].tobytes()]),
                     pa.array([width], pa.int32())], ["ids", "vectors", "width"])
    return pack


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of all queries with all vectors, added up term by term."""
    totals = np.zeros((len(queries), len(vectors)), np.int64)
    for term in range(min(queries.shape[1], vectors.shape[1])):
        asking = np.flatnonzero(queries[:, term])
        posting = np.flatnonzero(vectors[:, term])
        if len(asking) == len(queries) and len(posting) == len(vectors):
            totals += queries[:, term, None] * vectors[None, :, term]
        elif len(asking) and len(posting):
            totals[np.ix_(asking, posting)] += queries[asking, term, None] * vectors[None, posting, term]
    return totals


def _best(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked = np.frombuffer(row["query_ids"], np.int64)
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(asked), row["query_width"])
                ids = np.frombuffer(row["ids"], np.int64)
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), row["width"])
                out = []
                for low in range(0, len(asked), 64):
                    totals = scores(queries[low:low + 64], vectors)
                    for query_id, query, own in zip(asked[low:], queries[low:low + 64], totals):
                        others = ids != query_id
                        own = own[others]
                        bound = np.partition(own, -k)[-k] if len(own) > k else LEAST
                        above, equal = np.flatnonzero(own > bound), np.flatnonzero(own == bound)
                        kept = np.concatenate([above, equal[:k - len(above)]])
                        out += [(query_id, query.tobytes(), i, s) for i, s in zip(ids[others][kept], own[kept])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.binary()),
                     pa.array([x[2] for x in out], pa.int64()), pa.array([x[3] for x in out], pa.int64())],
                    ["query_id", "query", "vec_id", "score"])
    return search


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` vectors of highest inner product for every query vector.

    Both tables need vec_id (long) and embedding (array of numbers); other columns are
    ignored. Components become floor(``scale`` * x), so scores are exact integers; one
    beyond 64 bits wraps around. Returns query_id, rank (from 1), vec_id and score, ties to
    the smaller vec_id, and fewer rows for a query if there are fewer candidates. Rows
    with the query's own vec_id are no candidates. A shorter vector counts as if
    filled with zeros. Vectors that are NULL or hold NULL, NaN or infinite components,
    and rows without vec_id, take no part. Repeated candidate rows each have a rank; a
    repeated query row is answered once.

    Every block of queries meets every block of vectors in a task of bounded size.
    """
    def usable(table: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return table.filter("vec_id IS NOT NULL AND embedding IS NOT NULL").filter(~odd).select(
            F.col("vec_id").cast("bigint"), vector.alias("vector"))

    fields = "ids binary, vectors binary, width int"
    slots = max(1, vectors.count() // (4 * BLOCK))
    asked = (usable(queries).distinct().mapInArrow(_packed(QUERY_BLOCK, scale), fields)
             .select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                     F.col("width").alias("query_width"),
                     F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")))
    stored = usable(vectors).mapInArrow(_packed(BLOCK, scale), fields).withColumn(
        "slot", F.pmod(F.xxhash64("ids"), F.lit(slots)).cast("int"))
    pairs = stored.join(asked, "slot").drop("slot").repartition(F.xxhash64("ids", "query_ids"))
    found = pairs.mapInArrow(_best(k), "query_id bigint, query binary, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
