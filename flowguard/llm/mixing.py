"""Mixing sources to target weights by pivotal dependent rounding.

A source's target gives each of its documents the same expected number of copies. The
whole copies are taken as they are; the fractions are rounded pairwise: words move at random
from one document's fraction to the other's until one of them is taken or left out,
so the sum of words never changes. Each leaf of a reduction tree rounds its own
documents and passes on the one that stays fractional; the tree's inner nodes round those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

LEAF = 128
WORDS = r"[^\x20\x09-\x0D]+"
ITEM = "struct<doc_id:{kind},size:bigint,part:double,draw:bigint>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """source, source_size and target for the sources of ``sizes`` (source, size).

    Sources in code point order, NULL last, take ``weights`` in turn and divide
    ``share`` times all sizes. No target exceeds ``most`` times its source's size; the
    excess goes to the other sources by weight. With share = most * sources' total or
    more, every source has its largest target.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights)).cast("double"))
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = each.withColumns({
        "capped": F.coalesce(F.sum(F.col("source_size") * most).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "open": F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)),
        "total": F.sum("source_size").over(everything) * share,
    }).withColumn("level", (F.col("total") - F.col("capped")) / F.col("open"))
    fits = F.when(F.col("level") * F.col("weight") <= most * F.col("source_size"), F.col("level"))
    return level.withColumn("level", F.max(fits).over(everything)).select(
        "source", "source_size", F.least(
            F.coalesce(F.col("level") * F.col("weight"), F.col("source_size") * most),
            F.col("source_size") * most).alias("target"))


def _chance(item: Column, salt: int) -> Column:
    """A number from 0 to 1 that depends on the item alone, so that reruns agree."""
    return F.pmod(F.xxhash64(item["draw"], F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)


def _rounded(items: Column, kind: str, salt: int) -> Column:
    """Round a list of items pairwise: struct(open item, done items with 0 or 1 as part)."""
    item = ITEM.format(kind=kind)

    def meet(state: Column, new: Column) -> Column:
        old = state["open"]
        up, down = old["size"] * (1 - old["part"]), old["size"] * old["part"]
        new_up, new_down = new["size"] * (1 - new["part"]), new["size"] * new["part"]
        rise, fall = F.least(up, new_down), F.least(down, new_up)
        rises = _chance(new, salt) * (rise + fall) < fall

        def fixed(x: Column, part: Column | float) -> Column:
            return F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"),
                            (F.lit(part) if isinstance(part, float) else part).alias("part"), x["draw"].alias("draw"))

        def pair(done: Column, opened: Column) -> Column:
            return F.struct(opened.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))

        return (F.when(old.isNull(), F.struct(new.alias("open"), state["done"].alias("done")))
                .when(rises & (up <= new_down), pair(fixed(old, 1.0), fixed(new, (new_down - up) / new["size"])))
                .when(rises, pair(fixed(new, 0.0), fixed(old, (down + new_down) / old["size"])))
                .when(down <= new_up, pair(fixed(old, 0.0), fixed(new, (new_down + down) / new["size"])))
                .otherwise(pair(fixed(new, 1.0), fixed(old, (down - new_up) / old["size"]))))

    start = F.struct(F.lit(None).cast(item).alias("open"), F.array().cast(f"array<{item}>").alias("done"))
    return F.aggregate(items, start, meet)


def mix_sources(docs: DataFrame, folder: str, seed: int = 1, weights: tuple[int, ...] = (3, 1, 2),
                share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id, text and source; other columns are ignored. Returns doc_id,
    size (words of the text), source_size, target (as in ``source_targets``), copies
    and taken (size times copies). The words taken from a source differ from its
    target by at most half a document. Each document is taken the whole number below
    or above its expected copies. Texts without words (NULL, empty) have size 0
    and take the whole number below. Tables are written under ``folder``.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("bigint")
                .alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    copies = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    source_targets(sizes, weights, share, most).select(
        "*", F.floor(copies).alias("whole"), (copies - F.floor(copies)).alias("part"),
        F.xxhash64(F.col("source").isNull(), "source").alias("source_key")).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    draw = F.xxhash64("doc_id", F.lit(seed))
    counts = sizes.groupBy(F.xxhash64(F.col("source").isNull(), "source").alias("source_key")).agg(
        F.ceil(F.count("*") / LEAF).alias("leaves"))
    known = targets.join(counts, "source_key")
    items = sizes.withColumn("source_key", F.xxhash64(F.col("source").isNull(), "source")).filter("size > 0").join(
        known.select("source_key", "part", "leaves"), "source_key").select(
        "source_key", F.pmod(draw, "leaves").alias("node"),
        F.struct("doc_id", "size", "part", draw.alias("draw")).alias("item"))
    nodes = counts.agg(F.max("leaves")).first()[0] or 1
    level = 0
    while True:
        items.groupBy("source_key", "node").agg(F.array_sort(F.collect_list(F.struct(
            F.col("item.draw"), F.col("item.doc_id"), F.col("item"))))["item"].alias("items")).select(
            "source_key", "node", _rounded(F.col("items"), kind, seed + level).alias("state")).write.parquet(
            f"{folder}/rounded/level={level}")
        if nodes == 1:
            break
        nodes = -(-nodes // LEAF)
        items = spark.read.parquet(f"{folder}/rounded/level={level}").select(
            "source_key", F.floor(F.col("node") / LEAF).alias("node"), F.col("state.open").alias("item"))
        level += 1
    rounded = spark.read.parquet(f"{folder}/rounded")
    last = rounded.filter(F.col("level") == level).select("source_key", F.col("state.open").alias("x"))
    settled = rounded.select("source_key", F.explode("state.done").alias("x")).select(
        "source_key", "x.doc_id", "x.size", (F.col("x.part") > 0.5).cast("int").alias("up")).unionByName(
        last.select("source_key", "x.doc_id", "x.size",
                    (F.col("x.part") >= 0.5).cast("int").alias("up")))
    empty = sizes.filter("size = 0").select(
        F.xxhash64(F.col("source").isNull(), "source").alias("source_key"), "doc_id", "size", F.lit(0).alias("up"))
    return settled.unionByName(empty).join(targets, "source_key").select(
        "doc_id", "size", "source_size", "target", (F.col("whole") + F.col("up")).alias("copies"),
        (F.col("size") * (F.col("whole") + F.col("up"))).alias("taken"))


def mixed_documents(docs: DataFrame, folder: str, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all columns.

    Rows that share a doc_id are taken equally often, as the most frequent of them.
    """
    mix_sources(docs, folder, **options).groupBy("doc_id").agg(F.max("copies").alias("copies")).write.parquet(
        f"{folder}/copies")
    taken = docs.sparkSession.read.parquet(f"{folder}/copies").filter("copies > 0").select(
        F.col("doc_id").alias("taken_id"), F.sequence(F.lit(1).cast("bigint"), F.col("copies")).alias("times"))
    met = docs.join(taken, docs["doc_id"].eqNullSafe(taken["taken_id"]))
    return met.select(*[docs[c] for c in docs.columns], F.explode("times").alias("one of its copies")).select(
        docs.columns)
