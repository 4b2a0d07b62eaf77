"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    met = edges.join(least, "a")
    return met.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))).filter("a != b").distinct()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the component's smallest node.

    Each contraction is written under ``folder``, so lost executors cost one step
    at most. A chain of n nodes needs about log n steps. Self links and repeated
    links are harmless; nodes may have any sortable type, and NULL nodes are left out.
    """
    spark = edges.sparkSession
    edges = edges.select("a", "b").filter("a != b")
    seen = None
    for step in range(1000):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
        larger = both.groupBy("a").agg(F.min("b").alias("least")).select(
            "a", F.least("a", "least").alias("least"))
        stars = both.join(larger, "a").filter("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        path = f"{folder}/stars-{step}"
        _towards_minimum(stars).write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
