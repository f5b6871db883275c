"""Connected components of links between keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.tables import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a key to the smallest key around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a key and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(key, root) for each key in ``links`` but the roots; a root is its component's smallest key.

    ``links`` has two columns of 64-bit keys, in either order and repeated or not; null
    keys and links of a key to itself are ignored. No step gathers a component in one task:
    stars are rebuilt by grouped minima until nothing moves, and each pass is written.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    mark = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges = written(edges, "links")
    before, now = None, mark(edges)
    while now[0] and now != before:
        edges = written(_small_star(_large_star(edges)), "links")
        before, now = now, mark(edges)
    return edges.select(F.col("a").alias("key"), F.col("b").alias("root"))
