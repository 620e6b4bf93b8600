"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm import frames


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root): each node of the links (a, b) with the smallest node it can reach.

    Every step hangs a node's neighbours on the smallest of them, first the larger ones,
    then the smaller ones, until only stars are left. A node with very many neighbours is
    summed up before the shuffle and never gathered.
    """
    edges = frames.stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("b", "root"), F.struct(F.col("a").alias("b"), "root"))).alias("e")).select(F.col("e.b").alias("a"), F.col("e.root").alias("b"))
        edges = frames.stage(small.where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
