"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.llm.corpus import frozen


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: the smallest node it is connected to.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest one, then its smaller neighbours. Each pass is
    a grouped minimum and a join, so a node with very many links is summed in
    parts and its join can be split.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = frozen(links.where("a <> b").select(larger, smaller).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        outer = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        outer = frozen(outer.where("a <> b").distinct())
        least = outer.groupBy("a").agg(F.min("b").alias("root"))
        inner = outer.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = frozen(inner.unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
