"""Connected components of a graph given as pairs, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.staging import staged


def components(pairs: DataFrame) -> DataFrame:
    """One row (node, component) per node of the pairs (a, b), a below b.

    ``component`` is the smallest node reachable. Each pass links every node
    and its larger neighbours to its smallest neighbour, then every node and
    its smaller neighbours likewise, until only stars around the smallest
    nodes are left; the number of passes grows with the logarithm of the
    longest path. Each pass is written out, so a lost executor costs one.
    """
    edges, before = staged(pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))), None
    while True:
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if total == before:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(edges.select("v", "v").distinct()))
        before = total
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u")
        wide = larger.select(F.col("w").alias("u"), F.col("m").alias("v")).distinct()
        low = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = wide.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(near.union(low.select("u", F.col("m").alias("v"))).filter("u > v").distinct())
