"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwise.llm.texts import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per node of ``edges`` (a, b): node and component, the smallest node reachable.

    Every round links each node's larger neighbours to its smallest one, then
    each node and its smaller neighbours to the smallest of these. Components
    shrink to stars within a few rounds; no node's neighbours are ever gathered
    in one place. Rows with equal or null ends are ignored.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = stored(edges.filter(F.col("a") != F.col("b")).select(high, low).distinct(), "edges")
    before = None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = stored(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), "edges")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
