"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the edges (`a`, `b`, both long) to the smallest node it can reach.

    Returns `node` and `component`. Each round links larger neighbours to the smallest one (a star
    for each node), then smaller neighbours likewise, until every node points at its component's
    smallest; the number of rounds grows with the logarithm of the longest path. Only two counters
    reach the driver. Minima are formed before the shuffle, so a node with very many links is no
    burden, and adaptive execution splits its rows in the joins.
    """
    directed = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    stars = edges.where("a != b").select(*directed).distinct().checkpoint()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
        larger = both.join(nearest, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        larger = larger.distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(smallest, "high")
        smaller = smaller.select("high", F.col("least").alias("low")).unionByName(
            smaller.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
        stars = smaller.distinct().checkpoint()
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = now
