"""Connected components of a graph of links, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.llm.common import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node with a link to another, the smallest node it can reach.

    `links` has columns a and b; returns node and root. Each round links the larger
    neighbours of a node to its smallest one, then the smaller ones likewise, until
    every component is a star. The number of rounds grows with the logarithm of the
    longest chain.
    """
    links = stored(links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = (both.filter("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a")
        links = stored(smaller.select(F.col("b").alias("a"), F.col("root").alias("b"))
                       .unionByName(least.select("a", F.col("root").alias("b")))
                       .filter("a != b").distinct(), "links")
        # Sums that don't depend on order tell whether a round changed anything.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
