"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.session import stage


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (columns a, b: long).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to the smallest neighbour it has.
    The number of rounds grows with the logarithm of the longest chain.  Only
    one row of totals a round reaches the driver.  Returns (node, component);
    nodes without links to others are absent.
    """
    edges = stage(_downward(links))
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        edges = stage(_downward(small))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
