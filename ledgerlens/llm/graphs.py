"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _stars(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours, then every node and its smaller ones, at the least of them."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    joined = large.join(least, "a")
    return joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for each node but the smallest of a component.

    ``links`` has two columns of node ids, in any order and direction.  Links are turned into stars around the
    smallest nodes until nothing changes, in a number of rounds that grows with the logarithm of the longest path.
    Every round is written to the shared folder; only a count and a sum come to the driver.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    state = None
    while True:
        links = materialize(_stars(links), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
