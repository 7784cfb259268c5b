"""Connected components of an edge table, by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.sinks.stored import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node with the lowest of itself and its neighbours; counts before it shuffles, so hubs do no harm."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every u has one v, and no v is a u itself."""
    ends = pairs.select(F.col("u").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        pairs.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where(
        "below > 1 or below = 1 and above = 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge with the smallest node it can reach.

    edges has columns a and b; loops, nulls and repeated edges are ignored.
    Returns node and component for every node other than its component's
    smallest.  Each round is a few joins and sums over the edges, and the
    number of rounds grows with the logarithm of a component's width.
    """
    u, v = F.greatest("a", "b"), F.least("a", "b")
    pairs = stored(edges.where("a <> b").select(u.alias("u"), v.alias("v")).distinct())
    while not _are_stars(pairs):
        both = pairs.union(pairs.select("v", "u"))
        large = both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        low = _lowest(large)
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v")
        pairs = stored(small.union(low.select("u", "low")).distinct())
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
