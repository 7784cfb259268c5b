"""Which items lie in the same baskets, and how much more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_pairs(baskets: DataFrame, block: int = 256) -> DataFrame:
    """Count the baskets that hold both of two items.

    baskets has ``basket`` and ``item``; repeats and nulls are ignored.  Returns
    item_a < item_b with ``both``, ``with_a``, ``with_b`` (baskets) and ``lift``: how
    many times more often they meet than if items were dealt at random.  A
    basket's items are dealt into blocks of about ``block``, and each pair of
    blocks is a join key of its own, so a huge basket spreads over many tasks.
    """
    items = baskets.where("basket is not null and item is not null").distinct()
    sizes = items.groupBy("basket").agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = items.join(sizes, "basket").withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    left = dealt.select("basket", F.col("item").alias("item_a"), F.col("own").alias("block_a"), others.alias("block_b"))
    right = dealt.select("basket", F.col("item").alias("item_b"), F.col("own").alias("block_b"), others.alias("block_a"))
    both = left.join(right, ["basket", "block_a", "block_b"]).where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("both"))
    each = items.groupBy("item").agg(F.count("*").alias("n"))
    total = items.select("basket").distinct().agg(F.count("*").alias("baskets"))
    counted = (both.join(each.select(F.col("item").alias("item_a"), F.col("n").alias("with_a")), "item_a")
               .join(each.select(F.col("item").alias("item_b"), F.col("n").alias("with_b")), "item_b"))
    lift = F.col("both").cast("double") * total.scalar() / (F.col("with_a").cast("double") * F.col("with_b"))
    return counted.select("item_a", "item_b", "both", "with_a", "with_b", lift.alias("lift"))
