"""Connect alike items that meet in buckets, with as few comparisons as that takes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.operators.components import components
from shoptide.sinks.stored import stored

# Members of a large bucket that are compared in one step, and those that one task compares with them.
BLOCK, SHARE = 512, 2048
# Buckets of up to so many rows have all their members compared at once.
SMALL = 16
STAR_ROUNDS, FEW = 4, 16


def _hub() -> Column:
    return F.struct(F.col("id").alias("hub"), F.col("group").alias("hub_group"), F.col("sketch").alias("hub_sketch"))


def _pair() -> list[Column]:
    return [F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"),
            F.least("group", "hub_group").alias("low"), F.greatest("group", "hub_group").alias("high")]


def _in_small(members: DataFrame, near: Callable[[Column, Column], Column]) -> DataFrame:
    """Pair all members of each bucket that are near each other; for small buckets only."""
    other = members.select("bucket", _hub().alias("other")).select("bucket", "other.*")
    met = members.select("bucket", "id", "group", "sketch").join(other, "bucket")
    return met.where((F.col("id") < F.col("hub")) & near(F.col("sketch"), F.col("hub_sketch"))).select(*_pair()).distinct()


def _stars(members: DataFrame, near: Callable[[Column, Column], Column], turn: int) -> DataFrame:
    """Pair each id with one hub of its buckets that is near: at most one pair for each id, however large the buckets are.

    The first hubs are those that share most buckets with others, later ones are picked by hashes.
    """
    reach = F.col("reach") if turn == 0 else F.lit(turn).cast("long")
    hubs = members.groupBy("bucket").agg(F.max(F.struct(
        reach.alias("reach"), F.xxhash64(F.lit(turn), "id").alias("h"), _hub().alias("hub"))).alias("top"))
    met = members.join(hubs, "bucket").where((F.col("top.hub.hub_group") != F.col("group")) & near(F.col("sketch"), F.col("top.hub.hub_sketch")))
    best = met.groupBy("id").agg(F.max(F.struct("top.reach", "top.h", "top.hub.hub", "top.hub.hub_group", "group")).alias("best"))
    return best.select("id", "best.*").select(*_pair())


def _with_all(members: DataFrame, near: Callable[[Column, Column], Column]) -> DataFrame:
    """Compare all members of each bucket that are in different groups.

    Of two such members, one at least is outside the group of any third one, so
    only those outside are dealt into blocks, and every member meets each block.
    """
    main = members.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("id").alias("h"), "group"))["group"].alias("main"), F.count("*").alias("n"))
    members = stored(members.join(main, "bucket"))
    shares = F.ceil(F.col("n") / SHARE)
    blocks = (members.where("group <> main").groupBy("bucket", "n", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK)).alias("block"))
              .agg(F.collect_list(_hub()).alias("hubs")).select("bucket", "hubs", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)).alias("share")))
    dealt = members.withColumn("share", F.pmod(F.xxhash64(F.lit(1), "id"), shares))

    def wanted(hub: Column) -> Column:
        once = (F.col("group") == F.col("main")) | (F.col("id") < hub["hub"])  # two members outside the main group meet twice
        return (hub["hub_group"] != F.col("group")) & once & near(F.col("sketch"), hub["hub_sketch"])

    return dealt.join(blocks, ["bucket", "share"]).select("id", "group", F.inline(F.filter("hubs", wanted))).select(*_pair()).distinct()


def meeting(members: DataFrame) -> DataFrame:
    """The rows of members whose bucket holds another id too, once each, with the bucket's number of rows n."""
    bucket = Window.partitionBy("bucket")
    counted = members.select("*", F.min("id").over(bucket).alias("low"), F.max("id").over(bucket).alias("high"), F.count("*").over(bucket).alias("n"))
    return stored(counted.where("low <> high").drop("low", "high").distinct())


def linked_groups(members: DataFrame, near: Callable[[Column, Column], Column], confirm: Callable[[DataFrame], DataFrame],
                  sketches: DataFrame | None = None) -> DataFrame:
    """Connect ids that share a bucket and are confirmed to be alike.

    members has columns bucket and id, and sketch unless sketches (id, sketch)
    holds it, which keeps it out of buckets with one member.  What meeting()
    returns is taken as it is.  near tells from two sketches
    whether a pair can be alike, and confirm returns those of the pairs (a, b)
    that are.  Small buckets are compared whole at first.  In the next rounds each id
    of a large one is compared with one hub, which
    connects most copies of one original.  Buckets whose members are all in one
    group then need no more work.  In those left, all members of different groups
    are compared with each other, so no link is missed.  Returns node and
    component as components() does.
    """
    left = members if "n" in members.columns else meeting(members)
    if sketches is not None:
        left = left.join(sketches, "id")
    left = stored(left.withColumn("group", F.col("id")))
    groups, whole = None, False
    for turn in range(-1, STAR_ROUNDS + 1):
        if turn < 0:
            pairs = _in_small(left.where(F.col("n") <= SMALL), near)
        elif left.isEmpty():
            break
        else:
            whole = whole or turn == STAR_ROUNDS
            pairs = _with_all(left, near) if whole else _stars(left, near, turn)
        pairs = stored(pairs)
        links = confirm(pairs.select("a", "b")).select("a", "b").join(pairs, ["a", "b"])
        # Groups found before are single nodes now, so each round's graph is smaller than the last one's.
        merged = components(links.select(F.col("low").alias("a"), F.col("high").alias("b")))
        moved = stored(merged.select(F.col("node").alias("group"), F.col("component").alias("lower")))
        if groups is not None:
            earlier = groups.join(moved.withColumnRenamed("group", "component"), "component", "left")
            merged = earlier.select("node", F.coalesce("lower", "component").alias("component")).union(moved.toDF("node", "component"))
        groups = stored(merged)
        if whole:
            break
        # Hubs that connect few more ids leave little that another round would save.
        whole = turn >= 0 and FEW * moved.count() < pairs.count()
        if turn < 0:
            left = left.where(F.col("n") > SMALL)
            left = left.drop("n").join(left.groupBy("id").agg(F.sum("n").alias("reach")), "id")
        left = left.join(moved, "group", "left").withColumn("group", F.coalesce("lower", "group")).drop("lower")
        apart = left.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("bucket")
        left = stored(left.join(apart, "bucket", "left_semi"))
    return groups
