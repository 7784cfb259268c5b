"""Exact medians of large groups, from counts per value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """The smallest value that at least half of each group's values do not exceed.

    rows has the key columns and an integer ``value``; nulls are ignored, and a
    null key is a group of its own.  Values are first counted in ranges of
    ``width``; sums over these tell which range holds the median, and only there
    are single values counted.  So no task sees all rows of a group.
    """
    rows = rows.where(F.col(value).isNotNull()).withColumn("range", F.expr(f"`{value}` div {width}"))
    same = [F.col(f"r.{key}").eqNullSafe(F.col(f"m.{key}")) for key in keys]

    def reached(counts: DataFrame, by: str) -> DataFrame:
        """The first row of each group where the running count reaches the wanted rank, and the rank within it."""
        upto = F.sum("n").over(Window.partitionBy(*keys).orderBy(by))
        return (counts.withColumn("upto", upto).where("upto >= rank and upto - n < rank")
                .withColumn("rank", F.col("rank") - F.col("upto") + F.col("n")).drop("upto", "n"))

    ranges = rows.groupBy(*keys, "range").agg(F.count("*").alias("n"))
    half = F.ceil(F.sum("n").over(Window.partitionBy(*keys)) / 2)
    middle = reached(ranges.withColumn("rank", half), "range")
    inside = (rows.alias("r").join(middle.alias("m"), [*same, F.col("r.range") == F.col("m.range")])
              .groupBy(*[F.col(f"r.{key}") for key in keys], F.col(f"r.{value}"), "m.rank").agg(F.count("*").alias("n")))
    return reached(inside, value).select(*keys, F.col(value).alias("median"))
