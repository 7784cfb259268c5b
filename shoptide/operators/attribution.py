"""The last of a user's events before each of their orders.

Events and orders are merged on one timeline per user, cut into time buckets.
Inside a bucket the last event is carried forward to the orders after it; a small
table with one row per user and bucket carries it into later buckets.  So no
order meets every event of its user, and a user with very many events spreads
over as many tasks as they have buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(orders: DataFrame, events: DataFrame, reach: int, bucket: int = 600_000) -> DataFrame:
    """Add ``last`` to each row of orders: the newest event of its user from ``reach`` before its time up to its time.

    Both have ``user`` and ``at`` (an epoch number); events also have ``event``, a
    struct whose first fields are ``at`` and what breaks ties, and which is what
    ``last`` returns.  Both bounds count.  Orders without a user or time, or
    without such an event, keep a null.
    """
    columns = F.struct(*[F.col(name) for name in orders.columns])
    kind = events.select("event").schema["event"].dataType
    none = F.lit(None)
    line = (events.where("user is not null and at is not null").select("user", "at", F.lit(0).alias("kind"), "event",
                                                                       none.cast(orders.select(columns).schema[0].dataType).alias("order"))
            .unionByName(orders.select("user", "at", F.lit(1).alias("kind"), none.cast(kind).alias("event"), columns.alias("order"))))
    line = line.withColumn("bucket", F.expr(f"at div {bucket}"))
    newest = line.where("kind = 0").groupBy("user", "bucket").agg(F.max("event").alias("newest"))
    # Buckets that only hold orders take part too, so that each one finds what came before it.
    marks = line.where("kind = 1 and user is not null and at is not null").select("user", "bucket").distinct()
    before = Window.partitionBy("user").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (marks.join(newest, ["user", "bucket"], "full").withColumn("carried", F.max("newest").over(before)).drop("newest"))
    inside = Window.partitionBy("user", "bucket").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (line.withColumn("inside", F.max("event").over(inside)).where("kind = 1")
             .join(carried, ["user", "bucket"], "left").withColumn("last", F.coalesce("inside", "carried")))
    in_reach = F.col("user").isNotNull() & (F.try_subtract("at", "last.at") <= reach)
    return found.select("order.*", F.when(in_reach, F.col("last")).alias("last"))
