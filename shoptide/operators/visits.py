"""Visit analysis over cleaned page logs: unique visits, bounces, sessions, funnels.

Per-device ordering is the heart of these operators, and one device (a test
rig, a crawler) can send a large share of all logs.  A window partitioned by
device alone would put that device's whole history into one task.  Instead
each device's timeline is cut into fixed event-time buckets: order-dependent
work runs per (device, bucket), and a small table with one row per
(device, bucket) carries what a bucket needs from its neighbours.  The hot
device's rows spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions import timekeys as T

DEFAULT_BUCKET_MS = T.MS_PER_HOUR
DEFAULT_BOUNCE_TIMEOUT_MS = 10_000


def _bucket(bucket_ms: int) -> Column:
    return F.floor(F.col("ts") / F.lit(bucket_ms))


def _order_key() -> Column:
    return F.struct(F.col("ts"), F.col("seq"))


def with_next_ts(pages: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``next_ts``: ts of the device's next page log in (ts, seq) order, or null.

    Inside a bucket ``lead`` finds the next row; the last row of a bucket takes
    the first ts of the device's next non-empty bucket, found with ``lead``
    over the per-bucket heads.
    """
    rows = pages.withColumn("bucket", _bucket(bucket_ms))
    in_bucket = Window.partitionBy("mid", "bucket").orderBy("ts", "seq")
    rows = rows.withColumn("next_in_bucket", F.lead("ts").over(in_bucket))
    heads = rows.groupBy("mid", "bucket").agg(F.min("ts").alias("head_ts"))
    next_head = heads.select(
        "mid", "bucket",
        F.lead("head_ts").over(Window.partitionBy("mid").orderBy("bucket")).alias("next_head_ts"))
    return (rows.join(next_head, ["mid", "bucket"], "left")
            .withColumn("next_ts", F.coalesce("next_in_bucket", "next_head_ts"))
            .drop("next_in_bucket", "next_head_ts", "bucket"))


def with_bounce_flag(pages: DataFrame, timeout_ms: int = DEFAULT_BOUNCE_TIMEOUT_MS,
                     bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``next_ts`` and ``is_bounce``: an entry page whose device shows no
    further page log within ``timeout_ms`` (a gap of exactly the timeout bounces,
    and so does one beyond what a bigint holds).

    The next page is any page log, entry or not; start logs must already be
    excluded from ``pages``.
    """
    rows = with_next_ts(pages, bucket_ms)
    bounce = F.col("is_entry") & (
        F.col("next_ts").isNull() | F.coalesce(F.try_subtract("next_ts", "ts") >= F.lit(timeout_ms), F.lit(True)))
    return rows.withColumn("is_bounce", bounce)


def bounces(pages: DataFrame, timeout_ms: int = DEFAULT_BOUNCE_TIMEOUT_MS,
            bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Entry pages that bounced: seq, mid, ts, page_id, next_ts."""
    return (with_bounce_flag(pages, timeout_ms, bucket_ms).where(F.col("is_bounce"))
            .select("seq", "mid", "ts", "page_id", "next_ts"))


def unique_visits(pages: DataFrame) -> DataFrame:
    """Each device's first-arrived entry page per UTC day.

    One row per (mid, day) with an entry page: the entry with the smallest
    seq.  A grouped min over a struct, so partial aggregation keeps a busy
    device-day to one row per map task before the shuffle.
    """
    first = F.min(F.struct("seq", "ts", "page_id", "is_new")).alias("first")
    return (pages.where(F.col("is_entry"))
            .withColumn("day", T.day_key(F.col("ts")))
            .groupBy("mid", "day").agg(first)
            .select("mid", "day", "first.ts", "first.seq", "first.page_id", "first.is_new"))


def sessions(pages: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Cut each device's page logs into visits starting at entry pages.

    A visit holds its entry page and the device's following page logs up to
    the next entry.  Logs before a device's first entry belong to no visit.
    The visit key (ts, seq of its entry) is a running max inside a bucket; a
    bucket's leading rows inherit the last entry of the earlier buckets.
    """
    rows = pages.withColumn("bucket", _bucket(bucket_ms))
    entry_key = F.when(F.col("is_entry"), _order_key())
    running = (Window.partitionBy("mid", "bucket").orderBy("ts", "seq")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("own_key", F.max(entry_key).over(running))
    last_entry = rows.groupBy("mid", "bucket").agg(F.max(entry_key).alias("last_key"))
    earlier = (Window.partitionBy("mid").orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = last_entry.select("mid", "bucket", F.max("last_key").over(earlier).alias("carried_key"))
    keyed = (rows.join(carried, ["mid", "bucket"], "left")
             .withColumn("visit", F.coalesce("own_key", "carried_key"))
             .where(F.col("visit").isNotNull()))
    return (keyed.groupBy("mid", "visit")
            .agg(F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("pages"),
                 F.min_by("page_id", _order_key()).alias("entry_page"),
                 F.max_by("page_id", _order_key()).alias("exit_page"))
            .select("mid", F.col("visit.seq").alias("start_seq"), F.col("visit.ts").alias("start_ts"),
                    "end_ts", "pages", "entry_page", "exit_page"))


FUNNEL_STEPS = ("good_detail", "cart", "trade", "payment")


def funnel(pages: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS, salt_buckets: int = 64) -> DataFrame:
    """Per device and UTC day, the ordered funnel step each device reaches.

    Step 1 is the device-day's earliest log of the first page; step k is the
    earliest log of page k after the log that reached step k-1.  Each step
    reads the topic again.  Returns (mid, day, reached) with reached in
    1..len(steps).
    """
    rows = (pages.where(F.col("page_id").isin(list(steps)))
            .select("mid", "seq", "ts", "page_id", T.day_key(F.col("ts")).alias("day"))
            .repartition(F.col("mid"), F.col("day"), F.pmod(F.xxhash64("seq"), F.lit(salt_buckets))))
    reached = (rows.where(F.col("page_id") == steps[0])
               .groupBy("mid", "day").agg(F.min(_order_key()).alias("at"))
               .withColumn("reached", F.lit(1)))
    result = reached.select("mid", "day", "reached")
    for k, page in enumerate(steps[1:], start=2):
        candidates = rows.where(F.col("page_id") == page).select("mid", "day", _order_key().alias("key"))
        reached = (candidates.join(reached.select("mid", "day", "at"), ["mid", "day"])
                   .where(F.col("key") > F.col("at"))
                   .groupBy("mid", "day").agg(F.min("key").alias("at"))
                   .withColumn("reached", F.lit(k)))
        result = result.unionByName(reached.select("mid", "day", "reached"))
    return result.groupBy("mid", "day").agg(F.max("reached").alias("reached"))
