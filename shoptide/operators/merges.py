"""Incremental maintenance of derived tables: merge a new batch into the existing table.

Each merge gives the same table as recomputing from all input, but reads only
the existing table and the new batch.  Tables keep the ordering key of their
latest input (``latest_seq``) so a later batch can tell whether it is newer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.functions import variant as V

PROFILE_FIELDS = ("brand", "model", "os", "app_version", "channel", "area")


def device_profiles(logs: DataFrame) -> DataFrame:
    """Profiles from valid logs, keeping the (ts, seq) of each device's latest log."""
    fields = [V.as_string(V.field(F.col("doc"), f"$.common.{f}")).alias(f) for f in PROFILE_FIELDS]
    latest = F.max_by(F.struct(F.struct("ts", "seq").alias("key"), *fields), F.struct("ts", "seq"))
    return (logs.groupBy("mid")
            .agg(latest.alias("l"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("logs"))
            .select("mid", *[F.col(f"l.{f}").alias(f) for f in PROFILE_FIELDS], "first_ts", "last_ts", "logs",
                    F.col("l.key").alias("latest_key")))


def merge_device_profiles(current: DataFrame, batch_logs: DataFrame) -> DataFrame:
    """Merge a batch of valid logs into an existing profile table by mid."""
    both = current.unionByName(device_profiles(batch_logs))
    latest = F.max_by(F.struct(*PROFILE_FIELDS), "latest_key")
    return (both.groupBy("mid")
            .agg(latest.alias("l"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                 F.sum("logs").alias("logs"), F.max("latest_key").alias("latest_key"))
            .select("mid", *[F.col(f"l.{f}").alias(f) for f in PROFILE_FIELDS], "first_ts", "last_ts", "logs",
                    "latest_key"))


def order_status(changes: DataFrame) -> DataFrame:
    """Order status from order changes (seq, ts, order_id, order_status, operate_time), with latest_seq."""
    latest = F.max_by(F.struct("order_status", "operate_time", "ts", "seq"), "seq")
    return (changes.groupBy("order_id").agg(latest.alias("l"), F.count(F.lit(1)).alias("changes"))
            .select("order_id", "l.order_status", "l.operate_time", F.col("l.ts").alias("last_ts"), "changes",
                    F.col("l.seq").alias("latest_seq")))


def merge_order_status(current: DataFrame, batch_changes: DataFrame) -> DataFrame:
    """Merge a batch of order changes into an existing order-status table by order id."""
    both = current.unionByName(order_status(batch_changes))
    latest = F.max_by(F.struct("order_status", "operate_time", "last_ts"), "latest_seq")
    return (both.groupBy("order_id")
            .agg(latest.alias("l"), F.sum("changes").alias("changes"), F.max("latest_seq").alias("latest_seq"))
            .select("order_id", "l.order_status", "l.operate_time", "l.last_ts", "changes", "latest_seq"))


def merge_history(current: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Append new dimension versions to an existing history, closing each row's open version.

    ``new_versions`` is the history of the new changes alone (versions from 1,
    ``attrs`` as after each change, starting from an empty row).  Each new
    version's map is completed with the open version's columns (new values
    win); a version whose completed map equals the one before it (or the
    open version) changes nothing and is dropped.  The rest are numbered on
    from the open version, which is closed at the first new ``valid_from``.
    """
    key = ["dim_table", "row_key"]
    newest_first = Window.partitionBy(*key).orderBy(F.col("version").desc())
    open_versions = (current.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") == 1)
                     .select(*key, F.col("version").alias("_open_version"), F.col("attrs").alias("_open_attrs")))
    completed = F.when(F.col("_open_attrs").isNull(), F.col("attrs")).otherwise(
        F.map_concat(F.map_filter("_open_attrs", lambda k, _v: ~F.array_contains(F.map_keys(F.col("attrs")), k)),
                     F.col("attrs")))
    entries = F.array_sort(F.map_entries(F.col("attrs")))
    in_order = Window.partitionBy(*key).orderBy("version")
    candidates = (new_versions.join(open_versions, key, "left").withColumn("attrs", completed)
                  .withColumn("_entries", entries))
    before = F.coalesce(F.lag("_entries").over(in_order), F.array_sort(F.map_entries(F.col("_open_attrs"))))
    kept = (candidates.withColumn("_before", before)
            .where(F.col("_before").isNull() | ~F.col("_entries").eqNullSafe(F.col("_before"))))
    kept = kept.select(
        *key, (F.coalesce(F.col("_open_version"), F.lit(0)) + F.row_number().over(in_order)).cast("int")
        .alias("version"), "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
        "change_seq", "attrs")
    first_new = kept.groupBy(*key).agg(F.min_by("valid_from", "version").alias("_close_at"))
    closed = (current.join(first_new, key, "left").join(open_versions.select(*key, "_open_version"), key, "left")
              .withColumn("valid_to", F.when((F.col("version") == F.col("_open_version"))
                                             & F.col("_close_at").isNotNull(), F.col("_close_at"))
                          .otherwise(F.col("valid_to")))
              .select(*current.columns))
    return closed.unionByName(kept.select(*current.columns))
