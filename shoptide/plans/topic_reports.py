"""Reports on the raw topics themselves: how late records arrive per partition, and which offsets an archive lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions import timekeys as T
from shoptide.functions import variant as V
from shoptide.operators import changes as C
from shoptide.operators import logs as L
from shoptide.operators.quantiles import exact_medians
from shoptide.sinks.stored import stored
from shoptide.sources.tables import read_table

TOPICS = {"ods_base_log": "base_log", "ods_base_db_m": "base_db"}


def topic_records(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """All messages of a raw topic with their partition, offset and key, which are null where no position is known."""
    table = TOPICS[topic]
    places = read_table(spark, folder, f"{table}_position", ["seq", "topic_partition", "topic_offset", "msg_key"])
    return read_table(spark, folder, table).join(places, "seq", "left").select(
        F.lit(topic).alias("topic"), "topic_partition", "topic_offset", "ingest_time", "msg_key", "value", "seq")


def topic_lag_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and their median and largest arrival lag per topic, partition and UTC hour of arrival."""
    logs = L.parse_logs(read_table(spark, folder, "base_log"))
    logs = logs.select("seq", "ingest_time", F.when(F.col("reason").isNull(), V.integer(V.field(F.col("doc"), "$.ts"))).alias("ms"))
    changes = C.parse_changes(read_table(spark, folder, "base_db"))
    is_object = F.coalesce(F.col("reason") != "not_json", F.lit(True))
    changes = changes.select("seq", "ingest_time", F.when(is_object, F.try_multiply("ts", F.lit(1000))).alias("ms"))
    timed = []
    for topic, rows in (("ods_base_log", logs), ("ods_base_db_m", changes)):
        places = read_table(spark, folder, f"{TOPICS[topic]}_position", ["seq", "topic_partition"])
        timed.append(rows.join(places, "seq", "left").select(F.lit(topic).alias("topic"), "topic_partition", "ingest_time", "ms"))
    arrived = F.unix_millis("ingest_time")
    keys = ["topic", "topic_partition", "hour_start"]
    rows = stored(timed[0].union(timed[1]).select("topic", "topic_partition", T.utc_hour_of_millis(arrived).alias("hour_start"),
                                                  F.when(T.utc_date_of_millis(F.col("ms")).isNotNull(), arrived - F.col("ms")).alias("lag")))
    totals = rows.groupBy(*keys).agg(F.count("*").alias("messages"), F.count("lag").alias("timed"), F.max("lag").alias("max_lag_ms"))
    medians = exact_medians(rows, keys, "lag", 60_000)
    same = [F.col(f"t.{key}").eqNullSafe(F.col(f"m.{key}")) for key in keys]
    return totals.alias("t").join(medians.alias("m"), same, "left").select(
        *[f"t.{key}" for key in keys], "messages", "timed", F.col("median").alias("median_lag_ms"), "max_lag_ms")


def archive_days(archive: DataFrame) -> DataFrame:
    """What an archive of raw topics holds per topic, day and partition, and how many offsets are missing in between."""
    per_offset = archive.groupBy("topic", "day", "topic_partition", "topic_offset").agg(
        F.count("*").alias("n"), F.sum(F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")).alias("bytes"))
    span = F.max("topic_offset").cast("decimal(20,0)") - F.min("topic_offset") + 1
    return per_offset.groupBy("topic", "day", "topic_partition").agg(
        F.sum("n").alias("records"), F.min("topic_offset").alias("first_offset"), F.max("topic_offset").alias("last_offset"),
        (span - F.count("topic_offset")).cast("decimal(20,0)").alias("missing_offsets"), F.sum("bytes").alias("value_bytes"))


# Reports this module offers, by function name.
REPORTS = ("topic_lag_by_partition",)
