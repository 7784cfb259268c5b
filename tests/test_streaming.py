"""Streaming jobs: stream equals batch across restarts, late rows, replays, live rule and dimension changes.

Messages are made up for the tests, except where the odd table set is replayed.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from shoptide.operators import logs as L
from shoptide.streaming import jobs as J

from .test_edge_cases import RULE_SCHEMA, T0, log, raw_rows


def write_file(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def stage_by_seq(df, folder, parts, prefix):
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        write_file(df.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step)),
                   folder, f"{prefix}{i:03d}")


def forget_last_commit(query, checkpoint):
    """Make the next start process the query's last micro-batch again."""
    for name in (f"{query.lastProgress['batchId']}", f".{query.lastProgress['batchId']}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def file_stream(spark, folder):
    """A stream that the caller opens, one file per micro-batch."""
    return (spark.readStream.schema("seq LONG, ingest_time TIMESTAMP, value STRING").option("maxFilesPerTrigger", 1)
            .parquet(f"{folder}/*"))


class Sent(list):
    """A sink function that remembers (output name, row); a batch sent again replaces what it sent before."""

    def __call__(self, rows, name, batch_id):
        self[:] = [kept for kept in self if kept[:2] != (batch_id, name)] + [(batch_id, name, row) for row in rows.collect()]

    def named(self, name):
        return [row for _, at, row in self if at == name]


def _pages_topic(spark, values):
    logs = L.repair_new_visitors(L.valid_logs(raw_rows(spark, values)))
    return J.page_topic(logs)


def test_bounces_are_decided_at_their_deadline(spark, tmp_path):
    work, sent = str(tmp_path), Sent()
    # Device a falls silent after its entry; a page from 2 s after it arrives only once the bounce is published.
    topic = _pages_topic(spark, [log("a", T0, page="home"), log("b", T0 + 30_000, page="x", last="y"), log("b", T0 + 31_000, page="x", last="y"),
                                 log("a", T0 + 2_000, page="cart", last="home")])
    topic = topic.withColumn("ingest_time", F.timestamp_millis(F.lit(T0) + (F.col("seq") - 1) * 30_000))
    for i in range(1, 5):
        write_file(topic.where(F.col("seq") == i), f"{work}/pages", f"p{i:03d}")
    J.run_to_end(J.start_bounce(spark, file_stream(spark, f"{work}/pages"), sent, f"{work}/ckpt", delay_ms=0, clamp_ms=0))
    assert [(batch_id, row["seq"]) for batch_id, name, row in sent if not name] == [(2, 1)]
    assert [(row["seq"], row["next_ts"]) for row in sent.named("withdrawn")] == [(1, T0 + 2_000)]


def _rules(spark, folder, rows):
    spark.createDataFrame(rows, RULE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/table_process.parquet")


def test_region_stream_drops_rows_behind_the_watermark(spark, tmp_path):
    from shoptide.plans.access_reports import region_pv_sql
    work = str(tmp_path)
    minute = 60_000
    # Made-up accesses: the third file holds a row two windows behind the watermark.
    files = [[(T0 + 1 * minute, "R1", "u1"), (T0 + 3 * minute, "R1", "u2")],
             [(T0 + 7 * minute, "R2", "u3")],
             [(T0 + 2 * minute, "R1", "late"), (T0 + 9 * minute, "R1", "u4")]]
    batches = [spark.createDataFrame(rows, "ms LONG, region STRING, user_id STRING").select(
        F.timestamp_millis("ms").alias("access_time"), "region", "user_id") for rows in files]
    batches += [J.end_of_input_access(spark), J.end_of_input_access(spark)]
    for i, df in enumerate(batches):
        write_file(df, f"{work}/src", f"p{i}")
        J.run_to_end(J.start_region_pv(spark, f"{work}/src/*", f"{work}/out", f"{work}/ckpt"))
    counts = spark.read.schema("region STRING, win_start TIMESTAMP, win_end TIMESTAMP, pv LONG").csv(f"{work}/out/*")
    got = sorted((r["region"], r["win_start"].minute, r["pv"]) for r in J.without_end_marker(counts).collect())
    assert got == [("R1", 0, 1), ("R1", 2, 1), ("R1", 8, 1), ("R2", 6, 1)]
    on_time = [r for rows in files for r in rows if r[2] != "late"]
    batch = region_pv_sql(spark, spark.createDataFrame(on_time, "ms LONG, region STRING, user_id STRING").select(
        F.timestamp_millis("ms").alias("access_time"), "region", "user_id"), view="on_time_accesses")
    assert sorted((r["region"], r["win_start"].minute, r["pv"]) for r in batch.collect()) == got
