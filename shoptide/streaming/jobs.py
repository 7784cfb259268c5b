"""Structured Streaming jobs of the warehouse.

Every job reads a topic: a folder of message files, or any stream the caller
passes in.  It keeps one checkpoint location per query, and writes each
micro-batch into folders named by the batch id, so a replayed batch changes
nothing, or hands it to the caller's function (see ``sinks.batches.publisher``).  Jobs
chain through those folders: the log split writes start, page and display
topics that the unique-visit and bounce jobs read; change routing writes fact
topics that the wide-order job reads, and a versioned dimension store that
lookups read.

Functions return the started ``StreamingQuery``; pass ``trigger`` (default:
process what is available, then stop) to run continuously instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from shoptide.functions import timekeys as T
from shoptide.functions import variant as V
from shoptide.operators import capture as CP
from shoptide.operators import changes as C
from shoptide.operators import dimensions as D
from shoptide.operators import logs as L
from shoptide.operators import mirror as M
from shoptide.operators import orders as O
from shoptide.plans.access_reports import region_pv_sql
from shoptide.sinks.batches import Publish, batch_path, publisher, read_batches, write_batch
from shoptide.sinks.dimstore import DimensionStore
from shoptide.sinks.snapshots import Snapshots
from shoptide.sources.rules import RuleSetError, read_rules, validate_rules
from shoptide.sources.topics import PAGE_ACCESS_SCHEMA, RECORD_SCHEMA, open_topic, read_topic_stream
from shoptide.streaming import state as S

AVAILABLE_NOW = {"availableNow": True}
DEVICE_GROUPS = 1024

REPAIR_COLUMNS = ("mid STRING, seq LONG, ingest_time TIMESTAMP, value STRING, ts LONG, is_new STRING, "
                  "is_new_sent STRING, claim BOOLEAN, is_start BOOLEAN, page_id STRING, is_entry BOOLEAN")


def _start(df: DataFrame, name: str, checkpoint: str, sink: Callable[[DataFrame, int], None],
           trigger: dict | None) -> StreamingQuery:
    writer = (df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
              .foreachBatch(sink).trigger(**(trigger or AVAILABLE_NOW)))
    return writer.start()


@contextmanager
def _computed(batch: DataFrame) -> Iterator[DataFrame]:
    """The micro-batch, computed once and whole.

    Spark saves the state of a stateful job only for partitions that something
    reads, and a replayed batch whose folders are complete writes nothing.
    """
    batch = batch.persist()
    try:
        batch.count()
        yield batch
    finally:
        batch.unpersist()


def _spread(batch: DataFrame) -> DataFrame:
    """The micro-batch dealt over all cores; a topic file may be one block, which a single task would parse."""
    return batch.repartition(batch.sparkSession.sparkContext.defaultParallelism, "seq")


def _by_device_group(rows: DataFrame):
    """Rows grouped so that a device's rows meet its state; a checkpoint holds state by group, so the number must stay as it is."""
    return rows.withColumn("device_group", F.pmod(F.xxhash64("mid"), F.lit(DEVICE_GROUPS))).groupBy("device_group")


def _clock(ts: F.Column, clamp_ms: int | None, arrival: str = "ingest_time") -> F.Column:
    """Event time for watermarking: the event time, but from ``clamp_ms`` before arrival up to arrival.

    With a clamp, a row that arrives long after its event time still counts
    as on time for the watermark, so the engine drops nothing; the state
    functions assess it by its event time.  A row dated in the future cannot
    move the watermark past rows that are still to come.
    """
    if clamp_ms is None:
        return ts
    arrived = F.unix_millis(F.col(arrival))
    return F.least(F.greatest(ts, arrived - F.lit(clamp_ms)), arrived)


# Behaviour logs ---------------------------------------------------------------

def start_log_split(spark: SparkSession, source: str | DataFrame, output: str | Publish, checkpoint: str,
                    trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean the behaviour-log topic: rejects, new-visitor repair, start/page/display topics.

    Writes ``<output>/start``, ``page`` and ``display`` topic folders (seq,
    ingest_time, value as JSON), ``rows`` (the split as rows) and ``rejects``
    (with reasons).  The repair keeps each device's claim day in state.
    """
    raw = _spread(open_topic(spark, source, max_files_per_trigger=max_files_per_trigger))
    publish = publisher(output)
    rejects = (L.log_rejects(raw)
               .select(F.lit(None).cast("string").alias("mid"), "seq", "ingest_time", "value",
                       F.col("reason")))
    valid = (L.valid_logs(raw).drop("doc").withColumn("is_new_sent", F.col("is_new"))
             .select("mid", "seq", "ingest_time", "value", "ts", "is_new", "is_new_sent", "claim",
                     "is_start", "page_id", "is_entry"))
    repaired = _by_device_group(valid).applyInPandasWithState(
        S.repair_claims, REPAIR_COLUMNS, S.REPAIR_STATE, "append", "NoTimeout")
    both = repaired.withColumn("reason", F.lit(None).cast("string")).unionByName(
        rejects, allowMissingColumns=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        with _computed(batch) as batch:
            publish(batch.where(F.col("reason").isNotNull()).select("seq", "ingest_time", "value", "reason"), "rejects", batch_id)
            logs = V.with_parsed(batch.where(F.col("reason").isNull()))
            docs = logs.withColumn("value", L.repaired_document(logs))
            publish(docs.where(F.col("is_start")).select("seq", "ingest_time", "value"), "start", batch_id)
            publish(docs.where(~F.col("is_start")).select("seq", "ingest_time", "value"), "page", batch_id)
            publish(L.display_documents(L.page_logs(logs)).drop("page_id"), "display", batch_id)
            publish(L.split_rows(logs), "rows", batch_id)

    return _start(both, "log_split", checkpoint, sink, trigger)


def _page_stream(spark: SparkSession, pages: str | DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    raw = _spread(open_topic(spark, pages, max_files_per_trigger=max_files_per_trigger))
    return L.page_logs(L.valid_logs(raw)).drop("doc")


def start_unique_visit(spark: SparkSession, pages_topic: str | DataFrame, output: str | Publish, checkpoint: str,
                       retention_ms: int = 2 * 86_400_000, clamp_ms: int = 60_000, delay_ms: int = 120_000,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish each device's first-arrived entry page of every UTC day, once.

    A device-day's mark stays in state for ``retention_ms`` after the day
    ends (or after its latest row arrived, if later), so state does not grow
    with the number of days seen.  Published device-days are also written by day
    below ``<checkpoint>_published``, where those that arrive after their mark
    may have gone are looked up.
    """
    entries = (_page_stream(spark, pages_topic, max_files_per_trigger).where(F.col("is_entry"))
               .withColumn("clock", _clock(F.col("ts"), clamp_ms))
               .withColumn("event_time", F.timestamp_millis("clock"))
               .withWatermark("event_time", f"{delay_ms} milliseconds")
               .select("mid", T.day_key(F.col("ts")).alias("day"), "ts", "seq", "page_id", "is_new",
                       "clock", "event_time"))
    firsts = _by_device_group(entries).applyInPandasWithState(
        S.make_first_visit(retention_ms),
        "mid STRING, day STRING, ts LONG, seq LONG, page_id STRING, is_new STRING, late BOOLEAN",
        S.FIRST_VISIT_STATE, "append", "EventTimeTimeout")
    publish, known = publisher(output), f"{checkpoint}_published"

    def sink(batch: DataFrame, batch_id: int) -> None:
        with _computed(batch) as batch:
            days = [row["day"] for row in batch.where("late").select("day").distinct().collect()]  # one value a calendar day
            visits = batch.drop("late")
            if days and batch_id:
                earlier = (spark.read.schema("mid STRING, day STRING, batch_id LONG").option("basePath", known).parquet(known)
                           .where(F.col("day").isin(days) & (F.col("batch_id") < batch_id)))
                visits = visits.join(earlier, ["mid", "day"], "left_anti").select(*visits.columns)
            write_batch(visits.select("mid", "day"), known, batch_id, partition_by=["day"])
            publish(visits, "", batch_id)

    return _start(firsts, "unique_visit", checkpoint, sink, trigger)


def start_bounce(spark: SparkSession, pages_topic: str | DataFrame, output: str | Publish, checkpoint: str,
                 timeout_ms: int = 10_000, delay_ms: int = 120_000, clamp_ms: int | None = 60_000,
                 retention_ms: int = 86_400_000, horizon_ms: int | None = None, trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish entry pages with no further page log of the device within ``timeout_ms``.

    Event time is the log's ``ts`` with a watermark ``delay_ms`` behind the
    largest seen.  With ``clamp_ms`` set, late rows are assessed instead of
    dropped (see ``_clock``); with ``clamp_ms=None`` rows behind the
    watermark are dropped.  An entry followed by silence is published, with
    no next time, once the watermark passes its deadline; a larger
    ``horizon_ms`` waits so long for the time of the next log.  If a log from
    within the timeout arrives after that, the entry's row is written again to
    ``<output>_withdrawn``, as long as it is no older than ``retention_ms``.
    """
    pages = _page_stream(spark, pages_topic, max_files_per_trigger)
    clocked = (pages.withColumn("clock", _clock(F.col("ts"), clamp_ms))
               .withColumn("event_time", F.timestamp_millis("clock"))
               .withWatermark("event_time", f"{delay_ms} milliseconds")
               .select("mid", "ts", "seq", "page_id", "is_entry", "clock", "event_time"))
    detected = _by_device_group(clocked).applyInPandasWithState(
        S.make_bounce_detector(timeout_ms, retention_ms, timeout_ms if horizon_ms is None else horizon_ms), S.BOUNCE_OUTPUT, S.BOUNCE_STATE,
        "append", "EventTimeTimeout")
    publish = publisher(output, joint="_")

    def sink(batch: DataFrame, batch_id: int) -> None:
        with _computed(batch) as batch:
            publish(batch.where("not withdrawn").drop("withdrawn"), "", batch_id)
            publish(batch.where("withdrawn").drop("withdrawn"), "withdrawn", batch_id)

    return _start(detected, "bounce", checkpoint, sink, trigger)


def start_region_pv(spark: SparkSession, source: str | DataFrame, output: str | Publish, checkpoint: str, delay: str = "0 seconds",
                    trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Two-minute tumbling counts per region over a SQL view, emitted when the watermark closes a window."""
    accesses = (open_topic(spark, source, PAGE_ACCESS_SCHEMA, max_files_per_trigger)
                .withWatermark("access_time", delay))
    counts = region_pv_sql(spark, accesses, view="page_access_stream")

    publish = publisher(output, fmt="csv")

    def sink(batch: DataFrame, batch_id: int) -> None:
        with _computed(batch) as batch:
            publish(batch, "", batch_id)

    return _start(counts, "region_pv", checkpoint, sink, trigger)


# Database changes ---------------------------------------------------------------

class RuleBook:
    """The routing rules of each micro-batch, kept below ``folder``.

    ``load_rules`` reads them anew for every batch, and each reload replaces the
    whole rule set.  A reload that finds no valid rule set keeps the last good
    one, also after a restart; the job fails only if there never was one.  A
    replayed batch is routed by the rules it had before.
    """

    def __init__(self, spark: SparkSession, load_rules: Callable[[], DataFrame], folder: str):
        self.spark = spark
        self.load_rules = load_rules
        self.folder = folder

    def load(self, batch_id: int) -> tuple[DataFrame, int]:
        try:
            write_batch(validate_rules(self.load_rules())[0], self.folder, batch_id)
            used = batch_id
        except RuleSetError:
            try:
                used = read_batches(self.spark, self.folder).agg(F.max("batch_id")).first()[0]
            except AnalysisException:  # no batch has kept any rules
                used = None
            if used is None:
                raise
        return validate_rules(self.spark.read.parquet(batch_path(self.folder, used)))


def start_cdc_route(spark: SparkSession, source: str | DataFrame, rules: str | Callable[[], DataFrame],
                    output: str | Publish, checkpoint: str, dims_root: str | None = None,
                    trigger: dict | None = None, max_files_per_trigger: int | None = None,
                    on_batch: Callable[[DataFrame, DimensionStore, int], None] | None = None) -> StreamingQuery:
    """Validate shop changes and route them by the rule table, every micro-batch.

    Publishes fact messages (kept data as JSON, with the topic each one goes to)
    as ``facts``, routing rows as ``routes``, unmatched valid changes as
    ``unrouted`` and invalid ones as ``rejects``, and upserts dimension changes
    into the store at ``dims_root`` (default: ``<output>/dims``).  ``rules`` is
    the folder that holds the rule table, or a function that reads it, such as
    one that calls ``read_rules_jdbc``; it is read again for each batch.
    ``on_batch(routed, store, batch_id)`` runs before the dimensions of the
    batch are applied, for lookups that must see only earlier batches.
    """
    raw = open_topic(spark, source, max_files_per_trigger=max_files_per_trigger)
    store = DimensionStore(spark, dims_root or (f"{output}/dims" if isinstance(output, str) else f"{checkpoint}_dims"))
    rule_book = RuleBook(spark, rules if callable(rules) else lambda: read_rules(spark, rules), f"{checkpoint}_rules")
    publish = publisher(output)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rules, count = rule_book.load(batch_id)
        with _computed(_spread(batch)) as batch:
            parsed = C.parse_changes(batch)
            publish(parsed.where(F.col("reason").isNotNull()).select("seq", "ingest_time", "value", "reason"), "rejects", batch_id)
            valid = parsed.where(F.col("reason").isNull()).drop("reason")
            routed = C.route_changes(valid, rules, count).persist()
            publish(routed.select("seq", "source_table", "operate_type", "sink_type", "sink_table", "columns"), "routes", batch_id)
            facts = routed.where(F.col("sink_type") == "kafka").select(
                "seq", "ingest_time", F.to_json("data").alias("value"), F.col("sink_table").alias("topic"))
            publish(facts, "facts", batch_id)
            publish(C.unrouted_changes(valid, rules, count), "unrouted", batch_id)
            store.define_tables(D.table_definitions(rules))
            if on_batch is not None:
                on_batch(routed, store, batch_id)
            store.apply(D.dimension_changes(routed), batch_id)
            routed.unpersist()

    return _start(raw, "cdc_route", checkpoint, sink, trigger)


def start_table_mirror(spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, buckets: int = 64,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a current copy of every source table from its change topic, deletes included.

    The copy is a ``DimensionStore(spark, output, buckets)``, whose ``rows`` reads one
    table and whose ``state`` reads all.  Columns that first appear later are
    added.  Each micro-batch publishes one new version; ``buckets`` should grow
    with the tables, and stays as it is for an existing copy.
    """
    raw = open_topic(spark, source, max_files_per_trigger=max_files_per_trigger)
    store = DimensionStore(spark, output, buckets)

    def sink(batch: DataFrame, batch_id: int) -> None:
        with _computed(M.row_changes(C.valid_changes(_spread(batch)))) as rows, _computed(M.renewed_rows(rows)) as renewed:
            store.write_cells(M.current_cells(rows, renewed), batch_id, renewed.select("dim_table", "row_key"))

    return _start(raw, "table_mirror", checkpoint, sink, trigger)


def start_change_capture(spark: SparkSession, source: str | DataFrame, output: str | Publish, checkpoint: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Convert captured row changes to the change records that ``start_cdc_route`` reads.

    Publishes them as ``changes`` (seq, ingest_time, value) and messages that
    cannot be converted as ``rejects``; tombstones are skipped.
    """
    raw = open_topic(spark, source, max_files_per_trigger=max_files_per_trigger)
    publish = publisher(output)

    def sink(batch: DataFrame, batch_id: int) -> None:
        with _computed(_spread(batch)) as batch:
            publish(CP.to_change_records(batch).select("seq", "ingest_time", "value"), "changes", batch_id)
            publish(CP.capture_rejects(batch), "rejects", batch_id)

    return _start(raw, "change_capture", checkpoint, sink, trigger)


# Orders ----------------------------------------------------------------------------

def _fact_stream(spark: SparkSession, facts: str | DataFrame, topic: str, max_files_per_trigger: int | None) -> DataFrame:
    """One topic of the routed facts, from their folder or a stream with a topic column."""
    raw = (facts.where(F.col("topic") == topic) if isinstance(facts, DataFrame) else
           read_topic_stream(spark, f"{facts}/*/topic={topic}", max_files_per_trigger=max_files_per_trigger))
    return raw.select("seq", "ingest_time", F.lit(topic).alias("sink_table"),
                      V.object_map(V.parse(F.col("value"))).alias("data"))


def _stored_facts(spark: SparkSession, like: DataFrame, folder: str, days: list[int]) -> DataFrame:
    """The headers or lines that all batches have stored, created on one of days."""
    schema = StructType([*like.schema.fields, StructField("batch_id", LongType())])
    return spark.read.schema(schema).option("basePath", folder).parquet(folder).where(F.col("day").isin(days))


def start_order_wide(spark: SparkSession, facts: str | DataFrame, dims_root: str, output: str | Publish, checkpoint: str,
                     lower_s: int = -O.DEFAULT_BAND_S, upper_s: int = O.DEFAULT_BAND_S, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Join order headers and lines however late either arrives, enrich, publish wide rows.

    Each micro-batch stores its accepted headers and lines by creation day
    below ``<checkpoint>_facts``.  It joins its headers with all lines stored so
    far, and its lines with the headers of earlier batches, reading only the
    days that its own rows can meet.  Rejected ones go to ``<output>_rejects``
    with their reason.  Dimension attributes come from the newest version.
    """
    both = _fact_stream(spark, facts, O.HEADER_TOPIC, max_files_per_trigger).unionByName(
        _fact_stream(spark, facts, O.LINE_TOPIC, max_files_per_trigger))
    store, publish, kept = DimensionStore(spark, dims_root), publisher(output, joint="_"), f"{checkpoint}_facts"

    def sink(batch: DataFrame, batch_id: int) -> None:
        with _computed(batch) as batch:
            parsed = {"header": O.parse_headers(batch), "line": O.parse_lines(batch)}
            rejected = [df.where(F.col("reject").isNotNull()).select(F.lit(kind).alias("kind"), F.col(f"{kind}_seq").alias("seq"), "reject")
                        for kind, df in parsed.items()]
            messages = batch.select("seq", "ingest_time", F.to_json("data").alias("value"))
            publish(rejected[0].union(rejected[1]).join(messages, "seq"), "rejects", batch_id)
            new = {kind: O.accepted(df).withColumn("day", F.floor(F.col(f"{kind}_sec") / 86_400)) for kind, df in parsed.items()}
            for kind, df in new.items():
                write_batch(df, f"{kept}/{kind}", batch_id, partition_by=["day"])
            # A line lies between lower_s and upper_s after its header, so few days can hold a partner.
            reach = 1 + max(abs(lower_s), abs(upper_s)) // 86_400
            days = new["header"].select("day").union(new["line"].select("day")).distinct()
            near = days.select(F.explode(F.sequence(F.col("day") - reach, F.col("day") + reach)).alias("day")).distinct()
            days = [row["day"] for row in near.collect()]  # at most one value per calendar day
            headers, lines = (_stored_facts(spark, df, f"{kept}/{kind}", days) for kind, df in new.items())
            this, earlier = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
            side = lambda df, which: df.where(which).drop("batch_id", "day")
            pairs = O.interval_join(side(headers, this), side(lines, this | earlier), lower_s, upper_s).unionByName(
                O.interval_join(side(headers, earlier), side(lines, this), lower_s, upper_s))
            publish(O.enrich_wide(O.wide_rows(pairs), store.state()).select(*O.WIDE_COLUMNS), "", batch_id)

    return _start(both, "order_wide", checkpoint, sink, trigger)


def start_order_wide_on_time(spark: SparkSession, facts: str | DataFrame, dims_root: str, output: str | Publish, checkpoint: str,
                             lower_s: int = -O.DEFAULT_BAND_S, upper_s: int = O.DEFAULT_BAND_S,
                             delay: str = "3 seconds", trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Join order headers and lines by event time, without those that arrive behind the watermark.

    The watermark follows the creation times at a distance of ``delay``, so
    Spark keeps only recent rows in state.  Use ``start_order_wide`` where
    late rows count.
    """
    clock = lambda df, column, name: df.withColumn(name, F.timestamp_seconds(column)).withWatermark(name, delay)
    headers = clock(O.accepted(O.parse_headers(_fact_stream(spark, facts, O.HEADER_TOPIC, max_files_per_trigger))),
                    "header_sec", "h_time")
    lines = clock(O.accepted(O.parse_lines(_fact_stream(spark, facts, O.LINE_TOPIC, max_files_per_trigger))),
                  "line_sec", "l_time")
    cond = ((lines["line_order_id"] == headers["order_id"])
            & (lines["l_time"] >= headers["h_time"] + F.expr(f"INTERVAL {lower_s} seconds"))
            & (lines["l_time"] <= headers["h_time"] + F.expr(f"INTERVAL {upper_s} seconds")))
    wide = O.wide_rows(headers.join(lines, cond, "inner"))
    store, publish = DimensionStore(spark, dims_root), publisher(output)

    def sink(batch: DataFrame, batch_id: int) -> None:
        with _computed(batch) as batch:
            publish(O.enrich_wide(batch, store.state()).select(*O.WIDE_COLUMNS), "", batch_id)

    return _start(wide, "order_wide_on_time", checkpoint, sink, trigger)


# Running to completion ----------------------------------------------------------

def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with the default trigger and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


END_OF_INPUT_DEVICE = "__end_of_input__"
END_OF_INPUT_TS = 7_258_118_400_000  # 2200-01-01 00:00:00 UTC in epoch milliseconds


def end_of_input_marker(spark: SparkSession, seq: int) -> DataFrame:
    """A page-log message that closes a bounded replay.

    Its event time lies two centuries ahead, so the watermark passes
    every pending deadline and the bounce job publishes what it still holds.
    It comes from a reserved device and is not an entry page, so it yields
    no output row itself.
    """
    value = ('{"common":{"mid":"%s","is_new":"0"},"page":{"page_id":"end","last_page_id":"end"},"ts":%d}'
             % (END_OF_INPUT_DEVICE, END_OF_INPUT_TS))
    return spark.createDataFrame([(seq, value)], "seq LONG, value STRING").select(
        "seq", F.timestamp_millis(F.lit(END_OF_INPUT_TS)).alias("ingest_time"), "value")


def end_of_input_access(spark: SparkSession) -> DataFrame:
    """A page access that closes a bounded replay: its time lies two centuries
    ahead, so every open window closes; its region is null and its window is
    dropped by ``without_end_marker``."""
    return spark.createDataFrame([(None, None)], "region STRING, user_id STRING").select(
        F.timestamp_millis(F.lit(END_OF_INPUT_TS)).alias("access_time"), "region", "user_id")


def without_end_marker(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("win_start") < F.timestamp_millis(F.lit(END_OF_INPUT_TS)))


def line_price_lookup(routed: DataFrame, store: DimensionStore) -> DataFrame:
    """Order lines of a micro-batch looked up in the newest published product dimension.

    Called before the batch's own dimension changes are applied, so an update
    is visible from the next micro-batch on.  Columns: line_seq, sku_id (text),
    found, price (stored text).
    """
    probes = (C.with_text_data(routed.where(F.col("sink_table") == O.LINE_TOPIC))
              .select(F.col("seq").alias("line_seq"), F.try_element_at("text_data", F.lit("sku_id")).alias("sku_id")))
    skus = store.rows("dim_sku_info", ["price"])
    return D.lookup(probes, F.col("sku_id"), skus, ["price"]).select("line_seq", "sku_id", "found", "price")


def start_daily_uv_count(spark: SparkSession, visits: str | DataFrame, output: str, checkpoint: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running unique-visitor counts per day from the unique-visit output.

    A streaming aggregation keeps the per-day counts in state, so they survive
    restarts; each micro-batch publishes all current counts as a new version of
    ``sinks.snapshots.Snapshots(spark, output)``.
    """
    schema = StructType.fromDDL("mid STRING, day STRING, ts LONG, seq LONG, page_id STRING, is_new STRING")
    counts = open_topic(spark, visits, schema, max_files_per_trigger).groupBy("day").agg(
        F.count(F.lit(1)).alias("uv"), F.count(F.when(F.col("is_new") == "1", 1)).alias("new_uv"))
    table = Snapshots(spark, output)

    def sink(batch: DataFrame, batch_id: int) -> None:
        with _computed(batch) as batch:
            table.write(batch, batch_id)

    writer = (counts.writeStream.queryName("daily_uv_count").outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(**(trigger or AVAILABLE_NOW)))
    return writer.start()


GMV_INPUT = ("header_seq LONG, line_seq LONG, detail_id LONG, province_id LONG, create_date STRING, "
             "split_total_amount DECIMAL(16,2)")
IDS_PER_BLOCK = 1_000_000


def start_province_gmv(spark: SparkSession, wide_orders: str | DataFrame, output: str, checkpoint: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running lines and merchandise value per creation day and province, from the wide-order stream.

    Each detail_id counts once, as its row with the smallest (header_seq,
    line_seq) says.  When such a row arrives after another one was counted, the
    counted values are taken back.  Counted rows are kept in blocks of ids below
    ``<checkpoint>_counted``, and a micro-batch reads only blocks it has ids from.
    It publishes all totals as a new version of ``Snapshots(spark, output)``.
    """
    rows = open_topic(spark, wide_orders, StructType.fromDDL(GMV_INPUT), max_files_per_trigger)
    totals, counted = Snapshots(spark, output), f"{checkpoint}_counted"
    row = F.struct("header_seq", "line_seq", "create_date", "province_id", F.col("split_total_amount").alias("amount"))
    kept = "detail_id LONG, row STRUCT<header_seq: LONG, line_seq: LONG, create_date: STRING, province_id: LONG, amount: DECIMAL(16,2)>"

    def sink(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy("detail_id").agg(F.min(row).alias("row")).withColumn("block", F.expr(f"detail_id div {IDS_PER_BLOCK}"))
        with _computed(best) as best:
            blocks = [found["block"] for found in best.select("block").distinct().collect()]  # one value for a million ids
            earlier = spark.createDataFrame([], f"{kept}, block LONG, batch_id LONG")
            if batch_id:
                earlier = spark.read.schema(earlier.schema).option("basePath", counted).parquet(counted)
            before = (earlier.where(F.col("block").isin(blocks) & (F.col("batch_id") < batch_id))
                      .groupBy("detail_id").agg(F.min("row").alias("old")))
            changed = best.join(before, "detail_id", "left").where("old is null or row < old")
            with _computed(changed) as changed:
                write_batch(changed.select("detail_id", "row", "block"), counted, batch_id, partition_by=["block"])
                moves = changed.select(F.inline(F.array(F.struct(F.lit(1).alias("sign"), "row"), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row"))))).where("row is not null")
                moved = moves.select("row.create_date", "row.province_id", F.col("sign").cast("long").alias("lines"),
                                     (F.col("sign") * F.coalesce("row.amount", F.lit(0))).cast("decimal(26,2)").alias("gmv"))
                last = totals.newest(before=batch_id)
                every = moved if last is None else totals.read(last).unionByName(moved)
                totals.write(every.groupBy("create_date", "province_id").agg(
                    F.sum("lines").alias("lines"), F.sum("gmv").cast("decimal(26,2)").alias("gmv")).where("lines > 0"), batch_id)

    return _start(rows, "province_gmv", checkpoint, sink, trigger)


# Raw topics ----------------------------------------------------------------------

def start_topic_archive(spark: SparkSession, records: str | DataFrame, output: str, checkpoint: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Archive every record of raw topics once, by topic and UTC day of arrival.

    ``records`` has the columns of ``sources.topics.RECORD_SCHEMA``, as
    ``read_kafka_records`` gives them.  Keys and values are kept as they are.
    ``sources.topics.read_archive`` reads them back, and a filter on ``topic`` and
    ``day`` opens only their folders.
    """
    stream = open_topic(spark, records, RECORD_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        day = F.date_format(T.utc_date_of_timestamp(F.col("ingest_time")), "yyyyMMdd")
        write_batch(batch.withColumn("day", day), output, batch_id, partition_by=["topic", "day"])

    return _start(stream, "topic_archive", checkpoint, sink, trigger)


def page_topic(repaired_logs: DataFrame) -> DataFrame:
    """The page-log topic (seq, ingest_time, value) from repaired logs, as the log split writes it."""
    logs = repaired_logs.where(~F.col("is_start"))
    return logs.select("seq", "ingest_time", L.repaired_document(logs).alias("value"))


def start_console(df: DataFrame, label: str, checkpoint: str, trigger: dict | None = None,
                  rows: int = 2**31 - 2) -> StreamingQuery:
    """Print a stream to the driver's console, each row tagged with ``label``, for inspection.

    ``rows`` limits what is printed of each micro-batch; by default all is.
    """
    labelled = df.select(F.lit(label).alias("stream"), "*")
    return (labelled.writeStream.format("console").option("truncate", "false").option("numRows", rows)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())
