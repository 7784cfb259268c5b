"""Single operators of the warehouse, each shown over the real topic tables.

These expose one step of the larger jobs at a time — the start/page/display
split, the entry-page filter, the new-visitor repair, order parsing, change
validation and type normalisation, the fact/dimension split, the order
interval join and the wide-row projection — so each can be inspected and
checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions import variant as V
from shoptide.operators import changes as C
from shoptide.operators import logs as L
from shoptide.operators import orders as O
from shoptide.plans.change_reports import routed_changes
from shoptide.sources.rules import load_rules
from shoptide.sources.tables import read_table


def _repaired(spark: SparkSession, folder: str) -> DataFrame:
    return L.repair_new_visitors(L.valid_logs(read_table(spark, folder, "base_log")))


def json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every log and change message parsed once: topic, seq, whether it is a JSON object, its top-level keys."""
    parts = []
    for topic in ("base_log", "base_db"):
        parsed = V.with_parsed(read_table(spark, folder, topic))
        is_object = F.col("doc").isNotNull() & V.starts_as_object(F.col("value"))
        parts.append(parsed.select(
            F.lit(topic).alias("topic"), "seq", is_object.alias("is_object"),
            F.when(is_object, F.array_sort(F.map_keys(V.object_map(F.col("doc"))))).alias("keys")))
    return parts[0].unionByName(parts[1])


def log_split_start(spark: SparkSession, folder: str) -> DataFrame:
    """Start logs (``start`` a non-empty object) with their repaired documents."""
    logs = L.start_logs(_repaired(spark, folder))
    return logs.select("seq", "mid", "ts", "is_new", L.repaired_document(logs).alias("value"))


def log_split_page(spark: SparkSession, folder: str) -> DataFrame:
    """Page logs (every valid log that is not a start log) with their repaired documents."""
    logs = L.page_logs(_repaired(spark, folder))
    return logs.select("seq", "mid", "ts", "is_new", "page_id", L.repaired_document(logs).alias("value"))


def log_explode_displays(spark: SparkSession, folder: str) -> DataFrame:
    """One impression per display element of a page log, its document carrying the parent's page_id."""
    return L.display_documents(L.page_logs(_repaired(spark, folder)))


def entry_page_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Entry pages: page logs whose last_page_id is absent, null or empty."""
    return (L.page_logs(_repaired(spark, folder)).where(F.col("is_entry"))
            .select("seq", "mid", "ts", "page_id"))


def new_visitor_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid log's is_new as sent and as repaired."""
    return _repaired(spark, folder).select("seq", "mid", "ts", "is_new_sent", "is_new")


def order_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Order headers and lines typed from routed changes, with the reason a row is rejected."""
    routed = routed_changes(spark, folder)
    headers = O.parse_headers(routed).select(
        F.lit("header").alias("kind"), F.col("header_seq").alias("seq"), F.col("order_id").alias("id"),
        F.col("order_id"), "create_time", F.col("header_sec").alias("create_ts"), "reject")
    lines = O.parse_lines(routed).select(
        F.lit("line").alias("kind"), F.col("line_seq").alias("seq"), F.col("detail_id").alias("id"),
        F.col("line_order_id").alias("order_id"), F.col("line_create_time").alias("create_time"),
        F.col("line_sec").alias("create_ts"), "reject")
    return headers.unionByName(lines)


def cdc_valid_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Valid changes: a JSON object with text table and a data object with at least one key."""
    return C.valid_changes(read_table(spark, folder, "base_db")).select("seq", "table", "type")


def cdc_normalize_type(spark: SparkSession, folder: str) -> DataFrame:
    """Valid changes with their type as sent and as matched (bootstrap-insert read as insert)."""
    return C.valid_changes(read_table(spark, folder, "base_db")).select("seq", "type", "op_type")


def cdc_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each matched change's destination: fact stream, dimension stream, or neither (clickhouse)."""
    rules, count = load_rules(spark, folder)
    matched = C.match_rules(C.valid_changes(read_table(spark, folder, "base_db")), rules, count)
    stream = (F.when(F.col("sink_type") == "kafka", "fact").when(F.col("sink_type") == "hbase", "dimension")
              .otherwise("none"))
    return matched.select("seq", "source_table", "operate_type", stream.alias("stream"), "sink_table")


def order_interval_join(spark: SparkSession, folder: str, lower_s: int = -O.DEFAULT_BAND_S,
                        upper_s: int = O.DEFAULT_BAND_S) -> DataFrame:
    """Header and line pairs of one order created within the band, with their time gap."""
    routed = routed_changes(spark, folder)
    pairs = O.interval_join(O.accepted(O.parse_headers(routed)), O.accepted(O.parse_lines(routed)), lower_s, upper_s)
    return pairs.select("header_seq", "line_seq", "order_id", "detail_id",
                        (F.col("line_sec") - F.col("header_sec")).alias("gap_s"))


def order_wide_project(spark: SparkSession, folder: str) -> DataFrame:
    """Joined pairs projected to wide rows, before dimension attributes are added."""
    return O.order_pairs(routed_changes(spark, folder))


# Reports this module offers, by function name.
REPORTS = (
    "json_parse",
    "log_split_start",
    "log_split_page",
    "log_explode_displays",
    "entry_page_filter",
    "new_visitor_repair",
    "order_parse",
    "cdc_valid_filter",
    "cdc_normalize_type",
    "cdc_split",
    "order_interval_join",
    "order_wide_project",
)
