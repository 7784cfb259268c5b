"""Database change records: validation, routing by rule table, column pruning.

A change message is ``{"database","table","type","ts","xid","commit","data"[,"old"]}``.
It is valid when it is a JSON object with text ``table`` and a ``data`` object
holding at least one key.  ``bootstrap-insert`` reads as ``insert``.  Each
valid change is matched exactly (case and spaces count) to the rule with the
same ``(source_table, operate_type)``; the rule names the sink, its type
(``kafka`` fact topic or ``hbase`` dimension table; ``clickhouse`` is not
routed) and the data keys to keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions import variant as V

ROUTED_SINK_TYPES = ("kafka", "hbase")
CHANGE_REJECT_REASONS = ("not_json", "no_table", "no_data")
# Rule sets larger than this are joined by shuffle instead of broadcast.
MAX_BROADCAST_RULES = 100_000


def _doc() -> Column:
    return F.col("doc")


def parse_changes(raw: DataFrame) -> DataFrame:
    """Parse change messages and check each: adds doc, reason (null when valid),
    table, type (as sent), op_type (bootstrap-insert read as insert), ts, xid, data
    (map<string, variant>)."""
    parsed = V.with_parsed(raw)
    table = V.field(_doc(), "$.table")
    data = V.object_map(V.field(_doc(), "$.data"))
    kind = V.text(V.field(_doc(), "$.type"))
    reason = (
        F.when(_doc().isNull() | ~V.starts_as_object(F.col("value")), "not_json")
        .when(~V.is_text(table), "no_table")
        .when(F.coalesce(F.size(data), F.lit(0)) < 1, "no_data")
    )
    return parsed.select(
        "*", reason.alias("reason"), V.text(table).alias("table"), kind.alias("type"),
        F.when(kind == "bootstrap-insert", F.lit("insert")).otherwise(kind).alias("op_type"),
        V.integer(V.field(_doc(), "$.ts")).alias("ts"),
        V.integer(V.field(_doc(), "$.xid")).alias("xid"),
        data.alias("data"))


def change_rejects(raw: DataFrame) -> DataFrame:
    """Messages validation drops: seq, ingest_time, value, reason."""
    return (parse_changes(raw).where(F.col("reason").isNotNull())
            .select("seq", "ingest_time", "value", "reason"))


def valid_changes(raw: DataFrame) -> DataFrame:
    return parse_changes(raw).where(F.col("reason").isNull()).drop("reason")


def column_list(columns: Column) -> Column:
    """A rule's comma-separated column list, split without trimming; empty when null or ''."""
    return F.when(F.coalesce(columns, F.lit("")) == "", F.array().cast("array<string>")) \
        .otherwise(F.split(columns, ",", -1))


def key_column(pk: Column) -> Column:
    """A rule's key column: sink_pk, or ``id`` when null or empty."""
    return F.when(F.coalesce(pk, F.lit("")) == "", F.lit("id")).otherwise(pk)


def keep_columns(data: Column, listed: Column) -> Column:
    """``data`` restricted to the keys that a rule lists (an array); an empty list keeps every key."""
    return F.when(F.size(listed) == 0, data).otherwise(
        F.map_filter(data, lambda k, _v: F.array_contains(listed, k)))


def _rules_side(rules: DataFrame, rule_count: int | None) -> DataFrame:
    # The list is split here, once a rule; split next to the data, it would be for every key of every change.
    side = rules.select("source_table", "operate_type", "sink_table", "sink_type", "sink_columns", "sink_pk",
                        column_list(F.col("sink_columns")).alias("listed"))
    if rule_count is not None and rule_count <= MAX_BROADCAST_RULES:
        return F.broadcast(side)
    return side


def match_rules(changes: DataFrame, rules: DataFrame, rule_count: int | None = None) -> DataFrame:
    """Valid changes joined to their rule (inner join; unmatched changes drop out).

    ``rule_count`` is the validated size of ``rules``; when it is known and
    small the rules are broadcast, so the change stream is never shuffled.
    """
    side = _rules_side(rules, rule_count)
    cond = (changes["table"] == side["source_table"]) & (changes["op_type"] == side["operate_type"])
    return changes.join(side, cond, "inner")


def route_changes(changes: DataFrame, rules: DataFrame, rule_count: int | None = None) -> DataFrame:
    """Routed changes: valid changes matching a kafka or hbase rule, with kept data.

    Columns: seq, ingest_time, value, ts, source_table, operate_type, sink_type,
    sink_table, sink_columns, sink_pk, listed (sink_columns as an array), data
    (kept, map<string, variant>), columns (sorted kept keys).
    """
    matched = match_rules(changes, rules, rule_count).where(F.col("sink_type").isin(*ROUTED_SINK_TYPES))
    return matched.select(
        "seq", "ingest_time", "value", "ts", "source_table", "operate_type", "sink_type", "sink_table",
        "sink_columns", "sink_pk", "listed", keep_columns(F.col("data"), F.col("listed")).alias("data")
    ).withColumn("columns", F.array_sort(F.map_keys("data")))


def unrouted_changes(changes: DataFrame, rules: DataFrame, rule_count: int | None = None) -> DataFrame:
    """Valid changes matching no rule, counted per source table and change type."""
    side = _rules_side(rules, rule_count)
    cond = (changes["table"] == side["source_table"]) & (changes["op_type"] == side["operate_type"])
    return (changes.join(side, cond, "left_anti")
            .groupBy(F.col("table").alias("source_table"), F.col("op_type").alias("operate_type"))
            .agg(F.count(F.lit(1)).alias("changes"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq")))


def data_as_text(value: Column) -> Column:
    """The message's ``data`` object with every value as text, as written.

    Strings are unquoted, numbers keep their written form (``12.50`` stays
    ``12.50``, also inside nested values), nested values are JSON text and JSON
    null is null.  This is a second, narrower parse used only for rows bound for
    dimension tables.
    """
    data = F.from_json(V.quote_numbers(value), "struct<data: map<string,string>>").getField("data")
    return F.transform_values(data, lambda _key, text: V.unquote_numbers(text))


def with_text_data(routed: DataFrame) -> DataFrame:
    """Routed changes with ``text_data``: the kept keys' values as text."""
    kept = keep_columns(data_as_text(F.col("value")), F.col("listed"))
    return routed.withColumn("text_data", kept)
