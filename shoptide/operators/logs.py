"""Behaviour-log cleaning: validation, new-visitor repair and the log split.

A message is parsed once into a VARIANT document.  Valid messages have an
object ``common`` with non-empty text ``mid`` and an integer ``ts`` (epoch
milliseconds); everything else goes to the rejects output with the first
reason that applies.  Valid logs are start logs (``start`` is a non-empty
object) or page logs; each element of a page log's ``displays`` array is one
impression row carrying its parent's ``page_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions import timekeys as T
from shoptide.functions import variant as V

REJECT_REASONS = ("not_json", "no_common", "no_mid", "no_ts")


def _doc() -> Column:
    return F.col("doc")


def parse_logs(raw: DataFrame) -> DataFrame:
    """Parse raw messages (seq, ingest_time, value) and check each one.

    Adds ``doc`` (variant), ``reason`` (null when valid), ``mid``, ``ts`` and
    the original ``is_new`` text.
    """
    parsed = V.with_parsed(raw)
    common = V.field(_doc(), "$.common")
    mid = V.field(_doc(), "$.common.mid")
    ts = V.field(_doc(), "$.ts")
    reason = (
        F.when(_doc().isNull() | ~V.starts_as_object(F.col("value")), "not_json")
        .when(~V.is_object(common), "no_common")
        .when(~V.is_text(mid) | (V.text(mid) == ""), "no_mid")
        .when(~V.is_integer(ts), "no_ts")
    )
    return parsed.withColumn("reason", reason)


def log_rejects(raw: DataFrame) -> DataFrame:
    """Messages the log job refuses: seq, ingest_time, value, reason."""
    return (parse_logs(raw).where(F.col("reason").isNotNull())
            .select("seq", "ingest_time", "value", "reason"))


def valid_logs(raw: DataFrame) -> DataFrame:
    """Valid start and page logs with the fields every log job reads.

    Columns: seq, ingest_time, value, doc, mid, ts, is_new (as sent), claim (is_new is
    exactly the text "1"), is_start, page_id, is_entry.
    """
    is_new = V.field(_doc(), "$.common.is_new")
    start = V.object_map(V.field(_doc(), "$.start"))
    return (
        parse_logs(raw).where(F.col("reason").isNull())
        .select(
            "seq", "ingest_time", "value", "doc",
            V.text(V.field(_doc(), "$.common.mid")).alias("mid"),
            V.integer(V.field(_doc(), "$.ts")).alias("ts"),
            V.as_string(is_new).alias("is_new"),
            (V.is_text(is_new) & (V.text(is_new) == "1")).alias("claim"),
            F.coalesce(F.size(start) > 0, F.lit(False)).alias("is_start"),
            V.as_string(V.field(_doc(), "$.page.page_id")).alias("page_id"),
            V.is_empty_text_or_missing(V.field(_doc(), "$.page.last_page_id")).alias("is_entry"),
        )
    )


def claim_days(logs: DataFrame) -> DataFrame:
    """Each claiming device's first claim day: (mid, claim_day as unix day number).

    A grouped min, so partial aggregation folds a busy device's claims
    map-side before the shuffle.
    """
    day = F.floor(F.col("ts") / F.lit(T.MS_PER_DAY))
    return (logs.where(F.col("claim"))
            .groupBy("mid").agg(F.min(day).alias("claim_day")))


def repair_new_visitors(logs: DataFrame) -> DataFrame:
    """Reset is_new to "0" on claims made on another day than the device's first claim.

    Only rows whose is_new is the text "1" read or change; no row is dropped.
    Keeps the sent value in ``is_new_sent`` and the repaired one in ``is_new``.
    """
    day = F.floor(F.col("ts") / F.lit(T.MS_PER_DAY))
    joined = logs.join(claim_days(logs), "mid", "left")
    repaired = F.when(F.col("claim") & (day != F.col("claim_day")), F.lit("0")).otherwise(F.col("is_new"))
    return (joined.withColumn("is_new_sent", F.col("is_new"))
            .withColumn("is_new", repaired)
            .drop("claim_day"))


def start_logs(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("is_start"))


def page_logs(logs: DataFrame) -> DataFrame:
    """Every valid log that is not a start log, including those with ``"start": {}``."""
    return logs.where(~F.col("is_start"))


def display_rows(pages: DataFrame) -> DataFrame:
    """One row per element of a page log's displays array.

    Columns: seq (of the parent), display_index (from 1), page_id (the
    parent's, even when the element names its own), element (variant).
    """
    elements = F.try_variant_get(_doc(), "$.displays", "array<variant>")
    return (pages.select("seq", "mid", "ts", "page_id", F.posexplode(elements).alias("pos", "element"))
            .select("seq", (F.col("pos") + 1).cast("int").alias("display_index"),
                    "mid", "ts", "page_id", "element"))


def action_rows(pages: DataFrame) -> DataFrame:
    """One row per element of a page log's actions array, timed by the element's
    own integer ts or else its page log's ts."""
    elements = F.try_variant_get(_doc(), "$.actions", "array<variant>")
    exploded = pages.select("seq", "mid", "ts", "page_id", F.explode(elements).alias("element"))
    own_ts = V.integer(V.field(F.col("element"), "$.ts"))
    return exploded.withColumn("action_ts", F.coalesce(own_ts, F.col("ts")))


def split_rows(repaired: DataFrame) -> DataFrame:
    """The log split as rows: kind, seq, display_index, mid, ts, is_new, page_id.

    One generator emits, per log, its own row followed by one row per display
    element of a page log, so start, page and display rows come from a single
    pass over the parsed logs.
    """
    own = F.struct(F.when(F.col("is_start"), "start").otherwise("page").alias("kind"),
                   F.lit(None).cast("int").alias("display_index"), F.col("mid").alias("mid"),
                   F.col("ts").alias("ts"), F.col("is_new").alias("is_new"))
    elements = F.coalesce(F.try_variant_get(_doc(), "$.displays", "array<variant>"),
                          F.array().cast("array<variant>"))
    shown = F.transform(elements, lambda _el, i: F.struct(
        F.lit("display").alias("kind"), (i + 1).cast("int").alias("display_index"),
        F.lit(None).cast("string").alias("mid"), F.lit(None).cast("bigint").alias("ts"),
        F.lit(None).cast("string").alias("is_new")))
    rows = F.when(F.col("is_start"), F.array(own)).otherwise(F.concat(F.array(own), shown))
    return (repaired.select("seq", "page_id", F.inline(rows))
            .select("kind", "seq", "display_index", "mid", "ts", "is_new", "page_id"))


def _with_entry(obj: Column, key: str, value: Column) -> Column:
    """``obj`` (map<string,variant>) with ``key`` set to ``value`` (variant)."""
    kept = F.map_filter(obj, lambda k, _v: k != F.lit(key))
    return F.map_concat(kept, F.create_map(F.lit(key), value))


def _text_variant(text: Column) -> Column:
    """A string column as a JSON-text variant value."""
    return F.try_variant_get(F.to_variant_object(F.struct(text.alias("v"))), "$.v", "variant")


def repaired_document(repaired: DataFrame) -> Column:
    """The log's JSON text with ``common.is_new`` set to its repaired value.

    Untouched logs keep their original text.  A reset claim is parsed again and
    written anew, with every other field's value and type and numbers as written.
    """
    doc = V.parse(V.quote_numbers(F.col("value")))
    new_common = F.to_variant_object(_with_entry(V.object_map(V.field(doc, "$.common")), "is_new", _text_variant(F.col("is_new"))))
    rewritten = V.unquote_numbers(F.to_json(_with_entry(V.object_map(doc), "common", new_common)))
    changed = F.col("claim") & (F.col("is_new") != F.col("is_new_sent"))
    return F.when(changed, rewritten).otherwise(F.col("value"))


def display_documents(pages: DataFrame) -> DataFrame:
    """seq, display_index, page_id and value of each display element: its JSON text with ``page_id`` set from its page log.

    Numbers stay as written.
    """
    shown = V.with_parsed(pages.drop("doc").withColumn("quoted", V.quote_numbers(F.col("value"))), "quoted")
    element = V.object_map(F.col("element"))
    document = V.unquote_numbers(F.to_json(_with_entry(element, "page_id", _text_variant(F.col("page_id")))))
    return display_rows(shown).select("seq", "display_index", "page_id", document.alias("value"))
