"""Orders: typed headers and lines from routed changes, the interval join, wide rows.

Headers are changes routed to the order fact topic, lines those routed to the
order-line topic.  A header or line is rejected when its id (or a line's
order_id) is not an integer (integer text counts) or its create_time is not a
valid ``yyyy-MM-dd HH:mm:ss`` UTC time.  A line joins every header of its
order whose time lies within a band around the line's time; the join is an
equi-join on the order id with a range condition, so Spark partitions both
sides by order and compares times only within one order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions import timekeys as T
from shoptide.functions import variant as V
from shoptide.operators import dimensions as D

HEADER_TOPIC = "dwd_order_info"
LINE_TOPIC = "dwd_order_detail"
PAYMENT_TOPIC = "dwd_payment_info"
DEFAULT_BAND_S = 5
MONEY = "decimal(16,2)"

WIDE_COLUMNS = [
    "header_seq", "line_seq", "order_id", "detail_id", "order_status", "province_id", "user_id",
    "total_amount", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
    "feight_fee", "create_time", "create_date", "create_hour", "sku_id", "sku_name", "order_price",
    "sku_num", "split_total_amount", "split_activity_amount", "split_coupon_amount", "split_feight_fee",
    "expire_time", "operate_time", "province_name", "province_area_code", "province_iso_code",
    "province_3166_2_code", "user_age", "user_gender", "spu_id", "tm_id", "category3_id",
]


def _get(name: str) -> Column:
    return F.try_element_at(F.col("data"), F.lit(name))


def status_of(data_get) -> Column:
    """Order status from ``order_status``, else the misspelt ``order_statue``."""
    return F.coalesce(V.as_string(data_get("order_status")), V.as_string(data_get("order_statue")))


def _arrival(routed: DataFrame, name: str) -> list[Column]:
    """The message arrival time, when the input carries it (streams use it for watermarks)."""
    return [F.col("ingest_time").alias(name)] if "ingest_time" in routed.columns else []


def order_facts(routed: DataFrame) -> DataFrame:
    """Accepted routed headers and lines as one DataFrame: kind 0 for a header, 1 for a line.

    Columns: kind, seq, order_key (the order id), sec (creation time in
    seconds) and data (the kept fields).  Typed fields are read from ``data``
    later, so every consumer needs the same five columns.
    """
    facts = routed.where(F.col("sink_table").isin(HEADER_TOPIC, LINE_TOPIC))
    is_line = F.col("sink_table") == LINE_TOPIC
    seconds = T.datetime_text_to_seconds(V.text(_get("create_time")))
    own_id = V.integer_or_text(_get("id"))
    order_key = F.when(is_line, V.integer_or_text(_get("order_id"))).otherwise(own_id)
    accepted_row = own_id.isNotNull() & order_key.isNotNull() & seconds.isNotNull()
    return facts.where(accepted_row).select(
        F.when(is_line, 1).otherwise(0).alias("kind"), "seq", order_key.alias("order_key"),
        seconds.alias("sec"), "data")


def order_pairs(routed: DataFrame, lower_s: int = -DEFAULT_BAND_S, upper_s: int = DEFAULT_BAND_S) -> DataFrame:
    """The interval join as a self-join of the order facts: headers left, lines right.

    Both join inputs are the same order facts with the same columns, so Spark
    scans, parses and shuffles the change topic once for both sides (one side
    reuses the other's shuffle); ``h.kind < l.kind`` pairs a header with a
    line without a one-sided filter that would make the sides differ.
    Returns the wide-row columns of each pair.
    """
    facts = order_facts(routed)
    h, l = facts.alias("h"), facts.alias("l")
    cond = ((F.col("h.order_key") == F.col("l.order_key")) & (F.col("h.kind") < F.col("l.kind"))
            & F.col("l.sec").between(F.col("h.sec") + F.lit(lower_s), F.col("h.sec") + F.lit(upper_s)))

    def header(name: str) -> Column:
        return F.try_element_at(F.col("h.data"), F.lit(name))

    def line(name: str) -> Column:
        return F.try_element_at(F.col("l.data"), F.lit(name))

    return h.join(l, cond, "inner").select(
        F.col("h.seq").alias("header_seq"), F.col("l.seq").alias("line_seq"),
        F.col("h.order_key").alias("order_id"), V.integer_or_text(line("id")).alias("detail_id"),
        status_of(header).alias("order_status"),
        V.integer_or_text(header("province_id")).alias("province_id"),
        V.integer_or_text(header("user_id")).alias("user_id"),
        *[V.money(header(c)).alias(c) for c in ("total_amount", "activity_reduce_amount", "coupon_reduce_amount",
                                                "original_total_amount", "feight_fee")],
        V.text(header("create_time")).alias("create_time"),
        T.seconds_to_date_text(F.col("h.sec")).alias("create_date"),
        T.seconds_to_hour_text(F.col("h.sec")).alias("create_hour"),
        V.integer_or_text(line("sku_id")).alias("sku_id"), V.as_string(line("sku_name")).alias("sku_name"),
        V.money(line("order_price")).alias("order_price"), V.integer_or_text(line("sku_num")).alias("sku_num"),
        *[V.money(line(c)).alias(c) for c in ("split_total_amount", "split_activity_amount", "split_coupon_amount")],
        F.lit(None).cast(MONEY).alias("split_feight_fee"),
        F.lit(None).cast("string").alias("expire_time"), F.lit(None).cast("string").alias("operate_time"))


def parse_headers(routed: DataFrame, topic: str = HEADER_TOPIC) -> DataFrame:
    """Typed order headers with ``reject`` (null when accepted)."""
    create_time = V.text(_get("create_time"))
    seconds = T.datetime_text_to_seconds(create_time)
    order_id = V.integer_or_text(_get("id"))
    reject = F.when(order_id.isNull(), "bad_id").when(seconds.isNull(), "bad_create_time")
    return routed.where(F.col("sink_table") == topic).select(
        F.col("seq").alias("header_seq"), order_id.alias("order_id"), status_of(_get).alias("order_status"),
        V.integer_or_text(_get("province_id")).alias("province_id"),
        V.integer_or_text(_get("user_id")).alias("user_id"),
        *[V.money(_get(c)).alias(c) for c in ("total_amount", "activity_reduce_amount",
                                              "coupon_reduce_amount", "original_total_amount", "feight_fee")],
        create_time.alias("create_time"), seconds.alias("header_sec"),
        T.seconds_to_date_text(seconds).alias("create_date"),
        T.seconds_to_hour_text(seconds).alias("create_hour"),
        reject.alias("reject"), *_arrival(routed, "header_ingest"))


def parse_lines(routed: DataFrame, topic: str = LINE_TOPIC) -> DataFrame:
    """Typed order lines with ``reject`` (null when accepted)."""
    create_time = V.text(_get("create_time"))
    seconds = T.datetime_text_to_seconds(create_time)
    detail_id = V.integer_or_text(_get("id"))
    order_id = V.integer_or_text(_get("order_id"))
    reject = (F.when(detail_id.isNull(), "bad_id").when(order_id.isNull(), "bad_order_id")
              .when(seconds.isNull(), "bad_create_time"))
    return routed.where(F.col("sink_table") == topic).select(
        F.col("seq").alias("line_seq"), detail_id.alias("detail_id"), order_id.alias("line_order_id"),
        V.integer_or_text(_get("sku_id")).alias("sku_id"), V.as_string(_get("sku_name")).alias("sku_name"),
        V.money(_get("order_price")).alias("order_price"),
        V.integer_or_text(_get("sku_num")).alias("sku_num"),
        *[V.money(_get(c)).alias(c) for c in ("split_total_amount", "split_activity_amount",
                                              "split_coupon_amount")],
        create_time.alias("line_create_time"), seconds.alias("line_sec"), reject.alias("reject"),
        *_arrival(routed, "line_ingest"))


def accepted(df: DataFrame) -> DataFrame:
    return df.where(F.col("reject").isNull()).drop("reject")


def interval_join(headers: DataFrame, lines: DataFrame, lower_s: int = -DEFAULT_BAND_S,
                  upper_s: int = DEFAULT_BAND_S) -> DataFrame:
    """Pairs of accepted header and line of one order with
    ``header_sec + lower_s <= line_sec <= header_sec + upper_s`` (bounds inclusive).
    Unmatched rows drop out and copies multiply."""
    cond = ((lines["line_order_id"] == headers["order_id"])
            & lines["line_sec"].between(headers["header_sec"] + F.lit(lower_s),
                                        headers["header_sec"] + F.lit(upper_s)))
    return headers.join(lines, cond, "inner")


def wide_rows(pairs: DataFrame) -> DataFrame:
    """Project joined pairs to the wide order row (attribute columns still missing)."""
    return pairs.select(
        "header_seq", "line_seq", "order_id", "detail_id", "order_status", "province_id", "user_id",
        "total_amount", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount", "feight_fee",
        "create_time", "create_date", "create_hour", "sku_id", "sku_name", "order_price", "sku_num",
        "split_total_amount", "split_activity_amount", "split_coupon_amount",
        F.lit(None).cast(MONEY).alias("split_feight_fee"),
        F.lit(None).cast("string").alias("expire_time"), F.lit(None).cast("string").alias("operate_time"))


PROVINCE_COLUMNS = ["name", "area_code", "iso_code", "iso_3166_2"]
USER_COLUMNS = ["gender", "birthday", "user_level"]
SKU_COLUMNS = ["spu_id", "tm_id", "category3_id", "price"]


def whole_years(birthday: Column, on_date: Column) -> Column:
    """Whole years from a ``yyyy-MM-dd`` birthday to a ``yyyy-MM-dd`` date; null when invalid."""
    born = F.try_to_date(birthday, "yyyy-MM-dd")
    day = F.try_to_date(on_date, "yyyy-MM-dd")
    before_birthday = (F.month(day) * 100 + F.dayofmonth(day)) < (F.month(born) * 100 + F.dayofmonth(born))
    return (F.year(day) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def enrich_wide(wide: DataFrame, state: DataFrame) -> DataFrame:
    """Add province, user and product attributes from the dimension state.

    Keys compare as text.  Also adds ``province_found``, ``user_found`` and
    ``sku_found`` so misses can be told from empty attributes.
    """
    tables = D.dimension_tables(state, {"dim_base_province": PROVINCE_COLUMNS, "dim_user_info": USER_COLUMNS,
                                        "dim_sku_info": SKU_COLUMNS})
    province, user, sku = tables["dim_base_province"], tables["dim_user_info"], tables["dim_sku_info"]
    out = D.enrich(wide, province, F.col("province_id"), {
        "province_name": "name", "province_area_code": "area_code", "province_iso_code": "iso_code",
        "province_3166_2_code": "iso_3166_2", "province_found": lambda d: F.lit(True)}, unique=True)
    out = D.enrich(out, user, F.col("user_id"), {
        "user_gender": "gender", "user_birthday": "birthday", "user_found": lambda d: F.lit(True)}, unique=True)
    out = D.enrich(out, sku, F.col("sku_id"), {
        "spu_id": lambda d: d["spu_id"].try_cast("bigint"),
        "tm_id": lambda d: d["tm_id"].try_cast("bigint"),
        "category3_id": lambda d: d["category3_id"].try_cast("bigint"),
        "sku_found": lambda d: F.lit(True)}, unique=True)
    return (out.withColumn("user_age", whole_years(F.col("user_birthday"), F.col("create_date")))
            .drop("user_birthday")
            .fillna(False, subset=["province_found", "user_found", "sku_found"]))


def order_wide(routed: DataFrame, state: DataFrame, lower_s: int = -DEFAULT_BAND_S,
               upper_s: int = DEFAULT_BAND_S) -> DataFrame:
    """Wide order rows from routed changes and the dimension state (with found flags)."""
    wide = order_pairs(routed, lower_s, upper_s)
    return enrich_wide(wide, state).select(*WIDE_COLUMNS, "province_found", "user_found", "sku_found")


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The row with the smallest ``order`` columns per ``key`` (grouped min of a struct)."""
    others = [c for c in df.columns if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others if c != key]))
    return df.groupBy(key).agg(best.alias("_best")).select(key, *[F.col(f"_best.{c}").alias(c)
                                                                 for c in df.columns if c != key])


def backfill(routed: DataFrame) -> DataFrame:
    """Wide rows by key alone: each line's row filled from the earliest header of its order."""
    headers = first_per_key(accepted(parse_headers(routed)), "order_id", ["header_seq"])
    lines = accepted(parse_lines(routed))
    joined = lines.join(headers, lines["line_order_id"] == headers["order_id"], "left")
    return joined.select(
        "line_seq", F.col("line_order_id").alias("order_id"), "detail_id", "order_status", "create_time",
        "create_date", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount", "feight_fee",
        "total_amount", "user_id", "sku_id", "sku_name", "order_price", "sku_num", "split_total_amount",
        F.lit(None).cast("bigint").alias("province_id"))


def join_misses(routed: DataFrame, band_s: int = DEFAULT_BAND_S) -> DataFrame:
    """Accepted lines with no header within the band, and why.

    ``no_header`` when no accepted header has the line's order id, else
    ``outside_band`` with the smallest absolute time gap in seconds.
    """
    headers = accepted(parse_headers(routed)).select("order_id", "header_sec")
    lines = accepted(parse_lines(routed)).select("line_seq", "line_order_id", "line_sec")
    gap = F.abs(F.col("line_sec") - F.col("header_sec"))
    per_line = (lines.join(headers, lines["line_order_id"] == headers["order_id"], "left")
                .groupBy("line_seq", "line_order_id")
                .agg(F.min(gap).alias("gap_s"), F.count("order_id").alias("headers")))
    return (per_line.where((F.col("headers") == 0) | (F.col("gap_s") > band_s))
            .select("line_seq", F.col("line_order_id").alias("order_id"),
                    F.when(F.col("headers") == 0, "no_header").otherwise("outside_band").alias("reason"),
                    F.when(F.col("headers") > 0, F.col("gap_s")).cast("bigint").alias("gap_s")))


def payments_of(routed: DataFrame) -> DataFrame:
    """Typed payments from routed changes."""
    get = lambda name: F.try_element_at(F.col("data"), F.lit(name))
    create_time = V.text(get("create_time"))
    return routed.where(F.col("sink_table") == PAYMENT_TOPIC).select(
        F.col("seq").alias("payment_seq"), V.integer_or_text(get("id")).alias("payment_id"),
        V.integer_or_text(get("order_id")).alias("pay_order_id"),
        V.integer_or_text(get("user_id")).alias("pay_user_id"),
        V.money(get("total_amount")).alias("pay_total_amount"),
        T.datetime_text_to_seconds(create_time).alias("pay_sec"))
