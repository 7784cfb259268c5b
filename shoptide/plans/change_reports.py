"""Reports and jobs over the shop-database change topic and the routing rules.

Each public function takes ``(spark, folder)``: it reads ``base_db`` and
``table_process`` below ``folder``, validates the rules, and returns a
DataFrame.  The routing, dimension and order operators they compose are the
same ones the streaming jobs run per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptide.functions import timekeys as T
from shoptide.functions import variant as V
from shoptide.operators import changes as C
from shoptide.operators import dimensions as D
from shoptide.operators import mirror as M
from shoptide.operators import orders as O
from shoptide.sources.rules import describe_rules, load_rules, read_rules
from shoptide.sources.tables import read_table


def _data_field(name: str):
    return F.try_element_at(F.col("data"), F.lit(name))


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "base_db")


def routed_changes(spark: SparkSession, folder: str) -> DataFrame:
    rules, count = load_rules(spark, folder)
    return C.route_changes(C.valid_changes(_changes(spark, folder)), rules, count)


def dimension_state(spark: SparkSession, folder: str) -> DataFrame:
    """Final long-form dimension state after every routed change."""
    return D.final_state(D.dimension_changes(routed_changes(spark, folder)))


# Routing ------------------------------------------------------------------------

def change_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Change messages validation drops, with the first reason that applies."""
    return C.change_rejects(_changes(spark, folder))


def cdc_route(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid change routed to a kafka topic or hbase table, with its kept keys."""
    return routed_changes(spark, folder).select(
        "seq", "source_table", "operate_type", "sink_type", "sink_table", "columns")


def unrouted_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid changes matching no rule, per source table and change type."""
    rules, count = load_rules(spark, folder)
    return C.unrouted_changes(C.valid_changes(_changes(spark, folder)), rules, count)


def route_rules_load(spark: SparkSession, folder: str) -> DataFrame:
    """The validated rule set with each rule's column list and key column."""
    rules, _ = load_rules(spark, folder)
    return describe_rules(rules)


def dim_table_ddl(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension table definitions derived from the rules."""
    return D.table_definitions(read_rules(spark, folder))


def change_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Change volume per commit hour, table and change type, with transaction counts."""
    parsed = C.parse_changes(_changes(spark, folder))
    doc = F.col("doc")
    ok = (V.starts_as_object(F.col("value")) & doc.isNotNull() & V.is_text(V.field(doc, "$.table"))
          & V.is_text(V.field(doc, "$.type")) & F.col("ts").isNotNull())
    return (parsed.where(ok)
            .groupBy(T.utc_hour_of_seconds(F.col("ts")).alias("hour_start"), "table", "type")
            .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("xid").alias("transactions")))


def replication_lag_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """How far the change topic lags behind commits, per commit hour and table."""
    parsed = C.parse_changes(_changes(spark, folder))
    doc = F.col("doc")
    ok = (V.starts_as_object(F.col("value")) & doc.isNotNull() & V.is_text(V.field(doc, "$.table"))
          & F.col("ts").isNotNull())
    lag = F.try_subtract(F.unix_millis(F.col("ingest_time")), F.try_multiply("ts", F.lit(1000)))
    return (parsed.where(ok).withColumn("lag", lag)
            .groupBy(T.utc_hour_of_seconds(F.col("ts")).alias("hour_start"), "table")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("lag").alias("max_lag_ms"),
                 F.avg("lag").cast("double").alias("avg_lag_ms")))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Resent copies in the log and change topics: exact repeats of an earlier message."""
    return _copies_of(read_table(spark, folder, "base_log"), "base_log").unionByName(
        _copies_of(_changes(spark, folder), "base_db"))


def _copies_of(raw: DataFrame, topic: str) -> DataFrame:
    """Rows whose exact text arrived earlier in the same topic.

    Repeated texts are found first by a 96-bit hash of the text, so that pass
    shuffles a few bytes per message instead of the message itself; only rows
    whose hash repeats are then grouped by their full text, which settles
    any hash collision exactly.  The first arrival per text is a grouped min
    (combined map-side), joined back to the candidate rows.
    """
    texts = (raw.where(F.col("value").isNotNull())
             .select("seq", "ingest_time", "value", F.xxhash64("value").alias("h1"), F.hash("value").alias("h2")))
    repeated = (texts.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select("h1", "h2"))
    candidates = texts.join(repeated, ["h1", "h2"], "left_semi").select("seq", "ingest_time", "value")
    firsts = (candidates.groupBy("value")
              .agg(F.min(F.struct("seq", "ingest_time")).alias("first"))
              .select("value", F.col("first.seq").alias("first_seq"),
                      F.col("first.ingest_time").alias("first_time")))
    delay = F.floor((F.unix_micros(F.col("ingest_time")) - F.unix_micros(F.col("first_time"))) / 1000)
    return (candidates.join(firsts, "value").where(F.col("seq") > F.col("first_seq"))
            .select(F.lit(topic).alias("topic"), "seq", "first_seq", delay.cast("bigint").alias("delay_ms")))


# Dimensions ----------------------------------------------------------------------

def table_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """The current rows of every shop table, rebuilt from all its changes, without deleted rows."""
    rows = M.row_changes(C.valid_changes(_changes(spark, folder)))
    return M.as_rows(M.current_cells(rows, M.renewed_rows(rows)))


def dim_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Final dimension state: one row per (dim_table, row_key, column) with its text value."""
    return dimension_state(spark, folder)


def dim_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every dimension row with its validity interval."""
    return D.history(D.dimension_changes(routed_changes(spark, folder)))


def dim_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Product attributes for every routed order line's product, one result per probe."""
    routed = routed_changes(spark, folder)
    state = D.final_state(D.dimension_changes(routed))
    probes = (C.with_text_data(routed.where(F.col("sink_table") == O.LINE_TOPIC))
              .select(F.col("seq").alias("line_seq"),
                      F.try_element_at("text_data", F.lit("sku_id")).alias("sku_id")))
    skus = D.dimension_rows(state, "dim_sku_info", O.SKU_COLUMNS)
    return (D.lookup(probes, F.col("sku_id"), skus, O.SKU_COLUMNS)
            .select("line_seq", "sku_id", "found", "spu_id", "tm_id", "category3_id", "price"))


def line_price_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted order line with the product price valid when the line was created.

    An as-of lookup in the product dimension's version history: the version
    whose validity interval [valid_from, valid_to) holds the line's creation
    time.  An equi-join on the product key with a range condition, so each
    line is compared only with its own product's versions.
    """
    routed = routed_changes(spark, folder)
    history = (D.history(D.dimension_changes(routed)).where(F.col("dim_table") == "dim_sku_info")
               .select("row_key", "version", "valid_from", "valid_to", F.col("attrs")["price"].alias("price")))
    lines = (O.accepted(O.parse_lines(routed))
             .select("line_seq", "sku_id", "line_sec", F.col("sku_id").cast("string").alias("sku_key")))
    cond = ((lines["sku_key"] == history["row_key"]) & (history["valid_from"] <= lines["line_sec"])
            & (history["valid_to"].isNull() | (lines["line_sec"] < history["valid_to"])))
    # A redelivered change can make intervals overlap; the latest version then counts.
    return (lines.join(history, cond, "left").groupBy("line_seq", "sku_id", "line_sec")
            .agg(F.max(F.when(F.col("version").isNotNull(), F.struct("version", "price"))).alias("valid"))
            .select("line_seq", "sku_id", "line_sec", F.col("valid").isNotNull().alias("found"), "valid.version",
                    "valid.price"))


SKU_TEXT_COLUMNS = ["sku_name", "sku_desc", "sku_default_img", "create_time"]


def dim_sku_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension as typed rows, the shape downstream joins read."""
    state = dimension_state(spark, folder)
    numeric = ["spu_id", "tm_id", "category3_id", "price", "weight"]
    rows = D.dimension_rows(state, "dim_sku_info", numeric + SKU_TEXT_COLUMNS)
    return (rows.where(F.col("row_key").rlike(V.INTEGER_TEXT))
            .select(F.col("row_key").try_cast("bigint").alias("sku_id"),
                    *[F.col(c).try_cast("bigint").alias(c) for c in ("spu_id", "tm_id", "category3_id")],
                    *[F.col(c).try_cast("decimal(16,2)").alias(c) for c in ("price", "weight")],
                    *SKU_TEXT_COLUMNS)
            .where(F.col("sku_id").isNotNull()))


# Orders ---------------------------------------------------------------------------

def order_wide(spark: SparkSession, folder: str, lower_s: int = -O.DEFAULT_BAND_S,
               upper_s: int = O.DEFAULT_BAND_S) -> DataFrame:
    """Wide order rows: headers joined with lines within the band, plus dimension attributes."""
    routed = routed_changes(spark, folder)
    state = D.final_state(D.dimension_changes(routed))
    return O.order_wide(routed, state, lower_s, upper_s)


def order_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    return order_wide(spark, folder).select(*O.WIDE_COLUMNS)


def _one_per_detail(routed: DataFrame, *columns: str) -> DataFrame:
    """Each order line once, with the values of its first pair of header and line."""
    pairs = O.order_pairs(routed).select("detail_id", "header_seq", "line_seq", *columns)
    return O.first_per_key(pairs, "detail_id", ["header_seq", "line_seq"])


def order_wide_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows rebuilt by order key alone, with no time band."""
    return O.backfill(routed_changes(spark, folder))


def order_join_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines that found no header within the band, and why."""
    return O.join_misses(routed_changes(spark, folder))


def enrich_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows whose province, user or product lookup found nothing, per dimension."""
    wide = order_wide(spark, folder)
    checks = F.array(*[F.struct(F.lit(dim).alias("dimension"), F.col(key).cast("string").alias("key"),
                                F.col(f"{dim}_found").alias("found"))
                       for dim, key in (("province", "province_id"), ("user", "user_id"), ("sku", "sku_id"))])
    missed = wide.select(F.inline(checks)).where(~F.col("found"))
    return (missed.groupBy("dimension")
            .agg(F.count(F.lit(1)).alias("missing_rows"), F.count_distinct("key").alias("missing_keys")))


def order_gmv_province_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines and merchandise value per creation day and province."""
    routed = routed_changes(spark, folder)
    rows = _one_per_detail(routed, "order_id", "create_date", "province_id", "split_total_amount")
    totals = (rows.groupBy("create_date", "province_id")
              .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
                   F.coalesce(F.sum("split_total_amount"), F.lit(0)).cast("decimal(26,2)").alias("gmv")))
    provinces = D.dimension_rows(D.final_state(D.dimension_changes(routed)), "dim_base_province", ["name"])
    return D.enrich(totals, provinces, F.col("province_id"), {"province_name": "name"}, unique=True).select(
        "create_date", "province_id", "province_name", "orders", "lines", "gmv")


def sku_revenue_top(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` products by merchandise value on each order-creation day."""
    rows = _one_per_detail(routed_changes(spark, folder), "create_date", "sku_id", "sku_num", "split_total_amount")
    per_sku = (rows.where(F.col("sku_id").isNotNull()).groupBy("create_date", "sku_id")
               .agg(F.sum("split_total_amount").cast("decimal(26,2)").alias("revenue"),
                    F.sum("sku_num").alias("units")))
    rank = F.row_number().over(Window.partitionBy("create_date")
                               .orderBy(F.col("revenue").desc_nulls_last(), F.col("sku_id")))
    return (per_sku.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
            .select("create_date", "rank", "sku_id", "revenue", "units"))


def category_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Merchandise value and units per creation day, category and trademark."""
    routed = routed_changes(spark, folder)
    rows = _one_per_detail(routed, "create_date", "sku_id", "sku_num", "split_total_amount")
    per_sku = rows.groupBy("create_date", "sku_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sku_num").alias("units"), F.sum("split_total_amount").alias("revenue"))
    skus = D.dimension_rows(D.final_state(D.dimension_changes(routed)), "dim_sku_info", ["category3_id", "tm_id"])
    number = lambda name: lambda dim: dim[name].try_cast("bigint")
    known = D.enrich(per_sku, skus, F.col("sku_id"), {name: number(name) for name in ("category3_id", "tm_id")}, unique=True)
    return (known.groupBy("create_date", "category3_id", "tm_id")
            .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"),
                 F.sum("revenue").cast("decimal(26,2)").alias("revenue")))


def order_amount_check(spark: SparkSession, folder: str) -> DataFrame:
    """Headers whose payable total differs from original minus reductions plus freight."""
    headers = O.accepted(O.parse_headers(routed_changes(spark, folder)))
    z = F.lit(0).cast("decimal(16,2)")
    expected = (F.coalesce("original_total_amount", z) - F.coalesce("activity_reduce_amount", z)
                - F.coalesce("coupon_reduce_amount", z) + F.coalesce("feight_fee", z)).cast("decimal(18,2)")
    return (headers.withColumn("expected", expected)
            .where(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("expected")))
            .select("header_seq", "order_id", "total_amount", "expected",
                    (F.col("total_amount") - F.col("expected")).cast("decimal(18,2)").alias("diff")))


def _order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order_info inserts and updates with an integer (or integer text) id."""
    changes = C.valid_changes(_changes(spark, folder))
    get = _data_field
    return (changes.where((F.col("table") == "order_info")
                          & F.col("type").isin("insert", "bootstrap-insert", "update"))
            .select("seq", "ts", "type", V.integer_or_text(get("id")).alias("order_id"),
                    O.status_of(get).alias("order_status"),
                    V.as_string(get("operate_time")).alias("operate_time"),
                    V.text(get("create_time")).alias("create_time"))
            .where(F.col("order_id").isNotNull()))


def order_status_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's current status from its inserts and updates (latest by seq)."""
    latest = F.max_by(F.struct("order_status", "operate_time", "ts"), "seq")
    return (_order_changes(spark, folder).groupBy("order_id")
            .agg(latest.alias("l"), F.count(F.lit(1)).alias("changes"))
            .select("order_id", "l.order_status", "l.operate_time", F.col("l.ts").alias("last_ts"), "changes"))


def order_cancel_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per creation day, orders paid and orders cancelled."""
    changes = _order_changes(spark, folder)
    valid_create = (F.col("type").isin("insert", "bootstrap-insert")
                    & T.datetime_text_to_seconds(F.col("create_time")).isNotNull())
    per_order = (changes.groupBy("order_id")
                 .agg(F.min(F.when(valid_create, F.struct("seq", "create_time"))).alias("created"),
                      F.max(F.col("order_status") == "1002").alias("paid"),
                      F.max_by(F.struct("order_status"), "seq").getField("order_status").alias("latest"))
                 .where(F.col("created").isNotNull()))
    return (per_order.groupBy(F.substring(F.col("created.create_time"), 1, 10).alias("create_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("paid"), 1)).alias("paid"),
                 F.count(F.when(F.col("latest") == "1003", 1)).alias("cancelled"))
            .withColumn("cancel_rate", (F.col("cancelled") / F.col("orders")).cast("double")))


def payment_order_join(spark: SparkSession, folder: str, window_s: int = 1800) -> DataFrame:
    """Payments paired with their order header when paid within ``window_s`` after creation."""
    routed = routed_changes(spark, folder)
    payments = O.payments_of(routed).where(F.col("pay_sec").isNotNull())
    headers = O.accepted(O.parse_headers(routed))
    cond = ((payments["pay_order_id"] == headers["order_id"])
            & payments["pay_sec"].between(headers["header_sec"], headers["header_sec"] + F.lit(window_s)))
    return (payments.join(headers, cond)
            .select("payment_seq", "header_seq", "order_id",
                    (F.col("pay_sec") - F.col("header_sec")).alias("delay_s"),
                    F.col("pay_total_amount").alias("total_amount"), "user_id"))


def payment_user_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with the paying user's level and gender and the order's province."""
    routed = routed_changes(spark, folder)
    state = D.final_state(D.dimension_changes(routed))
    users = D.dimension_rows(state, "dim_user_info", ["user_level", "gender"])
    headers = (O.parse_headers(routed).where(F.col("order_id").isNotNull())
               .select("order_id", "header_seq", "province_id"))
    first_headers = O.first_per_key(headers, "order_id", ["header_seq"])
    payments = O.payments_of(routed)
    enriched = D.enrich(payments, users, F.col("pay_user_id"),
                        {"user_level": "user_level", "user_gender": "gender"}, unique=True)
    with_province = enriched.join(first_headers, enriched["pay_order_id"] == first_headers["order_id"], "left")
    return with_province.select(
        "payment_seq", "payment_id", F.col("pay_order_id").alias("order_id"),
        F.col("pay_user_id").alias("user_id"), F.col("pay_total_amount").alias("total_amount"),
        "user_level", "user_gender", "province_id")


def user_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's orders and spending with their current user level."""
    routed = routed_changes(spark, folder)
    state = D.final_state(D.dimension_changes(routed))
    headers = O.first_per_key(O.accepted(O.parse_headers(routed)), "order_id", ["header_seq"])
    per_user = (headers.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.sum("total_amount").cast("decimal(26,2)").alias("total"),
                     F.min("create_time").alias("first_order_time"),
                     F.max("create_time").alias("last_order_time")))
    users = D.dimension_rows(state, "dim_user_info", ["user_level"])
    return D.enrich(per_user, users, F.col("user_id"), {"user_level": "user_level"}, unique=True)


# Reports this module offers, by function name.
REPORTS = (
    "change_rejects",
    "cdc_route",
    "unrouted_changes",
    "route_rules_load",
    "dim_table_ddl",
    "change_counts_hourly",
    "replication_lag_hourly",
    "duplicate_messages",
    "dim_sync",
    "table_mirror",
    "dim_history",
    "dim_lookup",
    "dim_sku_snapshot",
    "order_wide_rows",
    "order_wide_backfill",
    "order_join_misses",
    "enrich_misses",
    "order_gmv_province_daily",
    "sku_revenue_top",
    "category_sales_daily",
    "order_amount_check",
    "order_status_latest",
    "order_cancel_rate_daily",
    "payment_order_join",
    "payment_user_enrich",
    "user_order_summary",
    "line_price_asof",
)
