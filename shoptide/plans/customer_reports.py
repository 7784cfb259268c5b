"""Reports that follow customers and products over both topics: identities, attribution, baskets, product summary.

Each public function takes ``(spark, folder)`` and reads the raw topics below
``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions import timekeys as T
from shoptide.functions import variant as V
from shoptide.operators import logs as L
from shoptide.operators import orders as O
from shoptide.operators.attribution import last_before
from shoptide.operators.baskets import item_pairs
from shoptide.operators.components import components
from shoptide.plans.change_reports import routed_changes
from shoptide.plans.log_reports import uid_device_links
from shoptide.sinks.stored import stored
from shoptide.sources.tables import read_table


def identity_groups(links: DataFrame) -> DataFrame:
    """Group devices that share users, directly or over several steps.

    links has ``uid`` and ``mid``.  Returns mid, group_id (the smallest mid of its
    group) and how many devices and users the group has.  Every user links
    their devices to the smallest of these only, so a user with very many
    devices adds no more links than devices.
    """
    links = stored(links.select("uid", "mid").distinct())
    lowest = links.groupBy("uid").agg(F.min("mid").alias("low"))
    joined = components(links.join(lowest, "uid").select(F.col("mid").alias("a"), F.col("low").alias("b")))
    groups = stored(links.select("mid").distinct().join(joined.withColumnRenamed("node", "mid"), "mid", "left")
                    .select("mid", F.coalesce("component", "mid").alias("group_id")))
    devices = groups.groupBy("group_id").agg(F.count("*").alias("devices"))
    users = lowest.join(groups, F.col("low") == F.col("mid")).groupBy("group_id").agg(F.count("*").alias("users"))
    return groups.join(devices, "group_id").join(users, "group_id").select("mid", "group_id", "devices", "users")


def device_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that belong together through shared sign-ins, so that one person counts once."""
    return identity_groups(uid_device_links(spark, folder))


def order_attribution(spark: SparkSession, folder: str, lookback_ms: int = T.MS_PER_DAY) -> DataFrame:
    """Each order with the page log its buyer made last before it, from any device, at most ``lookback_ms`` earlier."""
    uid = V.field(F.col("doc"), "$.common.uid")
    pages = L.page_logs(L.valid_logs(read_table(spark, folder, "base_log"))).select(
        V.text(uid).alias("user"), F.col("ts").alias("at"), F.struct(
            F.col("ts").alias("at"), "seq", "mid", V.as_string(V.field(F.col("doc"), "$.common.channel")).alias("channel"), "page_id").alias("event"))
    headers = O.accepted(O.parse_headers(routed_changes(spark, folder))).select("order_id", "header_seq", "user_id", "total_amount", "header_sec")
    orders = O.first_per_key(headers, "order_id", ["header_seq"]).select(
        "order_id", "user_id", "total_amount", F.col("user_id").cast("string").alias("user"), (F.col("header_sec") * 1000).alias("at"))
    return last_before(orders, pages, lookback_ms).select(
        "order_id", "user_id", "total_amount", F.col("last.seq").alias("touch_seq"), F.col("last.at").alias("touch_ts"),
        "last.mid", "last.channel", "last.page_id")


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought in the same order, and how much more often than by chance."""
    baskets = O.order_pairs(routed_changes(spark, folder)).select(F.col("order_id").alias("basket"), F.col("sku_id").alias("item"))
    return item_pairs(stored(baskets.distinct())).toDF("sku_a", "sku_b", "orders", "orders_a", "orders_b", "lift")


def _product_events(pages: DataFrame) -> DataFrame:
    """Displays, detail views, cart adds and favourites of products: kind, item and at (epoch ms), in one pass over the page logs."""
    item = lambda of: F.when((V.text(V.field(of, "$.item_type")) == "sku_id") & (V.text(V.field(of, "$.item")) != ""), V.text(V.field(of, "$.item")))
    event = lambda kind, of, at: F.struct(kind.alias("kind"), item(of).alias("item"), at.alias("at"))
    elements = lambda name: F.coalesce(F.try_variant_get("doc", f"$.{name}", "array<variant>"), F.array().cast("array<variant>"))
    ts = F.col("ts")
    events = F.concat(
        F.transform(elements("displays"), lambda shown: event(F.lit("display"), shown, ts)),
        F.array(event(F.when(F.col("page_id") == "good_detail", "view"), V.field(F.col("doc"), "$.page"), ts)),
        F.transform(elements("actions"), lambda action: event(
            V.text(V.field(action, "$.action_id")), action, F.coalesce(V.integer(V.field(action, "$.ts")), ts))))
    return pages.select(F.inline(events)).where("item is not null and kind in ('display', 'view', 'cart_add', 'favor_add')")


def product_stats(spark: SparkSession, folder: str, window_s: int = 1800) -> DataFrame:
    """Per UTC hour and product: displays, views, cart adds, favourites, and lines and value ordered and paid."""
    shop = routed_changes(spark, folder).where(F.col("sink_table").isin(O.HEADER_TOPIC, O.LINE_TOPIC, O.PAYMENT_TOPIC))
    shop = stored(shop.select("seq", "sink_table", "data"))  # parsed once for headers, lines and payments
    lines = O.order_pairs(shop).select("detail_id", "header_seq", "line_seq", "order_id", F.col("sku_id").cast("string").alias("item"),
                                       F.col("split_total_amount").alias("amount"), T.datetime_text_to_seconds(F.col("create_time")).alias("sec"))
    lines = O.first_per_key(lines, "detail_id", ["header_seq", "line_seq"]).where("item is not null")
    headers = O.accepted(O.parse_headers(shop)).select("order_id", "header_sec")
    paid = O.payments_of(shop).join(headers, F.col("pay_order_id") == F.col("order_id")).where(
        F.col("pay_sec").between(F.col("header_sec"), F.col("header_sec") + window_s)).groupBy("order_id").agg(F.min("pay_sec").alias("pay_sec"))
    sold = lines.join(paid, "order_id", "left").select("item", F.inline(F.array(
        F.struct(F.lit("order").alias("kind"), (F.col("sec") * 1000).alias("at"), "amount"),
        F.struct(F.when(F.col("pay_sec").isNotNull(), "paid").alias("kind"), (F.col("pay_sec") * 1000).alias("at"), "amount"))))
    events = _product_events(L.page_logs(L.valid_logs(read_table(spark, folder, "base_log")))).unionByName(
        sold.where("kind is not null"), allowMissingColumns=True)
    count = lambda kind, name: F.count_if(F.col("kind") == kind).alias(name)
    value = lambda kind, name: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0)).cast("decimal(26,2)").alias(name)
    return (events.withColumn("hour_start", T.utc_hour_of_millis(F.col("at"))).where("hour_start is not null").groupBy("hour_start", "item")
            .agg(count("display", "displays"), count("view", "views"), count("cart_add", "cart_adds"), count("favor_add", "favor_adds"),
                 count("order", "order_lines"), value("order", "order_amount"), count("paid", "paid_lines"), value("paid", "paid_amount")))


# Reports this module offers, by function name.
REPORTS = ("device_identity_groups", "order_attribution", "bought_together", "product_stats")
