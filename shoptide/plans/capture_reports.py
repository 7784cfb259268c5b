"""Reports and jobs over the marketing-database capture topic (``cdc_capture``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators import capture as CP
from shoptide.operators import changes as C
from shoptide.operators import orders as O
from shoptide.plans.change_reports import routed_changes
from shoptide.sources.rules import load_rules
from shoptide.sources.tables import read_table

COUPON_USE_FIELDS = {"coupon_id": "int", "user_id": "int", "order_id": "int",
                     "coupon_status": "text", "get_time": "text", "using_time": "text"}


def change_records(spark: SparkSession, folder: str) -> DataFrame:
    return CP.to_change_records(read_table(spark, folder, "cdc_capture"))


def change_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Captured row changes converted to shop change records (summary columns)."""
    return CP.change_capture_rows(change_records(spark, folder))


def capture_route(spark: SparkSession, folder: str) -> DataFrame:
    """Converted capture changes routed through the rule table."""
    rules, count = load_rules(spark, folder)
    routed = C.route_changes(C.valid_changes(change_records(spark, folder).select("seq", "ingest_time", "value")),
                             rules, count)
    return routed.select("seq", "source_table", "operate_type", "sink_type", "sink_table", "columns")


def coupon_use_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every coupon grant, deleted grants removed."""
    return CP.latest_rows(change_records(spark, folder), "coupon_use", COUPON_USE_FIELDS)


def coupon_redemption_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Grants and redemptions per grant day and coupon."""
    grants = coupon_use_state(spark, folder)
    return (grants.groupBy(F.substring("get_time", 1, 10).alias("grant_day"), "coupon_id")
            .agg(F.count(F.lit(1)).alias("granted"),
                 F.count(F.when(F.col("coupon_status") == "1402", 1)).alias("used"))
            .withColumn("use_rate", (F.col("used") / F.col("granted")).cast("double")))


def coupon_order_join(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon uses checked against shop orders: does the order exist, and is it the holder's?"""
    grants = coupon_use_state(spark, folder).where(F.col("order_id").isNotNull())
    headers = O.first_per_key(O.accepted(O.parse_headers(routed_changes(spark, folder))),
                              "order_id", ["header_seq"]).select(
        F.col("order_id").alias("h_order_id"), F.col("user_id").alias("h_user_id"), "total_amount")
    joined = grants.join(headers, grants["order_id"] == headers["h_order_id"], "left")
    found = F.col("h_order_id").isNotNull()
    return joined.select("id", "order_id", found.alias("order_found"),
                         F.when(found, F.col("h_user_id").eqNullSafe(F.col("user_id"))).alias("same_user"),
                         F.col("total_amount").alias("order_total"))


# Reports this module offers, by function name.
REPORTS = (
    "change_capture",
    "capture_route",
    "coupon_use_state",
    "coupon_redemption_daily",
    "coupon_order_join",
)
