"""Reports over the page-access stream (``page_access``: access_time, region, user_id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions import timekeys as T
from shoptide.sinks.batches import write_csv
from shoptide.sources.tables import read_table

# Tumbling window over the page-access view: count(region) per region and
# epoch-aligned window, so a null region forms its own group with pv 0.
REGION_PV_WINDOW_SQL = """
SELECT region, window.start AS win_start, window.end AS win_end, count(region) AS pv
FROM {view}
GROUP BY region, window(access_time, '{width}')
"""


def region_pv_sql(spark: SparkSession, accesses: DataFrame, view: str = "page_access_events",
                  width: str = "2 minutes") -> DataFrame:
    """Expose ``accesses`` as a SQL view with an event-time column and count in SQL."""
    accesses.createOrReplaceTempView(view)
    return spark.sql(REGION_PV_WINDOW_SQL.format(view=view, width=width))


def region_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Page accesses per region in two-minute event-time tumbling windows."""
    return region_pv_sql(spark, read_table(spark, folder, "page_access"))


def export_region_pv(spark: SparkSession, folder: str, output: str) -> None:
    """Write the two-minute region counts as CSV files."""
    write_csv(region_pv(spark, folder), output)


def region_pv_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Page accesses and distinct users per region and UTC day."""
    return (read_table(spark, folder, "page_access")
            .groupBy(T.utc_date_of_timestamp(F.col("access_time")).alias("day"), "region")
            .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("users")))


def approx_region_users_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per region and UTC day (HyperLogLog++, relative error ``rsd``)."""
    return (read_table(spark, folder, "page_access")
            .groupBy(T.utc_date_of_timestamp(F.col("access_time")).alias("day"), "region")
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


# Reports this module offers, by function name.
REPORTS = (
    "region_pv",
    "region_pv_daily",
    "approx_region_users_daily",
)
