"""Results do not depend on the session time zone: day and hour keys are UTC by construction."""

from __future__ import annotations

import pytest

from shoptide.plans import access_reports, capture_sql, change_reports, changes_sql, log_reports, logs_sql

from .compare import assert_same_rows

CASES = [
    (log_reports.hourly_active_devices, logs_sql.HOURLY_ACTIVE_DEVICES_SQL),
    (log_reports.unique_visit, logs_sql.UNIQUE_VISIT_SQL),
    (access_reports.region_pv, capture_sql.REGION_PV_SQL),
    (access_reports.region_pv_daily, capture_sql.REGION_PV_DAILY_SQL),
    (change_reports.order_wide_rows, changes_sql.ORDER_WIDE_SQL),
    (change_reports.change_counts_hourly, changes_sql.CHANGE_COUNTS_HOURLY_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_in_another_session_zone(spark, sf_tiny, plan, sql):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        assert assert_same_rows(plan(spark, sf_tiny), sf_tiny, sql) > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
