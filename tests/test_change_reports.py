"""Change routing, dimension and order reports against their reference SQL."""

from __future__ import annotations

import pytest

from shoptide.plans import change_reports as R
from shoptide.plans import changes_sql as S

from .compare import assert_same_rows

CASES = [
    (R.change_rejects, S.CHANGE_REJECTS_SQL),
    (R.cdc_route, S.CDC_ROUTE_SQL),
    (R.unrouted_changes, S.UNROUTED_CHANGES_SQL),
    (R.dim_sync, S.DIM_SYNC_SQL),
    (R.dim_table_ddl, S.DIM_TABLE_DDL_SQL),
    (R.route_rules_load, S.ROUTE_RULES_LOAD_SQL),
    (R.change_counts_hourly, S.CHANGE_COUNTS_HOURLY_SQL),
    (R.replication_lag_hourly, S.REPLICATION_LAG_HOURLY_SQL),
    (R.duplicate_messages, S.DUPLICATE_MESSAGES_SQL),
    (R.dim_lookup, S.DIM_LOOKUP_SQL),
    (R.dim_sku_snapshot, S.DIM_SKU_SNAPSHOT_SQL),
    (R.order_wide_rows, S.ORDER_WIDE_SQL),
    (R.enrich_misses, S.ENRICH_MISSES_SQL),
    (R.order_gmv_province_daily, S.ORDER_GMV_PROVINCE_DAILY_SQL),
    (R.sku_revenue_top, S.SKU_REVENUE_TOP_SQL),
    (R.category_sales_daily, S.CATEGORY_SALES_DAILY_SQL),
    (R.order_wide_backfill, S.ORDER_WIDE_BACKFILL_SQL),
    (R.order_join_misses, S.ORDER_JOIN_MISSES_SQL),
    (R.order_amount_check, S.ORDER_AMOUNT_CHECK_SQL),
    (R.user_order_summary, S.USER_ORDER_SUMMARY_SQL),
    (R.payment_order_join, S.PAYMENT_ORDER_JOIN_SQL),
    (R.payment_user_enrich, S.PAYMENT_USER_ENRICH_SQL),
    (R.order_status_latest, S.ORDER_STATUS_LATEST_SQL),
    (R.order_cancel_rate_daily, S.ORDER_CANCEL_RATE_DAILY_SQL),
    (R.line_price_asof, S.LINE_PRICE_ASOF_SQL),
    (R.table_mirror, S.TABLE_MIRROR_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, plan, sql):
    folder = request.getfixturevalue(which)
    rows = assert_same_rows(plan(spark, folder), folder, sql)
    # Totals that disagree with their parts are rare; the small tables hold none.
    assert rows > 0 or plan is R.order_amount_check


def test_amount_check_finds_disagreeing_totals(spark, data_root):
    import os
    folder = os.path.join(data_root, "sf0.1")
    assert assert_same_rows(R.order_amount_check(spark, folder), folder, S.ORDER_AMOUNT_CHECK_SQL) > 0
