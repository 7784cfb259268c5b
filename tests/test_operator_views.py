"""Single operators over the topic tables against their reference SQL."""

from __future__ import annotations

import pytest

from shoptide.plans import changes_sql, logs_sql
from shoptide.plans import operator_views as R

from .compare import assert_same_rows

CASES = [
    (R.log_split_start, logs_sql.LOG_SPLIT_START_SQL),
    (R.log_split_page, logs_sql.LOG_SPLIT_PAGE_SQL),
    (R.log_explode_displays, logs_sql.LOG_EXPLODE_DISPLAYS_SQL),
    (R.entry_page_filter, logs_sql.ENTRY_PAGE_FILTER_SQL),
    (R.new_visitor_repair, logs_sql.NEW_VISITOR_REPAIR_SQL),
    (R.cdc_valid_filter, changes_sql.CDC_VALID_FILTER_SQL),
    (R.cdc_normalize_type, changes_sql.CDC_NORMALIZE_TYPE_SQL),
    (R.cdc_split, changes_sql.CDC_SPLIT_SQL),
    (R.order_interval_join, changes_sql.ORDER_INTERVAL_JOIN_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, plan, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(plan(spark, folder), folder, sql, columns=None) > 0


def test_documents_are_valid_json(spark, sf_small):
    import json
    for plan in (R.log_split_start, R.log_split_page, R.log_explode_displays):
        for row in plan(spark, sf_small).select("value").limit(200).collect():
            assert isinstance(json.loads(row["value"]), dict)


def test_json_parse_and_order_parse_cover_every_message(spark, sf_small):
    parsed = R.json_parse(spark, sf_small)
    assert parsed.count() == sum(spark.read.parquet(f"{sf_small}/{t}.parquet").count() for t in ("base_log", "base_db"))
    orders = R.order_parse(spark, sf_small)
    assert orders.where("reject IS NULL AND create_ts IS NULL").count() == 0
    assert R.order_wide_project(spark, sf_small).count() == R.order_interval_join(spark, sf_small).count()
