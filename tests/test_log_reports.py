"""Behaviour-log reports against their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from shoptide.plans import log_reports as R
from shoptide.plans import logs_sql as S

from .compare import assert_same_rows

CASES = [
    (R.log_rejects, S.LOG_REJECTS_SQL),
    (R.log_split, S.LOG_SPLIT_SQL),
    (R.start_entry_stats, S.START_ENTRY_STATS_SQL),
    (R.heavy_device_days, S.HEAVY_DEVICE_DAYS_SQL),
    (R.item_display_ctr, S.ITEM_DISPLAY_CTR_SQL),
    (R.device_profile, S.DEVICE_PROFILE_SQL),
    (R.uid_device_links, S.UID_DEVICE_LINKS_SQL),
    (R.app_version_adoption_daily, S.APP_VERSION_ADOPTION_DAILY_SQL),
    (R.hourly_active_devices, S.HOURLY_ACTIVE_DEVICES_SQL),
    (R.page_view_daily, S.PAGE_VIEW_DAILY_SQL),
    (R.display_item_counts, S.DISPLAY_ITEM_COUNTS_SQL),
    (R.new_visitor_daily, S.NEW_VISITOR_DAILY_SQL),
    (R.device_retention, S.DEVICE_RETENTION_SQL),
    (R.page_transitions, S.PAGE_TRANSITIONS_SQL),
    (R.action_daily_counts, S.ACTION_DAILY_COUNTS_SQL),
    (R.error_log_summary, S.ERROR_LOG_SUMMARY_SQL),
    (R.late_log_rows, S.LATE_LOG_ROWS_SQL),
    (R.bounce, S.BOUNCE_SQL),
    (R.unique_visit, S.UNIQUE_VISIT_SQL),
    (R.daily_bounce_rate, S.DAILY_BOUNCE_RATE_SQL),
    (R.entry_page_mix_daily, S.ENTRY_PAGE_MIX_DAILY_SQL),
    (R.daily_uv_count, S.DAILY_UV_COUNT_SQL),
    (R.page_sessions, S.PAGE_SESSIONS_SQL),
    (R.conversion_funnel_daily, S.CONVERSION_FUNNEL_DAILY_SQL),
    (R.visitor_stats_window, S.VISITOR_STATS_WINDOW_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, plan, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(plan(spark, folder), folder, sql) > 0
