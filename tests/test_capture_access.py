"""Capture-topic and page-access reports against their reference SQL."""

from __future__ import annotations

import pytest

from shoptide.plans import access_reports as A
from shoptide.plans import capture_reports as R
from shoptide.plans import capture_sql as S

from .compare import assert_same_rows

CASES = [
    (R.change_capture, S.CHANGE_CAPTURE_SQL),
    (R.capture_route, S.CAPTURE_ROUTE_SQL),
    (R.coupon_use_state, S.COUPON_USE_STATE_SQL),
    (R.coupon_redemption_daily, S.COUPON_REDEMPTION_DAILY_SQL),
    (A.region_pv, S.REGION_PV_SQL),
    (A.region_pv_daily, S.REGION_PV_DAILY_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, plan, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(plan(spark, folder), folder, sql) > 0


def test_region_counts_export_as_csv(spark, sf_small, tmp_path):
    out = str(tmp_path / "csv")
    A.export_region_pv(spark, sf_small, out)
    back = spark.read.option("header", "true").schema(
        "region STRING, win_start TIMESTAMP, win_end TIMESTAMP, pv LONG").csv(out)
    assert back.count() == A.region_pv(spark, sf_small).count()
    assert back.exceptAll(A.region_pv(spark, sf_small)).isEmpty()
