"""Plan shape of the batch reports: no Cartesian products or nested-loop joins, and no
Python evaluation except the keyword folding, which runs on distinct spellings only."""

from __future__ import annotations

import pytest

from shoptide.plans import access_reports, capture_reports, change_reports, log_reports, operator_views

MODULES = (log_reports, change_reports, capture_reports, access_reports, operator_views)
SKIP = {"routed_changes", "dimension_state", "change_records", "region_pv_sql", "export_region_pv",
        "daily_uv_count_of"}
PLANS = [(m.__name__.rsplit(".", 1)[-1], name, getattr(m, name)) for m in MODULES for name in dir(m)
         if not name.startswith("_") and name not in SKIP and callable(getattr(m, name))
         and getattr(getattr(m, name), "__module__", None) == m.__name__]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("module,name,plan", PLANS, ids=[f"{m}.{n}" for m, n, _ in PLANS])
def test_plan_shape(spark, sf_small, module, name, plan):
    text = plan(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in text]
    if name != "search_keyword_daily":
        assert not [p for p in PYTHON if p in text]


def test_scans_read_only_needed_columns(spark, sf_small):
    text = log_reports.page_view_daily(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in text
