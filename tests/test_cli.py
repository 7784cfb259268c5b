"""The command-line runner lists the reports and writes one."""

from __future__ import annotations

import os

from shoptide.__main__ import main
from shoptide.plans.catalog import reports
from shoptide.session import sizing_conf


def test_catalog_names_every_report():
    names = reports()
    assert len(names) >= 70
    assert {"unique_visit", "bounce", "cdc_route", "order_wide_rows", "region_pv"} <= set(names)


def test_run_writes_result(spark, sf_tiny, tmp_path, capsys):
    main(["list"])
    assert "page_view_daily" in capsys.readouterr().out
    out = str(tmp_path / "pv")
    main(["run", "region_pv_daily", sf_tiny, out])
    assert os.path.exists(out)


def test_sizing_grows_with_input_and_is_capped():
    assert sizing_conf(1 << 20)["spark.sql.shuffle.partitions"] == "200"
    assert sizing_conf(10 << 40)["spark.sql.shuffle.partitions"] == str((10 << 40) // (256 << 20))
    assert sizing_conf(1 << 50)["spark.sql.shuffle.partitions"] == "100000"


def test_camel_case_names():
    from shoptide.sources.jdbc import camel_case
    assert camel_case("sink_table") == "sinkTable"
    assert camel_case("id") == "id"
    assert camel_case("sink_pk_2") == "sinkPk2"
