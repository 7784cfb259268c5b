"""Merging a second batch into tables built from the first equals building from both."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoptide.operators import dimensions as D
from shoptide.operators import logs as L
from shoptide.operators import merges as M
from shoptide.plans import change_reports
from shoptide.sources.tables import read_table


def _halves(df):
    cut = df.approxQuantile("seq", [0.5], 0.0)[0]
    return df.where(F.col("seq") <= cut), df.where(F.col("seq") > cut)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_device_profiles_merge(spark, sf_small):
    logs = L.valid_logs(read_table(spark, sf_small, "base_log"))
    first, second = _halves(logs)
    _same(M.merge_device_profiles(M.device_profiles(first), second), M.device_profiles(logs))


def test_order_status_merge(spark, sf_small):
    changes = change_reports._order_changes(spark, sf_small)
    first, second = _halves(changes)
    _same(M.merge_order_status(M.order_status(first), second), M.order_status(changes))


def test_history_merge(spark, sf_small):
    dims = D.dimension_changes(change_reports.routed_changes(spark, sf_small))
    first, second = _halves(dims)
    merged = M.merge_history(D.history(first), D.history(second))
    cols = ["dim_table", "row_key", "version", "valid_from", "valid_to", "change_seq"]
    full = D.history(dims)
    _same(merged.select(*cols, F.array_sort(F.map_entries("attrs")).alias("a")),
          full.select(*cols, F.array_sort(F.map_entries("attrs")).alias("a")))
    assert merged.where("version > 1").count() > 0
