"""Every report by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans import (access_reports, capture_reports, change_reports, customer_reports, log_reports, operator_views,
                            topic_reports)

Report = Callable[[SparkSession, str], DataFrame]


def reports() -> dict[str, Report]:
    """Public report functions of the plan modules, keyed by function name."""
    found: dict[str, Report] = {}
    for module in (log_reports, change_reports, customer_reports, topic_reports, capture_reports, access_reports, operator_views):
        for name in getattr(module, "REPORTS", ()):
            found[name] = getattr(module, name)
    return found
