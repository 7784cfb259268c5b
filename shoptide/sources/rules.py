"""Routing rules: the ``table_process`` configuration table.

Rules are read with every column, from a JDBC connection to the configuration
database or from a table folder, and validated before any routing: an empty
rule set or two rules with the same ``(source_table, operate_type)`` is
refused.  The rule set is small configuration data; its size is counted during
validation, and routing broadcasts it only below a fixed bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.operators.changes import column_list, key_column
from shoptide.sources.jdbc import read_query
from shoptide.sources.tables import TOPIC_COLUMNS, read_table

RULE_COLUMNS = TOPIC_COLUMNS["table_process"]


class RuleSetError(ValueError):
    """The rule set is empty or ambiguous."""


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "table_process", RULE_COLUMNS)


def read_rules_jdbc(spark: SparkSession, url: str, table: str = "table_process",
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Rules from the configuration database, every column kept."""
    return read_query(spark, url, f"SELECT {', '.join(RULE_COLUMNS)} FROM {table}", properties)


def validate_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Check the rule set and return it with its size.

    One small aggregate job counts rules and distinct keys; the rule rows
    themselves never reach the driver.
    """
    stats = rules.agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_distinct(F.col("source_table"), F.col("operate_type")).alias("keys"),
    ).first()
    if stats["rules"] == 0:
        raise RuleSetError("no routing rule was loaded")
    if stats["keys"] != stats["rules"]:
        raise RuleSetError("two routing rules share (source_table, operate_type), or a rule has no key")
    return rules, int(stats["rules"])


def load_rules(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    return validate_rules(read_rules(spark, folder))


def describe_rules(rules: DataFrame) -> DataFrame:
    """Rules with their parsed column list and key column."""
    return rules.select(*RULE_COLUMNS, column_list(F.col("sink_columns")).alias("column_list"),
                        key_column(F.col("sink_pk")).alias("key_column"))
