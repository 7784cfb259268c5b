"""Batch readers for the raw topic tables kept as Parquet.

A topic is stored as a Parquet table (or folder of files) with one row per
message.  Readers select only the columns a job needs so the scan prunes the
rest; filters written later in a plan are pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TOPIC_COLUMNS = {
    "base_log": ["seq", "ingest_time", "value"],
    "base_db": ["seq", "ingest_time", "value"],
    "cdc_capture": ["seq", "ingest_time", "msg_key", "value"],
    "page_access": ["access_time", "region", "user_id"],
    "table_process": ["source_table", "operate_type", "sink_table", "sink_type",
                      "sink_columns", "sink_pk", "sink_extend"],
}


def table_path(folder: str, name: str) -> str:
    """Path of a named table below ``folder``: ``name.parquet`` file or folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``, keeping ``columns`` (default: the topic's)."""
    df = spark.read.parquet(table_path(folder, name))
    cols = columns or TOPIC_COLUMNS.get(name)
    return df.select(*cols) if cols else df
