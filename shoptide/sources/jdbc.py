"""Reading SQL results from a relational database over JDBC.

Spark reads the result set in parallel when given a numeric partition
column and bounds; otherwise one task reads it, which suits small
configuration tables such as the routing rules.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def camel_case(name: str) -> str:
    """``sink_table`` -> ``sinkTable``."""
    head, *rest = name.split("_")
    return head + "".join(part[:1].upper() + part[1:] for part in rest)


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
               camel: bool = False, partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """The result of ``query`` with every column; optionally renamed to camelCase.

    With ``partition_column``, ``lower``, ``upper`` and ``partitions`` the query
    is wrapped as a sub-select and read by ``partitions`` tasks in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) AS q").option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper).option("numPartitions", partitions))
    else:
        reader = reader.option("query", query)
    df = reader.load()
    if camel:
        df = df.toDF(*[camel_case(c) if re.fullmatch(r"[a-z0-9_]+", c) else c for c in df.columns])
    return df
