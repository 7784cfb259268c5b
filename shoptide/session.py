"""Session settings the warehouse jobs rely on.

The operators never depend on the session time zone: day and hour keys are
computed from epoch numbers and text times are parsed as UTC explicitly.  The
settings below tune execution only (adaptive execution, skew-join splitting,
RocksDB state for the streaming jobs).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Execution settings applied by build_session.  Skew-join splitting matters
# because one device can send a large share of all logs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def sizing_conf(input_bytes: int, partition_bytes: int = 256 << 20,
                minimum: int = 200, maximum: int = 100_000) -> dict[str, str]:
    """Shuffle and scan settings for an input of ``input_bytes``.

    Starts with about one shuffle partition per ``partition_bytes`` of input
    (so a partition fits executor memory even before compression wins) and
    lets adaptive execution merge small ones; scans split files at the same
    size.  At 100 TB this gives the maximum of 100,000 partitions.
    """
    partitions = max(minimum, min(maximum, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def build_session(app_name: str = "shoptide", master: str | None = None,
                  conf: dict[str, str] | None = None, input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse's execution settings.

    ``input_bytes`` (the size of the topic tables to read) sizes the shuffle
    partitions; explicit ``conf`` entries win over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = sizing_conf(input_bytes) if input_bytes else {}
    for key, value in {**RECOMMENDED_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and state tables.

    Streaming jobs put one checkpoint location per query below it.  It must be
    a shared file system path (HDFS, object store); a job fails rather than
    fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")
