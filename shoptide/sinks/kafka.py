"""Writing messages to Kafka topics (needs the Kafka connector on the classpath).

A fact change is written as its kept data object, without envelope or key,
to the topic its rule names: the ``topic`` column of each row selects it.
Kafka delivery from batch writes and ``foreachBatch`` is at-least-once;
consumers deduplicate by the message's ``seq`` where that matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_kafka(df: DataFrame, servers: str, topic: str | None = None, value: str = "value") -> None:
    """Write ``value`` text to ``topic``, or to each row's ``topic`` column when none is given."""
    out = df.select(F.col(value).cast("string").alias("value"),
                    *([] if topic else [F.col("topic").cast("string").alias("topic")]))
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def kafka_publisher(servers: str, topics: dict[str, str] | None = None):
    """Publish a job's outputs to Kafka; ``topics`` renames outputs, others go to a topic of their name.

    Rows with a ``topic`` column choose their own topic.  Rows without a
    ``value`` are written as JSON objects.
    """
    def publish(rows: DataFrame, name: str, batch_id: int) -> None:
        if "value" not in rows.columns:
            rows = rows.withColumn("value", F.to_json(F.struct(*rows.columns)))
        write_kafka(rows, servers, None if "topic" in rows.columns else (topics or {}).get(name, name))

    return publish


def start_kafka_stream(df: DataFrame, servers: str, checkpoint: str, topic: str | None = None,
                       value: str = "value"):
    """Stream ``value`` text to Kafka, one topic or the per-row ``topic`` column."""
    out = df.select(F.col(value).cast("string").alias("value"),
                    *([] if topic else [F.col("topic").cast("string").alias("topic")]))
    writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("checkpointLocation", checkpoint))
    if topic:
        writer = writer.option("topic", topic)
    return writer.start()
