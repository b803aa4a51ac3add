"""Publishing records to a message-queue topic.

Spark's Kafka sink takes ``key``, ``value``, optional ``headers`` and
``topic`` columns; it has no column for the record timestamp, so each
record's event time travels as an ``event_ts`` header (epoch milliseconds,
as text). Server addresses, topic and security settings come from options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def as_topic_records(df: DataFrame, key: str = "key", value: str = "value", event_ts: str = "event_ts") -> DataFrame:
    """Key, value and an ``event_ts`` header holding the event time in epoch milliseconds."""
    header = F.struct(F.lit("event_ts").alias("key"), F.encode(F.unix_millis(event_ts).cast("string"), "UTF-8")
                      .alias("value"))
    return df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"),
                     F.array(header).alias("headers"))


def publish(df: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Write a batch of records to ``topic`` (needs the Kafka connector on the classpath)."""
    writer = (as_topic_records(df).write.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic).option("includeHeaders", "true"))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_stream(df: DataFrame, servers: str, topic: str, checkpoint: str,
                   options: dict[str, str] | None = None) -> DataStreamWriter:
    """The streaming form: a writer to ``topic`` with its own checkpoint; call ``start()`` on it."""
    writer = (as_topic_records(df).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic).option("includeHeaders", "true")
              .option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer
