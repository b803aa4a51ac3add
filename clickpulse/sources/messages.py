"""Message-queue records: envelopes, redelivery removal and typed JSON decoding.

A record is ``topic, partition, offset, key, value, ts``. Redelivered copies
share ``(topic, partition, offset)`` and are identical, so removing copies is a
``dropDuplicates`` on those columns. Decoding first and removing copies after
keeps the shuffle to the few typed columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.codec import utf8_text
from clickpulse.functions.json import as_double, as_epoch, as_long, as_string, select_once, with_object
from clickpulse.functions.time import calendar_ms
from clickpulse.sources.tables import read_table

RECORD_ID = ["topic", "partition", "offset"]

# JSON member names of a click message and of an order message.
CLICK_FIELDS = ["user_id", "timestamp", "action"]
ORDER_FIELDS = ["userId", "itemId", "citeName", "price", "timeStamp"]


def decode_envelope(records: DataFrame) -> DataFrame:
    """Keys and values as UTF-8 text next to topic, partition, offset and record time.

    A null key or value gives null; invalid byte sequences become U+FFFD.
    """
    return records.select(
        "topic", "partition", "offset",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
        "ts",
    )


def drop_redeliveries(records: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """One row per record id; copies of a record are identical, so any copy is kept."""
    return records.dropDuplicates(id_cols or [c for c in RECORD_ID if c in records.columns])


def click_json(records: DataFrame) -> DataFrame:
    """Click records decoded from JSON values, with ``is_object`` telling objects from other text.

    Columns: partition, offset, ts, is_object, user_id and action (JSON strings
    only), ts_ms (``timestamp`` as a JSON number or a string of digits).
    """
    parsed = with_object(records.select("partition", "offset", "ts", "value"), utf8_text(F.col("value")), CLICK_FIELDS)
    return select_once(
        parsed, "partition", "offset", "ts", F.col("json").isNotNull().alias("is_object"),
        as_string(F.col("json.user_id")).alias("user_id"), as_string(F.col("json.action")).alias("action"),
        as_epoch(F.col("json.timestamp")).alias("ts_ms"))


def dated_clicks(records: DataFrame) -> DataFrame:
    """Click records whose value is a JSON object with a timestamp that a date can show; redeliveries included."""
    usable = F.col("is_object") & calendar_ms(F.col("ts_ms")).isNotNull()
    return click_json(records).where(usable).drop("is_object")


def clicks(records: DataFrame) -> DataFrame:
    """Distinct click records whose value is a JSON object with a timestamp that a date can show."""
    return drop_redeliveries(dated_clicks(records), ["partition", "offset"])


def order_json(records: DataFrame) -> DataFrame:
    """Order records decoded from JSON values, one row per input row.

    ``error`` is 'null' for a null value, 'json' when the value is not a JSON
    object, else null. Number fields accept JSON numbers and quoted numbers.
    """
    parsed = with_object(records.select("partition", "offset", "ts", "value"), utf8_text(F.col("value")), ORDER_FIELDS)
    return select_once(
        parsed, "partition", "offset", "ts",
        as_long(F.col("json.userId")).alias("user_id"),
        as_long(F.col("json.itemId")).alias("item_id"),
        as_string(F.col("json.citeName")).alias("city"),
        as_double(F.col("json.price")).alias("price"),
        as_long(F.col("json.timeStamp")).alias("ts_ms"),
        F.when(F.col("value").isNull(), "null").when(F.col("json").isNull(), "json").alias("error"))


def decoded_orders(records: DataFrame, require: tuple[str, ...], dated: bool = False) -> DataFrame:
    """Decodable orders that carry every field in ``require``; with ``dated``, also a time that a date can show. Redeliveries included."""
    cond = F.col("error").isNull()
    for c in require:
        cond = cond & F.col(c).isNotNull()
    if dated:
        cond = cond & calendar_ms(F.col("ts_ms")).isNotNull()
    return order_json(records).where(cond).drop("error")


def orders(records: DataFrame, require: tuple[str, ...] = ("user_id", "price", "ts_ms"), dated: bool = False) -> DataFrame:
    """The distinct orders among ``decoded_orders``."""
    return drop_redeliveries(decoded_orders(records, require, dated), ["partition", "offset"])


def read_orders(spark: SparkSession, data_dir: str, require: tuple[str, ...], dated: bool = False) -> DataFrame:
    """Distinct decodable orders from the ``order_messages`` table that carry every field in ``require``."""
    records = read_table(spark, data_dir, "order_messages", ["topic", "partition", "offset", "value", "ts"])
    return orders(records, require, dated).drop("ts")


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               starting_timestamp: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """A message-queue topic as a stream of records, from the earliest offset or a start time.

    Offsets are kept in the query's checkpoint, so a restarted query resumes
    where it stopped, and fails if records it has not read are gone. Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    if starting_timestamp is not None:
        reader = reader.option("startingTimestamp", str(starting_timestamp))
    else:
        reader = reader.option("startingOffsets", starting)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()
