"""Typed readers for the shop's tables.

Every reader selects an explicit column list, so the Parquet scan reads only
those columns, and casts to the documented types; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.session import table_path

# Column name and Spark type of each table, in table order.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "user_behavior": [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"),
                      ("behavior", "string"), ("ts_s", "bigint")],
    "click_messages": [("topic", "string"), ("partition", "int"), ("offset", "bigint"),
                       ("key", "binary"), ("value", "binary"), ("ts", "timestamp")],
    "order_messages": [("topic", "string"), ("partition", "int"), ("offset", "bigint"),
                       ("key", "binary"), ("value", "binary"), ("ts", "timestamp")],
    "view_lines": [("line_id", "bigint"), ("source", "int"), ("line", "string")],
    "login_events": [("event_id", "bigint"), ("user_id", "bigint"), ("outcome", "string"), ("ts_ms", "bigint")],
    "pay_events": [("event_id", "bigint"), ("user_id", "bigint"), ("action", "string"), ("ts_ms", "bigint")],
    "transfers": [("event_id", "bigint"), ("account", "string"), ("amount", "double"), ("ts_ms", "bigint")],
    "text_lines": [("line_id", "bigint"), ("ts_ms", "bigint"), ("line", "string")],
    "payloads": [("payload_id", "bigint"), ("captured_at", "timestamp"), ("payload", "string")],
    "cities": [("city", "string"), ("province", "string")],
}


def ddl(name: str) -> str:
    """The table's schema as a DDL string, for readers that must not infer."""
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table from ``data_dir`` with its documented types."""
    cols = SCHEMAS[name] if columns is None else [(c, t) for c, t in SCHEMAS[name] if c in columns]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([F.col(c).cast(t).alias(c) for c, t in cols])


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table's Parquet files as a stream, with the fixed schema.

    The path is given as a one-file glob so that a single Parquet file can be a
    stream source as well as a folder of files.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(ddl(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
