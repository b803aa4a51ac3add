"""SQL over named views of batch tables and streams, and the helpers as SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.sql import register_sql_functions
from clickpulse.sources.messages import clicks, orders
from clickpulse.sources.tables import read_table, stream_table


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> None:
    """Register DataFrames, batch or streaming, as temporary views under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def sql_over(spark: SparkSession, sql: str, views: dict[str, DataFrame]) -> DataFrame:
    """Run caller-written SQL over the given views (a stream view gives a streaming result)."""
    register_views(spark, views)
    return spark.sql(sql)


def shop_views(spark: SparkSession, data_dir: str, streaming: bool = False) -> dict[str, DataFrame]:
    """The shop's inputs as views with chosen columns: behavior_events, click_events and order_events."""
    if streaming:
        ub = stream_table(spark, data_dir, "user_behavior")
        click_raw = stream_table(spark, data_dir, "click_messages")
        order_raw = stream_table(spark, data_dir, "order_messages")
    else:
        ub = read_table(spark, data_dir, "user_behavior")
        click_raw = read_table(spark, data_dir, "click_messages")
        order_raw = read_table(spark, data_dir, "order_messages")
    behavior = ub.select("user_id", "item_id", "category_id", "behavior",
                         F.timestamp_seconds("ts_s").alias("ts"))
    click_rows = clicks(click_raw) if not streaming else clicks(click_raw.dropDuplicates(["partition", "offset"]))
    order_rows = orders(order_raw, ("user_id", "price", "ts_ms"), dated=True)
    return {
        "behavior_events": behavior,
        "click_events": click_rows.select("user_id", "action", F.timestamp_millis("ts_ms").alias("ts")),
        "order_events": order_rows.select("user_id", "item_id", "city", "price",
                                          F.timestamp_millis("ts_ms").alias("ts")),
    }


# An example query over the views: views, buyers and revenue per hour, joining behaviour and orders.
HOURLY_SHOP_SQL = """
WITH b AS (SELECT date_trunc('HOUR', ts) AS hour, count_if(behavior = 'pv') AS views,
                  count(DISTINCT user_id) AS visitors
           FROM behavior_events GROUP BY 1),
o AS (SELECT date_trunc('HOUR', ts) AS hour, count(*) AS orders, sum(price) AS revenue FROM order_events GROUP BY 1),
c AS (SELECT date_trunc('HOUR', ts) AS hour, count(*) AS clicks FROM click_events GROUP BY 1)
SELECT coalesce(b.hour, o.hour, c.hour) AS hour, b.views, b.visitors, c.clicks, o.orders, o.revenue
FROM b FULL OUTER JOIN o ON b.hour = o.hour FULL OUTER JOIN c ON coalesce(b.hour, o.hour) = c.hour
"""


def sql_over_views(spark: SparkSession, data_dir: str, sql: str = HOURLY_SHOP_SQL) -> DataFrame:
    """Caller-written SQL over the behaviour, click and order views (an hourly shop summary by default)."""
    return sql_over(spark, sql, shop_views(spark, data_dir))


# An example query calling the helpers on the text lines and on decoded payloads.
HELPERS_SQL = """
WITH texts AS (
  SELECT 'line' AS source, line_id AS id, ts_ms, line AS text FROM text_line_events
  UNION ALL
  SELECT 'payload', payload_id, unix_millis(captured_at), cp_decode_base64(payload) FROM payload_events)
SELECT source, id, cp_upper(text) AS upper, cp_contains_flag(text, 'ou') AS flag, size(cp_words(text)) AS words,
       cp_is_blank(text) AS blank, cp_epoch_day(ts_ms, 8) AS day,
       cp_format_epoch(ts_ms, 8, 'yyyy-MM-dd HH:mm:ss') AS local_time, cp_base64(text) AS encoded,
       cp_looks_base64(cp_base64(text)) AS looks_base64, cp_decode_base64(cp_base64(text)) = text AS round_trip
FROM texts
"""


def sql_functions(spark: SparkSession, data_dir: str, sql: str = HELPERS_SQL) -> DataFrame:
    """Register the helpers as SQL functions and run a query that uses them over the text lines and payloads."""
    register_sql_functions(spark)
    views = {"text_line_events": read_table(spark, data_dir, "text_lines"),
             "payload_events": read_table(spark, data_dir, "payloads")}
    return sql_over(spark, sql, views)
