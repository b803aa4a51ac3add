"""Streaming leaderboards: hot items and top spenders per sliding window.

The state holds one row per key and pane, as long as the slide, and one per
window; not one per key and window. Both are watermarked aggregates in append
mode: a pane or window comes out once, in one micro-batch, when the watermark
passes its end. Closed panes are kept in a table beside the checkpoint, and the
windows closed by a micro-batch are merged from it and ranked. Each batch writes
to folders of its own (or to stable store keys), so a replayed batch rewrites
instead of duplicating.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.money import exact_amount, joined_total, other_amount
from clickpulse.functions.time import format_epoch_ms
from clickpulse.operators.ranking import top_n
from clickpulse.operators.windows import by_key, merge_panes, total, window_bounds
from clickpulse.plans.leaderboards import FIVE_MIN_MS, HOUR_MS, rank_item_panes
from clickpulse.sinks.stores import hash_set
from clickpulse.sources.messages import decoded_orders
from clickpulse.streaming.common import start, use_rocksdb_state, write_batch_folder

TEN_MIN_MS = 600_000
TWENTY_S_MS = 20_000
VIEW_PANES_DDL = "end_ms bigint, item_id bigint, view_count bigint"
SPEND_PANES_DDL = "end_ms bigint, user_id bigint, exact decimal(38,10), other double"
RANKED_DDL = "window_end timestamp, item_id bigint, view_count bigint, rn int"
CSV_DDL = "window_end string, item_id bigint, view_count bigint, rn int"


def duration(ms: int) -> str:
    return f"{ms} milliseconds"


def views(behavior: DataFrame) -> DataFrame:
    """Behaviour rows that are views, with their event time."""
    return behavior.where(F.col("behavior") == F.lit("pv")).select("item_id", F.timestamp_seconds("ts_s").alias("event_time"))


def windowed_views(behavior: DataFrame, size: str = "60 minutes", slide: str = "5 minutes",
                   delay: str = "3 hours") -> DataFrame:
    """View counts per item and sliding window, with an event-time watermark of ``delay``."""
    return (views(behavior).withWatermark("event_time", delay)
            .groupBy(F.window("event_time", size, slide), "item_id")
            .agg(F.count(F.lit(1)).alias("view_count")))


def with_closed_windows(panes: DataFrame, rows: DataFrame, size_ms: int, slide_ms: int, delay: str) -> DataFrame:
    """Closed panes by their end, ``end_ms``, and for each closed window a row with its end as ``window_end_ms``.

    ``rows`` are those that the panes were made from, with their ``event_time``.
    """
    windows = (rows.select("event_time").withWatermark("event_time", delay)
               .groupBy(F.window("event_time", duration(size_ms), duration(slide_ms))).agg(F.count(F.lit(1)).alias("n")))
    return (panes.withColumn("end_ms", F.unix_millis("window.end")).drop("window")
            .unionByName(windows.select(F.unix_millis("window.end").alias("window_end_ms")), allowMissingColumns=True))


def rank_closed_windows(spark: SparkSession, batch: DataFrame, batch_id: int, path: str, ddl: str, size_ms: int,
                        slide_ms: int, rank: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep a micro-batch's closed panes at ``path`` and rank the windows that it closes.

    ``rank`` makes rows with a ``window_end`` from panes, which start at ``_pane``.
    """
    write_batch_folder(batch, path, batch_id)
    kept = spark.read.schema(f"{ddl}, window_end_ms bigint, batch_id bigint").parquet(path)
    first, last = kept.where(F.col("batch_id") == batch_id).agg(F.min("window_end_ms"), F.max("window_end_ms")).first()
    if first is None:
        first, last = 0, -1
    panes = kept.where((F.col("batch_id") <= batch_id) & F.col("end_ms").between(first - size_ms + slide_ms, last))
    ranked = rank(panes.withColumn("_pane", F.col("end_ms") - slide_ms).drop("end_ms", "window_end_ms", "batch_id"))
    return ranked.where(F.unix_millis("window_end").between(first, last))


def as_csv_rows(ranked: DataFrame) -> DataFrame:
    """Ranked rows with the window end as 'yyyy-MM-dd HH:mm:ss' UTC text."""
    return ranked.select(format_epoch_ms(F.unix_millis("window_end")).alias("window_end"), "item_id", "view_count",
                         "rn")


def start_hot_items(behavior: DataFrame, output: str, checkpoint: str, trigger: str | None = None,
                    csv: bool = False, n: int = 3, delay: str = "3 hours") -> StreamingQuery:
    """Append each closed window's top ``n`` items to ``output`` (Parquet, or headerless CSV)."""
    spark = behavior.sparkSession
    use_rocksdb_state(spark)
    slide = duration(FIVE_MIN_MS)
    closed = with_closed_windows(windowed_views(behavior, slide, slide, delay), views(behavior), HOUR_MS, FIVE_MIN_MS, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = rank_closed_windows(spark, batch, batch_id, f"{checkpoint}/panes", VIEW_PANES_DDL, HOUR_MS, FIVE_MIN_MS,
                                     lambda panes: rank_item_panes(panes, HOUR_MS, FIVE_MIN_MS, n))
        if csv:
            write_batch_folder(as_csv_rows(ranked), output, batch_id, "csv")
        else:
            write_batch_folder(ranked, output, batch_id)

    writer = closed.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, spark, trigger)


def windowed_spend(order_records: DataFrame, size: str = "600 seconds", slide: str = "20 seconds",
                   delay: str = "30 seconds") -> DataFrame:
    """Order totals per user and sliding window, with a ``delay`` disorder bound.

    Redelivered records are removed with streaming deduplication on the record
    id plus event time, so its state is dropped once the watermark passes. Next to
    the total stand its exact and other parts, from which totals of longer windows add up.
    """
    o = order_records.withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", delay)
    o = o.dropDuplicates(["partition", "offset", "event_time"])
    price = F.col("price")
    sums = (o.groupBy(F.window("event_time", size, slide), "user_id")
            .agg(F.sum(exact_amount(price)).alias("exact"), F.sum(other_amount(price)).alias("other")))
    return sums.withColumn("total", joined_total(F.col("exact"), F.col("other")))


def rank_spenders(closed: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` users of each closed window, by total then user id."""
    ranked = top_n(closed.select(F.col("window.end").alias("window_end"), "user_id", "total"),
                   ["window_end"], [F.col("total").desc(), F.col("user_id").asc()], n)
    return ranked.select("window_end", "user_id", "total", "rn")


def merge_spend(panes: DataFrame, size_ms: int = TEN_MIN_MS, slide_ms: int = TWENTY_S_MS) -> DataFrame:
    """Totals per user and sliding window from the parts that ``windowed_spend`` gives for each pane."""
    parts = {"exact": total(F.col("exact")), "other": total(F.col("other"))}
    sums = merge_panes(by_key(panes, ["user_id"]), size_ms, slide_ms, ["user_id"], parts)
    start_at, end = window_bounds(F.col("window_end_ms"), size_ms)
    return sums.select(F.struct(start_at.alias("start"), end.alias("end")).alias("window"), "user_id",
                       joined_total(F.col("exact"), F.col("other")).alias("total"))


def start_top_spenders(records: DataFrame, store_url: str, checkpoint: str, trigger: str | None = None,
                       n: int = 10, delay: str = "30 seconds") -> StreamingQuery:
    """Rank closed windows and HSET ``top_spenders:<window end, epoch ms>`` field ``rn`` to ``user_id:total``."""
    spark = records.sparkSession
    use_rocksdb_state(spark)
    decoded = decoded_orders(records.select("topic", "partition", "offset", "value", "ts"), ("user_id", "price", "ts_ms"), dated=True)
    slide = duration(TWENTY_S_MS)
    closed = with_closed_windows(windowed_spend(decoded, slide, slide, delay).drop("total"),
                                 decoded.select(F.timestamp_millis("ts_ms").alias("event_time")), TEN_MIN_MS, TWENTY_S_MS, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = rank_closed_windows(spark, batch, batch_id, f"{checkpoint}/panes", SPEND_PANES_DDL, TEN_MIN_MS, TWENTY_S_MS,
                                     lambda panes: rank_spenders(merge_spend(panes), n))
        rows = ranked.select(
            F.concat(F.lit("top_spenders:"), F.unix_millis("window_end").cast("string")).alias("name"),
            F.col("rn").cast("string").alias("field"),
            F.concat_ws(":", F.col("user_id").cast("string"), F.col("total").cast("string")).alias("value"))
        hash_set(rows, store_url, "name", "field", "value", version=batch_id)

    writer = closed.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, spark, trigger)


def read_top_spenders(hashes: DataFrame) -> DataFrame:
    """The stored rankings as rows: window_end, user_id, total, rn."""
    parts = F.split(F.col("value"), ":")
    return hashes.select(
        F.timestamp_millis(F.split(F.col("name"), ":").getItem(1).cast("bigint")).alias("window_end"),
        parts.getItem(0).cast("bigint").alias("user_id"), parts.getItem(1).cast("double").alias("total"),
        F.col("field").cast("int").alias("rn"))
