"""Streaming behaviour jobs: the category-totals map and the even/odd login join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.time import format_epoch_ms
from clickpulse.sinks.tables import upsert
from clickpulse.streaming.common import start, write_batch_folder

TOTALS_DDL = "totals map<int,bigint>, grand_total bigint"


def start_category_totals(behavior: DataFrame, output: str, checkpoint: str, trigger: str | None = None
                          ) -> StreamingQuery:
    """Keep per-category row counts and publish the whole map, with its grand total, once per micro-batch.

    Counts are streaming aggregation state (one row per category); each batch
    folds the complete result into one row, which is bounded by the number of
    categories, not by the data.
    """
    counts = (behavior.where(F.col("category_id").isNotNull()).groupBy("category_id")
              .agg(F.count(F.lit(1)).alias("n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        snapshot = batch.agg(F.map_from_entries(F.collect_list(F.struct("category_id", "n"))).alias("totals"),
                             F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("grand_total"))
        write_batch_folder(snapshot.withColumn("batch", F.lit(batch_id)), output, batch_id)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return start(writer, behavior.sparkSession, trigger)


def start_login_pairs(logins: DataFrame, output: str, checkpoint: str, within_ms: int = 60_000,
                      delay: str = "1 minute", trigger: str | None = None) -> StreamingQuery:
    """Stream-to-stream join of even- and odd-numbered logins of one user and outcome within ``within_ms``.

    Both sides carry a watermark and the join has a time-range condition, so
    Spark drops a side's buffered rows once no future row can match them.
    """
    base = logins.where(F.col("outcome").isNotNull()).withColumn("event_time", F.timestamp_millis("ts_ms"))
    even = (base.where(F.col("event_id") % 2 == 0).withWatermark("event_time", delay)
            .select(F.col("event_id").alias("even_event_id"), "user_id", "outcome", F.col("event_time").alias("et")))
    odd = (base.where(F.col("event_id") % 2 != 0).withWatermark("event_time", delay)
           .select(F.col("event_id").alias("odd_event_id"), F.col("user_id").alias("o_user"),
                   F.col("outcome").alias("o_outcome"), F.col("event_time").alias("ot")))
    bound = F.expr(f"INTERVAL {within_ms} MILLISECONDS")
    cond = ((even["user_id"] == odd["o_user"]) & (even["outcome"] == odd["o_outcome"])
            & (odd["ot"] >= even["et"] - bound) & (odd["ot"] <= even["et"] + bound))
    pairs = even.join(odd, cond, "inner").select("even_event_id", "odd_event_id", "user_id", "outcome")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, output, batch_id)

    writer = pairs.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, logins.sparkSession, trigger)


HOURLY_VIEW = "hourly_visits_stream"
# Visits and distinct visitors per UTC hour and user bucket, over the streaming view.
HOURLY_BUCKETS_SQL = f"""
SELECT window(event_time, '1 hour').start AS hour_start, bucket, count(*) AS pv, size(collect_set(user_id)) AS uv
FROM {HOURLY_VIEW}
GROUP BY window(event_time, '1 hour'), bucket
"""


def start_hourly_pv_uv_sql(behavior: DataFrame, table: str, checkpoint: str, buckets: int = 64,
                           delay: str = "3 hours", trigger: str | None = None) -> StreamingQuery:
    """Hourly visits and distinct visitors as SQL over a streaming view, kept current in a keyed table.

    Users are split into ``buckets`` hash buckets, so no state row holds a
    whole hour's users; each micro-batch upserts its changed (hour, bucket)
    rows (update mode) and readers sum the buckets. Hours are evicted from
    state once the watermark passes them.
    """
    rows = behavior.select("user_id", F.timestamp_seconds("ts_s").alias("event_time"),
                           F.pmod(F.xxhash64("user_id"), F.lit(buckets)).alias("bucket"))
    rows.withWatermark("event_time", delay).createOrReplaceTempView(HOURLY_VIEW)
    counts = behavior.sparkSession.sql(HOURLY_BUCKETS_SQL)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.select("hour_start", "bucket", F.col("pv").cast("bigint").alias("pv"),
                            F.col("uv").cast("bigint").alias("uv")), table, ["hour_start", "bucket"], batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, behavior.sparkSession, trigger)


def read_hourly_pv_uv(buckets_table: DataFrame) -> DataFrame:
    """visit_time, hour, pv, uv from the stored (hour, bucket) rows."""
    per = buckets_table.groupBy("hour_start").agg(F.sum("pv").cast("bigint").alias("pv"),
                                                  F.sum("uv").cast("bigint").alias("uv"))
    text = format_epoch_ms(F.unix_millis("hour_start"), "yyyy-MM-dd HH:00:00")
    return per.select(text.alias("visit_time"), F.substring(text, 12, 2).alias("hour"), "pv", "uv")
