"""Late rows of live sources, kept in an output of their own instead of being dropped.

Spark's watermark drops late rows unseen. Here each source's progress is the
largest value that its earlier rows moved it to, whatever the batches: rows are
judged in the source's own order, and what is late goes to a folder where the
published figures can be corrected from it.

Between batches a small state table holds one row per source. Two copies take
turns, each naming the batch it was written after, so a replayed batch finds the
state it first saw and rewrites the same output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators.running import running
from clickpulse.sources.messages import dated_clicks
from clickpulse.streaming.common import read_batches, start, write_batch_folder


@dataclass(frozen=True)
class LateRule:
    """``advance`` is what a row moves its source's progress to, null for not at all; ``late`` tests a row against column ``progress``."""

    advance: Column
    late: Column


def behind_watermark(ts: str, delay_ms: int) -> LateRule:
    """Late if the time lies more than ``delay_ms`` below the largest one so far."""
    return LateRule(F.col(ts) - delay_ms, F.col(ts) < F.col("progress"))


def out_of_order(ts: str) -> LateRule:
    """Late if the time lies below the largest one so far."""
    return behind_watermark(ts, 0)


def behind_marker(ts: str, is_marker: Column) -> LateRule:
    """Late if the time is at or before the one below the last marker's; only markers make progress."""
    return LateRule(F.when(is_marker, F.col(ts) - 1), F.col(ts) <= F.col("progress"))


def after_window(ts: str, size_ms: int, delay_ms: int) -> LateRule:
    """Late if the tumbling window of the time ended at or before the watermark."""
    return LateRule(F.col(ts) - delay_ms, window_end(ts, size_ms) <= F.col("progress"))


def window_end(ts: str, size_ms: int) -> Column:
    """The end of the tumbling window that holds ``ts``."""
    return (F.floor(F.col(ts) / size_ms) + 1) * size_ms


def _read_state(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The state written after the latest batch before ``batch_id``; empty at first."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema) + ", after bigint, batch_id int"
    copies = read_batches(spark, path, ddl).where(F.col("after") < batch_id)
    last = copies.agg(F.max("after")).first()[0]
    # The folder is named too, so that the other copy can be replaced while this one is read.
    return copies.where((F.col("after") == last) & (F.col("batch_id") == (last or 0) % 2)).drop("after", "batch_id")


def _write_state(state: DataFrame, path: str, batch_id: int) -> None:
    write_batch_folder(state.withColumn("after", F.lit(batch_id).cast("bigint")), path, batch_id % 2)


def judge(batch: DataFrame, earlier: DataFrame, source: list[str], order: str, rule: LateRule) -> DataFrame:
    """The batch's new rows with ``progress`` and ``is_late``. Rows up to a source's last ``order`` came before and are left out."""
    new = batch.dropDuplicates([*source, order]).join(earlier.withColumnRenamed("progress", "_before"), source, "left")
    new = new.where(F.col("last").isNull() | (F.col(order) > F.col("last")))
    new = running(new, source, [order], {"_within": ("max", rule.advance)}, F.floor(F.col(order) / (1 << 16)), inclusive=False)
    new = new.withColumn("progress", F.greatest("_before", "_within")).drop("_before", "_within", "last")
    return new.withColumn("is_late", F.coalesce(rule.late, F.lit(False)))


def start_late_split(rows: DataFrame, source: list[str], order: str, rule: LateRule, output: str, state: str, checkpoint: str,
                     trigger: str | None = None, on_batch: Callable[[DataFrame, DataFrame, int], None] | None = None) -> StreamingQuery:
    """Write rows to ``output/on_time`` or ``output/late``, in one folder per batch.

    ``source`` names the columns of a source, such as a topic partition, and
    ``order`` its whole-number position, which never falls from batch to batch.
    ``on_batch`` gets the judged rows and the state of all sources instead, if given, and
    writes the on-time output itself.
    """
    schema = T.StructType([*(rows.schema[c] for c in source), T.StructField("last", T.LongType()), T.StructField("progress", T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = _read_state(spark, f"{state}/progress", batch_id, schema)
        judged = judge(batch, earlier, source, order, rule).persist()
        reached = judged.select(*source, F.col(order).cast("bigint").alias("last"), F.greatest("progress", rule.advance).alias("progress"))
        sources = earlier.unionByName(reached).groupBy(*source).agg(F.max("last").alias("last"), F.max("progress").alias("progress")).persist()
        write_batch_folder(judged.where("is_late").drop("is_late"), f"{output}/late", batch_id)
        if on_batch is None:
            write_batch_folder(judged.where("NOT is_late").drop("is_late"), f"{output}/on_time", batch_id)
        else:
            on_batch(judged, sources, batch_id)
        _write_state(sources, f"{state}/progress", batch_id)
        sources.unpersist()
        judged.unpersist()

    return start(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), rows.sparkSession, trigger)


COUNTS = T.StructType([T.StructField("minute_ms", T.LongType()), T.StructField("n", T.LongType())])
COUNTS_DDL = "minute_ms bigint, n bigint"
MINUTE_MS = 60_000


def start_click_counts(records: DataFrame, partitions: int, output: str, state: str, checkpoint: str, delay_ms: int = 30_000,
                       trigger: str | None = None) -> StreamingQuery:
    """Publish the clicks of each minute once it is complete; late ones go to ``output/late``.

    A minute is complete when its end lies behind the watermark of all ``partitions``
    of the topic: whatever comes for it later is late. Counts of open minutes are kept in ``state``.
    """
    def count(judged: DataFrame, sources: DataFrame, batch_id: int) -> None:
        spark = judged.sparkSession
        opened = _read_state(spark, f"{state}/open", batch_id, COUNTS)
        new = judged.where("NOT is_late").select((window_end("ts_ms", MINUTE_MS) - MINUTE_MS).alias("minute_ms"), F.lit(1).cast("bigint").alias("n"))
        known, slowest = sources.agg(F.count(F.lit(1)), F.min("progress")).first()
        counts = opened.where("minute_ms IS NOT NULL").unionByName(new).groupBy("minute_ms").agg(F.sum("n").alias("n")).persist()
        complete = F.col("minute_ms") + MINUTE_MS <= F.lit(slowest if known >= partitions else None)
        write_batch_folder(counts.where(complete), f"{output}/minutes", batch_id)
        # A row without a minute marks a state in which none is open.
        none = spark.createDataFrame([(None, 0)], COUNTS)
        _write_state(counts.where(~F.coalesce(complete, F.lit(False))).unionByName(none), f"{state}/open", batch_id)
        counts.unpersist()

    clicks = dated_clicks(records).select("partition", "offset", "ts_ms")
    return start_late_split(clicks, ["partition"], "offset", after_window("ts_ms", MINUTE_MS, delay_ms), output, state, checkpoint, trigger, count)


def click_counts(spark: SparkSession, output: str, state: str) -> DataFrame:
    """Clicks per minute so far: on time, in open minutes too, and late."""
    published = read_batches(spark, f"{output}/minutes", COUNTS_DDL)
    opened = _read_state(spark, f"{state}/open", 2**62, COUNTS).where("minute_ms IS NOT NULL")
    late = read_batches(spark, f"{output}/late", "ts_ms bigint").select((window_end("ts_ms", MINUTE_MS) - MINUTE_MS).alias("minute_ms"))
    counts = published.unionByName(opened).withColumn("late", F.lit(0)).unionByName(late.withColumns({"n": F.lit(0), "late": F.lit(1)}))
    return counts.groupBy(F.timestamp_millis("minute_ms").alias("minute_start")).agg(
        F.sum("n").alias("on_time"), F.sum("late").cast("bigint").alias("late"))
