"""Event-sequence detection on disordered streams, with per-key state and event-time timers.

Rows reach a key's state unsorted and across micro-batches. Each key buffers
its rows until the watermark passes them: a row at time ``t`` is final once
the watermark exceeds ``t``, because any later row is at or above the
watermark (rows below it are dropped as late). Final rows are then handed
over in ``(ts, event_id)`` order, exactly as the batch form sees them, and
only the little context the pattern needs is kept (such as the creation
awaiting its next event). State per key is therefore bounded by
the watermark delay.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from clickpulse.functions.text import is_not_blank, words
from clickpulse.operators.metrics import observe_named
from clickpulse.plans.events import failure_pairs
from clickpulse.streaming.common import start, use_rocksdb_state, write_batch_folder

EVENT = "event_id long, ts_ms long, tag string"


class OrderedEvents(StatefulProcessor):
    """Buffer a key's events and process them in event-time order once the watermark passes them.

    Every use of the state is a call from Python to the JVM. So the context is read and
    written once for all events that have become final, and ``on_event`` works on ``waiting``.
    """

    columns: list[str] = []
    # How long the context waits for the key's next event.
    wait_ms = 0
    waiting: tuple | None = None

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", EVENT)
        self.context = handle.getValueState("context", EVENT)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        events = [(r["event_id"], r["ts_ms"], r["tag"]) for r in rows]
        self.pending.appendList(events)
        # One timer a batch is enough: when it fires, everything behind the watermark is processed.
        self.handle.registerTimer(min(t for _, t, _ in events) + 1)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs()
        held = [tuple(r) for r in self.pending.get()]
        ready = sorted((r for r in held if r[1] < now), key=self.place)
        rest = [r for r in held if r[1] >= now]
        if rest:
            self.handle.registerTimer(min(r[1] for r in rest) + 1)
        if ready and rest:
            self.pending.put(rest)
        elif ready:
            self.pending.clear()
        before = self.context.get()
        self.waiting = before = before and tuple(before)
        out: list[tuple] = []
        for r in ready:
            out.extend(self.on_event(key, r))
        if self.waiting is not None and now >= self.waiting[1] + self.wait_ms:
            expired, self.waiting = self.waiting, None
            out.extend(self.on_expiry(key, expired))
        elif self.waiting is not None:
            self.handle.registerTimer(self.waiting[1] + self.wait_ms)
        if self.waiting is None and before is not None:
            self.context.clear()
        elif self.waiting != before:
            self.context.update(self.waiting)
        named = Row(*self.columns)
        return (named(*values) for values in out)

    def place(self, row) -> tuple:
        """What a key's events are ordered by: time, then event id."""
        return row[1], row[0]

    def on_event(self, key, row) -> list[tuple]:
        raise NotImplementedError

    def on_expiry(self, key, waiting) -> list[tuple]:
        return []

    def close(self) -> None:
        pass


class UnpaidOrders(OrderedEvents):
    """Each 'create' is classified by the key's next event: paid, interrupted or, at the deadline, timeout."""

    columns = ["user_id", "create_event_id", "create_ts_ms", "follow_event_id", "follow_ts_ms", "status"]
    wait_ms = 600_000

    def on_event(self, key, row):
        out = []
        if self.waiting is not None:
            event_id, ts_ms, _ = self.waiting
            if row[1] - ts_ms < self.wait_ms:
                out.append((key[0], event_id, ts_ms, row[0], row[1], "paid" if row[2] == "pay" else "interrupted"))
            else:
                out += self.on_expiry(key, self.waiting)
        self.waiting = row if row[2] == "create" else None
        return out

    def on_expiry(self, key, waiting):
        return [(key[0], waiting[0], waiting[1], None, None, "timeout")]


UNPAID_DDL = ("user_id long, create_event_id long, create_ts_ms long, follow_event_id long, follow_ts_ms long, "
              "status string")
ALERT_DDL = "user_id long, first_event_id long, second_event_id long, first_ts_ms long, second_ts_ms long"


def _keyed_events(events: DataFrame, tag: str, delay: str) -> DataFrame:
    e = events.select("user_id", "event_id", "ts_ms", F.col(tag).alias("tag"),
                      F.timestamp_millis("ts_ms").alias("event_time"))
    return e.withWatermark("event_time", delay)


def start_unpaid_orders(events: DataFrame, output: str, checkpoint: str, trigger: str | None = None,
                        delay: str = "10 minutes") -> StreamingQuery:
    """Classify creations as they become final: all to ``output/all``, timeouts also to ``output/timeouts``."""
    use_rocksdb_state(events.sparkSession)
    classified = _keyed_events(events, "action", delay).groupBy("user_id").transformWithState(
        UnpaidOrders(), UNPAID_DDL, "Append", "EventTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch_folder(batch, f"{output}/all", batch_id)
        write_batch_folder(batch.where(F.col("status") == "timeout"), f"{output}/timeouts", batch_id)
        batch.unpersist()

    writer = classified.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, events.sparkSession, trigger)


def closed_events(events: DataFrame, tag: str, delay: str, pane_ms: int) -> DataFrame:
    """The events in panes of ``pane_ms``, each pane's once the watermark passes its end."""
    panes = _keyed_events(events, tag, delay).groupBy(F.window("event_time", f"{pane_ms} milliseconds"), "user_id").agg(
        F.collect_list(F.struct("event_id", "ts_ms", F.col("tag").alias(tag))).alias("events"))
    return panes.select("user_id", F.inline("events"))


def start_failure_alerts(events: DataFrame, output: str, checkpoint: str, trigger: str | None = None,
                         delay: str = "5 seconds", within_ms: int = 5_000) -> StreamingQuery:
    """Alert on two failed logins in a row under five seconds apart, allowing ``delay`` of disorder.

    Events that the watermark has passed are kept in a table beside the checkpoint.
    All of a micro-batch's are later than those of earlier batches, so it pairs
    them up after reading only the last ``within_ms`` before them.
    """
    spark = events.sparkSession
    use_rocksdb_state(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{checkpoint}/events"
        write_batch_folder(batch, path, batch_id)
        kept = spark.read.schema("user_id bigint, event_id bigint, ts_ms bigint, outcome string, batch_id bigint").parquet(path)
        first = kept.where(F.col("batch_id") == batch_id).agg(F.min("ts_ms")).first()[0]
        recent = kept.where((F.col("batch_id") <= batch_id) & (F.col("ts_ms") > F.lit(first).cast("bigint") - within_ms))
        pairs = failure_pairs(recent.drop("batch_id"), within_ms)
        write_batch_folder(pairs.where(F.col("second_ts_ms") >= F.lit(first).cast("bigint")), output, batch_id)

    writer = (closed_events(events, "outcome", delay, within_ms).writeStream.outputMode("append").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return start(writer, spark, trigger)


class RunningCount(OrderedEvents):
    """Every occurrence of a key, in event-time order, with the key's count so far (kept as one number)."""

    columns = ["line_id", "pos", "word", "n"]

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.total = handle.getValueState("total", "n long")

    def on_event(self, key, row):
        n = (self.total.get()[0] if self.total.exists() else 0) + 1
        self.total.update((n,))
        return [(row[0], int(row[2]), key[0], n)]

    def place(self, row) -> tuple:
        return row[1], row[0], int(row[2])


WORD_COUNT_DDL = "line_id long, pos int, word string, n long"


def start_running_word_count(lines: DataFrame, output: str, checkpoint: str, trigger: str | None = None,
                             delay: str = "10 seconds") -> StreamingQuery:
    """Streaming word count: each word occurrence with that word's count so far, in (time, line, position) order.

    Blank lines are dropped and, with the lines read, reported in every
    micro-batch's progress as observed metrics named ``lines``.
    """
    use_rocksdb_state(lines.sparkSession)
    seen = observe_named(lines, "lines", {"lines_read": F.count(F.lit(1)),
                                           "lines_dropped": F.count_if(~is_not_blank(F.col("line")))})
    toks = seen.where(is_not_blank(F.col("line"))).select(
        "line_id", "ts_ms", F.posexplode(words(F.col("line"))).alias("pos", "word"))
    # The token's position travels in the tag.
    occ = toks.select(F.col("word").alias("user_id"), F.col("line_id").alias("event_id"), "ts_ms",
                      F.col("pos").cast("string").alias("tag"),
                      F.timestamp_millis("ts_ms").alias("event_time")).withWatermark("event_time", delay)
    counted = occ.groupBy("user_id").transformWithState(RunningCount(), WORD_COUNT_DDL, "Append", "EventTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, output, batch_id)

    writer = counted.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, lines.sparkSession, trigger)


class ExpiringPairs(OrderedEvents):
    """Successive rows of a key pair up; a waiting row expires ``wait_ms`` after it arrived, by timer.

    The row's value (integer cents) travels in the ``tag`` field as text.
    """

    columns = ["account", "first_event_id", "second_event_id", "mean_cents"]
    wait_ms = 10_000

    def on_event(self, key, row):
        waiting, self.waiting = self.waiting, None
        if waiting is not None and row[1] - waiting[1] < self.wait_ms:
            total = int(waiting[2]) + int(row[2])
            mean = abs(total) // 2 * (1 if total >= 0 else -1)
            return [(key[0], waiting[0], row[0], mean)]
        self.waiting = row
        return []


class OccurrenceCounter(OrderedEvents):
    """Per key, a counter that restarts when a row comes ``wait_ms`` or more after the previous one.

    The state is dropped by timer once ``wait_ms`` has passed without a row, as a TTL would.
    """

    columns = ["event_id", "user_id", "occurrence"]
    wait_ms = 86_400_000

    def on_event(self, key, row):
        prev = self.waiting
        occurrence = 1 if prev is None or row[1] - prev[1] >= self.wait_ms else int(prev[2]) + 1
        self.waiting = row[0], row[1], str(occurrence)
        return [(row[0], key[0], occurrence)]


PAIR_AVERAGE_DDL = "account string, first_event_id long, second_event_id long, mean_cents long"
OCCURRENCE_DDL = "event_id long, user_id long, occurrence long"


def _start_keyed(events: DataFrame, key: str, tag: F.Column, processor: OrderedEvents, ddl: str, output: str,
                 checkpoint: str, trigger: str | None, delay: str) -> StreamingQuery:
    use_rocksdb_state(events.sparkSession)
    e = events.select(key, "event_id", "ts_ms", tag.alias("tag"),
                      F.timestamp_millis("ts_ms").alias("event_time")).withWatermark("event_time", delay)
    out = e.groupBy(key).transformWithState(processor, ddl, "Append", "EventTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, output, batch_id)

    writer = out.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, events.sparkSession, trigger)


def start_pair_averages(transfers: DataFrame, output: str, checkpoint: str, trigger: str | None = None,
                        delay: str = "10 seconds") -> StreamingQuery:
    """Integer average in cents of each successive pair of transfers per account, as a stream."""
    rows = transfers.where(F.col("amount").isNotNull())
    cents = F.round(F.col("amount") * 100).cast("bigint").cast("string")
    return _start_keyed(rows, "account", cents, ExpiringPairs(), PAIR_AVERAGE_DDL, output, checkpoint, trigger,
                        delay)


def start_occurrences(logins: DataFrame, output: str, checkpoint: str, trigger: str | None = None,
                      delay: str = "10 seconds") -> StreamingQuery:
    """Per user, the login occurrence counter that restarts a day after the previous login, as a stream."""
    return _start_keyed(logins, "user_id", F.lit(None).cast("string"), OccurrenceCounter(), OCCURRENCE_DDL, output,
                        checkpoint, trigger, delay)
