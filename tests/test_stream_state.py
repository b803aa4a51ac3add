"""Streams keep little state and use it little: one row per key and pane, few calls per key, and no Python process per key."""

from types import SimpleNamespace

from pyspark.sql import Row

from clickpulse.sources.tables import ddl
from clickpulse.streaming.sequences import UnpaidOrders


def replay(spark, tmp_path, table, parts):
    """A stream that reads each part as a micro-batch of its own."""
    for part in parts:
        spark.createDataFrame(part, ddl(table)).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    return spark.readStream.schema(ddl(table)).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))


class CountedState:
    """One key's state and timers in memory, with the number of calls made."""

    def __init__(self):
        self.calls, self.timers = 0, set()

    def getListState(self, name, schema):
        return self.variable([], appendList=lambda held, rows: [*held, *rows], put=lambda held, rows: rows)

    def getValueState(self, name, schema):
        return self.variable(None, update=lambda held, value: value)

    def registerTimer(self, at):
        self.calls += 1
        self.timers.add(at)

    def variable(self, empty, **changes):
        held = [empty]

        def call(change):
            def called(*args):
                self.calls += 1
                held[0] = change(held[0], *args)
            return called

        def get():
            self.calls += 1
            return held[0]

        return SimpleNamespace(get=get, exists=lambda: get() != empty, clear=call(lambda _: empty), **{n: call(c) for n, c in changes.items()})


def unpaid(events, *watermarks):
    """What one user's orders give as the watermark moves on, and the calls that this takes."""
    state, orders = CountedState(), UnpaidOrders()
    orders.init(state)
    rows = [Row(event_id=e, ts_ms=t, tag=g) for e, t, g in events]
    out = [*orders.handleInputRows((7,), iter(rows), None)]
    for now in watermarks:
        due = {t for t in state.timers if t <= now}
        for _ in due:
            out += orders.handleExpiredTimer((7,), SimpleNamespace(getCurrentWatermarkInMs=lambda now=now: now), None)
        state.timers -= due
    return [tuple(r)[1:] for r in out], state.calls


def test_orders_wait_for_the_next_event_or_their_deadline():
    events = [(9, 5_000, "create"), (3, 1_000, "create"), (5, 2_000, None), (4, 5_000, "create"), (10, 605_000, "pay"), (11, 606_000, "create"),
              (12, 606_000, "PAY"), (13, 700_000, "create"), (14, 701_000, "pay"), (15, 800_000, "create")]
    got, _ = unpaid(events, 604_999)
    assert got == [(3, 1_000, 5, 2_000, "interrupted"), (4, 5_000, 9, 5_000, "interrupted")]
    got, _ = unpaid(events, 604_999, 605_000, 1_399_999)
    assert got[2:] == [(9, 5_000, None, None, "timeout"), (11, 606_000, 12, 606_000, "interrupted"), (13, 700_000, 14, 701_000, "paid")]
    got, _ = unpaid(events, 604_999, 605_000, 1_399_999, 1_400_000)
    assert got[5:] == [(15, 800_000, None, None, "timeout")]


def test_a_busy_user_takes_no_more_state_calls_than_a_quiet_one():
    few, many = (unpaid([(i, 1_000 + i, "create") for i in range(n)], 100_000) for n in (2, 500))
    assert len(few[0]) == 1 and len(many[0]) == 499 and many[1] == few[1]
