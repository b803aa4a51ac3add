"""Count-or-time snapshots against a plain-Python simulation of the trigger."""

import random

from pyspark.sql import functions as F

from clickpulse.operators.snapshots import count_or_time_snapshots
from clickpulse.plans import traffic


def simulate(rows, size_ms, count, wait_ms):
    """Replay each (key, window) in time order: fire after ``count`` new rows or ``wait_ms`` after the first."""
    out = []
    groups = {}
    for key, ts, tie, user in rows:
        start = ts // size_ms * size_ms
        groups.setdefault((key, start), []).append((ts, tie, user))
    for (key, start), items in groups.items():
        end = start + size_ms
        items.sort()
        seen, total, new, first = set(), 0, 0, None
        for ts, _, user in items:
            if first is not None and ts >= first + wait_ms:
                out.append((key, start, end, first + wait_ms, "time", total, len(seen)))
                new, first = 0, None
            total, new = total + 1, new + 1
            if user is not None:
                seen.add(user)
            first = ts if first is None else first
            if new == count:
                out.append((key, start, end, ts, "count", total, len(seen)))
                new, first = 0, None
        if first is not None and first + wait_ms < end:
            out.append((key, start, end, first + wait_ms, "time", total, len(seen)))
        out.append((key, start, end, end, "end", total, len(seen)))
    return sorted(out)


def test_snapshots_match_simulation(spark):
    rnd = random.Random(7)
    # Made-up clicks: bursts that hit the count trigger, sparse rows that hit the wait, repeated users.
    rows = []
    for i in range(600):
        key = rnd.choice(["CLICK", "OTHER"])
        ts = rnd.choice([rnd.randint(0, 180_000), 60_000 + rnd.randint(0, 2_000)])
        rows.append((key, ts, i, rnd.choice([None, "u1", "u2", str(rnd.randint(0, 50))])))
    df = spark.createDataFrame(rows, "key string, ts_ms long, tie long, user string")
    for block_rows in (16_384, 30, 25):
        got = sorted(tuple(r) for r in count_or_time_snapshots(
            df, "key", "ts_ms", "tie", "user", 60_000, count=25, wait_ms=10_000, block_rows=block_rows).collect())
        assert got == simulate(rows, 60_000, 25, 10_000)
    assert {r[4] for r in got} == {"count", "time", "end"}


# Made-up clicks of one action in one minute, some of them sparse, so that either trigger may fire across a block's border.
def test_one_busy_minute_in_many_blocks_equals_the_simulation(spark):
    rnd = random.Random(11)
    times = sorted(rnd.choice([rnd.randint(0, 59_999), rnd.randint(20_000, 21_000)]) for _ in range(1500))
    rows = [("CLICK", t, i, str(rnd.randint(0, 300))) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "key string, ts_ms long, tie long, user string")
    for count, wait_ms in ((7, 150), (3, 20), (40, 2_000)):
        got = sorted(tuple(r) for r in count_or_time_snapshots(
            df, "key", "ts_ms", "tie", "user", 60_000, count, wait_ms, block_rows=50).collect())
        assert got == simulate(rows, 60_000, count, wait_ms)


def test_snapshot_job_ends_every_window_with_its_totals(spark, small_dir):
    snaps = traffic.count_or_time_snapshots(spark, small_dir)
    ends = snaps.where("reason = 'end'")
    per_window = traffic.click_records(spark, small_dir).groupBy(
        "action", ((F.floor(F.col("ts_ms") / 60_000)) * 60_000).alias("s")).count()
    assert ends.count() == per_window.count()
    assert ends.agg(F.sum("rows")).first()[0] == traffic.click_records(spark, small_dir).count()
