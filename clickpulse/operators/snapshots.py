"""Early snapshots of windowed aggregates: after ``count`` new rows or ``wait`` after the first new row.

Both conditions reset when a snapshot fires, so the trigger is sequential within
one key and window. It still runs in parallel, because all that one block of rows
needs from those before it is the place of the first new row. Each block works out,
for every possible place, where the first new row of the next block would be; these
small tables are then followed from block to block, and all blocks replay at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.running import running
from clickpulse.session import cut_lineage

GROUP = ["key", "window_start_ms"]
BLOCK = [*GROUP, "block"]
SECOND_MS = 1000
# Snapshots that a task hands over at a time.
FIRED_BATCH = 10_000


class _Block:
    """The rows of one block, and up to ``count`` that follow it."""

    def __init__(self, rows: dict[str, np.ndarray], count: int, wait_ms: int) -> None:
        self.count, self.wait_ms = count, wait_ms
        self.ts, self.rows, self.users = (rows[c] for c in ("ts_ms", "rows", "users"))
        self.own = int(rows["own"].sum())
        # If row i is the first new one: the first row after its wait, and the first new row after the next snapshot.
        first = np.arange(self.own)
        self.waited = np.searchsorted(self.ts, self.ts[:self.own] + wait_ms)
        self.next = np.minimum(np.minimum(first + count, self.waited), len(self.ts))

    def exits(self) -> list[int]:
        """For each place of the first new row in this block, its place in the next one."""
        jump = np.concatenate([self.next, np.arange(self.own, len(self.ts) + 1)])
        while (jump[:self.own] < self.own).any():
            jump = jump[jump]
        return (jump[:self.count] - self.own).tolist()

    def snapshots(self, first: int, end: int) -> list[tuple]:
        """The snapshots that fire from first new row ``first`` on, as time, reason, rows and users."""
        fired = []
        while first < self.own:
            if self.waited[first] < min(first + self.count, len(self.ts)):
                at, reason, last = self.ts[first] + self.wait_ms, "time", self.waited[first] - 1
            elif first + self.count <= len(self.ts):
                last = first + self.count - 1
                at, reason = self.ts[last], "count"
            else:
                at, reason, last = self.ts[first] + self.wait_ms, "time", -1
            if reason == "count" or at < end:
                fired.append((at, reason, self.rows[last], self.users[last]))
            first = self.next[first]
        return fired


def _by_block(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, dict[str, np.ndarray]]]:
    """The key and the columns of each block, from batches in which its rows follow one another."""
    held = None
    for pdf in batches:
        pdf = pdf if held is None else pd.concat([held, pdf], ignore_index=True)
        columns = {c: pdf[c].to_numpy() for c in pdf.columns}
        changes = [columns[c][1:] != columns[c][:-1] for c in BLOCK]
        starts = [0, *(np.flatnonzero(np.logical_or.reduce(changes)) + 1).tolist()]
        for a, b in zip(starts, starts[1:]):
            yield tuple(columns[c][a] for c in BLOCK), {c: v[a:b] for c, v in columns.items()}
        held = pdf.iloc[starts[-1]:]
    if held is not None and len(held):
        yield tuple(held[c].iat[0] for c in BLOCK), {c: held[c].to_numpy() for c in held.columns}


def count_or_time_snapshots(df: DataFrame, key: str, ts_ms: str, tie: str, user: str, size_ms: int,
                            count: int = 100, wait_ms: int = 10_000, block_rows: int = 16_384) -> DataFrame:
    """Cumulative rows and distinct users per key and tumbling window, snapshotted early.

    A snapshot fires after ``count`` new rows, or ``wait_ms`` of event time
    after the first new row, whichever comes first; both reset on firing.
    The window's end always gives a final snapshot, with reason 'end'. ``tie``
    orders rows of equal times and must differ between them; keys must not be null.
    """
    start = F.floor(F.col(ts_ms) / size_ms) * size_ms
    rows = df.select(F.col(key).cast("string").alias("key"), F.col(ts_ms).alias("ts_ms"), F.col(tie).alias("tie"),
                     F.col(user).cast("string").alias("user"), start.alias("window_start_ms"))
    seen = rows.where(F.col("user").isNotNull()).groupBy(*GROUP, "user").agg(F.min(F.struct("ts_ms", "tie")).alias("at"))
    seen = seen.groupBy(*GROUP, "at.ts_ms", "at.tie").agg(F.lit(1).alias("new"))
    rows = rows.drop("user").join(seen, [*GROUP, "ts_ms", "tie"], "left")
    rows = cut_lineage(running(rows, GROUP, ["ts_ms", "tie"], {
        "rows": ("sum", F.lit(1).cast("bigint")), "users": ("sum", F.coalesce("new", F.lit(0)).cast("bigint"))},
        F.floor(F.col("ts_ms") / SECOND_MS)).drop("tie", "new"))

    size = max(block_rows, count)
    place = F.col("rows") - 1
    block = F.floor(place / size)
    shared = (place % size < count) & (block > 0)
    blocks = rows.select("*", F.explode(F.when(shared, F.array(block, block - 1)).otherwise(F.array(block))).alias("block"))
    blocks = blocks.select(*BLOCK, "ts_ms", "rows", "users", (F.col("block") == block).alias("own"))

    def exits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [(*k, _Block(rows, count, wait_ms).exits()) for k, rows in _by_block(batches)]
        yield pd.DataFrame(found, columns=[*BLOCK, "exits"])

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, fired = [*GROUP, "fired_at_ms", "reason", "rows", "users"], []
        for k, rows in _by_block(batches):
            # The first row tells where to begin.
            block = _Block({c: v[1:] for c, v in rows.items()}, count, wait_ms)
            fired += [(*k[:2], *f) for f in block.snapshots(int(rows["ts_ms"][0]), k[1] + size_ms)]
            if len(fired) >= FIRED_BATCH:
                yield pd.DataFrame(fired, columns=columns)
                fired = []
        yield pd.DataFrame(fired, columns=columns)

    def in_order(rows: DataFrame) -> DataFrame:
        return rows.repartition(*BLOCK).sortWithinPartitions(*BLOCK, "rows")

    steps = in_order(blocks).mapInPandas(exits, "key string, window_start_ms bigint, block bigint, exits array<bigint>")
    none = F.lit(0).cast("bigint")
    follow = F.aggregate(F.array_sort(F.collect_list(F.struct("block", "exits"))), F.array(none), lambda firsts, b: F.concat(
        firsts, F.array(F.coalesce(F.get(b["exits"], F.element_at(firsts, -1).cast("int")), none))))
    firsts = steps.groupBy(*GROUP).agg(F.slice(follow, F.lit(1), F.count(F.lit(1)).cast("int")).alias("firsts"))
    firsts = firsts.select(*GROUP, F.posexplode("firsts").alias("block", "ts_ms")).select(
        *GROUP, F.col("block").cast("bigint").alias("block"), "ts_ms", none.alias("rows"), none.alias("users"), F.lit(False).alias("own"))
    early = in_order(blocks.unionByName(firsts)).mapInPandas(
        replay, "key string, window_start_ms bigint, fired_at_ms bigint, reason string, rows bigint, users bigint")
    final = rows.groupBy(*GROUP).agg(F.max("rows").alias("rows"), F.max("users").alias("users")).select(
        *GROUP, (F.col("window_start_ms") + size_ms).alias("fired_at_ms"), F.lit("end").alias("reason"), "rows", "users")
    return early.unionByName(final).select("key", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                                           "fired_at_ms", "reason", "rows", "users")
