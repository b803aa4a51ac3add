"""Event-time windows on epoch-millisecond columns.

Windows are half-open ``[start, end)``, aligned to the epoch and labelled by
their end. Empty windows give no row.

Sliding windows are computed from panes: rows are first aggregated into
slide-sized panes (one row per key and pane), and only those pane rows are
expanded into the ``size / slide`` windows that contain them. On dense input
this shrinks the data before the expansion instead of copying every raw row
into every window. The pane rows are then partitioned by key, so the
expansion and the per-window merge happen inside each task and the expanded
rows never cross the network.

Where only the keys with the highest counts of each window are wanted,
``busiest_panes`` drops the panes of all other keys before the expansion.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Agg:
    """A decomposable aggregate: computed per pane, then merged per window."""

    kind: str
    value: Column | None = None

    def pane(self) -> Column:
        if self.kind == "count":
            return F.count(F.lit(1))
        if self.kind == "count_if":
            return F.count_if(self.value)
        if self.kind == "sum":
            return F.sum(self.value)
        if self.kind in ("min", "first"):
            return F.min(self.value)
        if self.kind == "max":
            return F.max(self.value)
        raise ValueError(self.kind)

    def merge(self, c: str) -> Column:
        if self.kind in ("count", "count_if", "sum"):
            return F.sum(c)
        if self.kind in ("min", "first"):
            return F.min(c)
        return F.max(c)


def count() -> Agg:
    """Rows per window."""
    return Agg("count")


def count_if(cond: Column) -> Agg:
    """Rows per window that meet ``cond``."""
    return Agg("count_if", cond)


def total(value: Column) -> Agg:
    """Sum of ``value`` per window."""
    return Agg("sum", value)


def minimum(value: Column) -> Agg:
    """Smallest ``value`` per window."""
    return Agg("min", value)


def maximum(value: Column) -> Agg:
    """Largest ``value`` per window."""
    return Agg("max", value)


def first_by(order: list[Column], values: list[Column]) -> Agg:
    """The values of the row that comes first in ``order`` (a struct minimum)."""
    return Agg("first", F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                                 *values))


def tumbling_window_agg(df: DataFrame, time_ms: Column, size_ms: int, keys: list[str | Column],
                        aggs: dict[str, Agg]) -> DataFrame:
    """Aggregate per key and tumbling window; adds ``window_start_ms`` and ``window_end_ms``."""
    start = F.floor(time_ms / F.lit(size_ms)) * F.lit(size_ms)
    out = (df.groupBy(*keys, start.alias("window_start_ms"))
           .agg(*[a.pane().alias(n) for n, a in aggs.items()]))
    return out.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))


def pane_agg(df: DataFrame, time_ms: Column, slide_ms: int, keys: list[str], aggs: dict[str, Agg]) -> DataFrame:
    """Aggregate per key and pane of ``slide_ms``; the pane's start is ``_pane``."""
    return (df.groupBy(*keys, (F.floor(time_ms / F.lit(slide_ms)) * F.lit(slide_ms)).alias("_pane"))
            .agg(*[a.pane().alias(n) for n, a in aggs.items()]))


def by_key(panes: DataFrame, keys: list[str]) -> DataFrame:
    """Panes dealt out by key.

    A key has at most one row per pane, so its pane rows are bounded by the time span however hot the
    key is. The number of partitions is given, since merging small ones would go by the size of the
    panes, not by that of the windows that each task makes of them.
    """
    return panes.repartition(int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def merge_panes(panes: DataFrame, size_ms: int, slide_ms: int, keys: list[str], aggs: dict[str, Agg]) -> DataFrame:
    """Merge the panes of ``pane_agg`` into the sliding windows that contain them."""
    # A pane starting at p lies in the windows ending at p + k * slide, k = 1 .. size / slide.
    expanded = panes.select(
        *keys, *aggs.keys(),
        F.explode(F.sequence(F.col("_pane") + F.lit(slide_ms), F.col("_pane") + F.lit(size_ms),
                             F.lit(slide_ms).cast("bigint"))).alias("window_end_ms"))
    return (expanded.groupBy(*keys, "window_end_ms")
            .agg(*[a.merge(n).alias(n) for n, a in aggs.items()]))


def sliding_window_agg(df: DataFrame, time_ms: Column, size_ms: int, slide_ms: int,
                       keys: list[str], aggs: dict[str, Agg]) -> DataFrame:
    """Aggregate per key and sliding window of ``size_ms`` every ``slide_ms``.

    Returns the key columns, ``window_end_ms`` and one column per aggregate.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    panes = pane_agg(df, time_ms, slide_ms, keys, aggs)
    return merge_panes(by_key(panes, keys) if keys else panes, size_ms, slide_ms, keys, aggs)


def busiest_panes(panes: DataFrame, size_ms: int, slide_ms: int, key: str, n: int, count: str) -> DataFrame:
    """The panes that can matter to the ``n`` highest counts of any window, dealt out by key.

    Merged into windows, they give each window's first ``n`` keys with their whole
    counts; other keys may be missing or have less. The keys are dealt into parts,
    and in each window the ``n``-th highest of the parts' best counts is one that at
    least ``n`` keys reach. A pane goes when its key reaches that in none of the
    pane's windows, even with every row around the pane. What is sorted and sent are
    panes, never windows. ``count`` must not be negative.
    """
    rest = size_ms - slide_ms
    by_time = Window.partitionBy(key).orderBy("_pane")
    near = by_key(panes, [key]).select(
        "*", F.sum(count).over(by_time.rangeBetween(-rest, 0)).alias("_ending"),
        F.sum(count).over(by_time.rangeBetween(-rest, rest)).alias("_around"))
    part = F.pmod(F.xxhash64(key), F.lit(2 * n))
    # The window that ends with the pane holds exactly the rows counted in _ending.
    best = near.groupBy("_pane", part.alias("_part")).agg(F.max("_ending").alias("_best"))
    reached = best.groupBy("_pane").agg(F.get(F.sort_array(F.collect_list("_best"), asc=False), F.lit(n - 1)).alias("_reached"))
    # A pane needs to reach the lowest of its windows; where one has no such count, every key stays.
    windows = reached.where("_reached IS NOT NULL").select(
        F.explode(F.sequence(F.col("_pane") - F.lit(rest), F.col("_pane"), F.lit(slide_ms).cast("bigint"))).alias("_pane"), "_reached")
    needed = windows.groupBy("_pane").agg(F.min("_reached").alias("_needed"), F.count(F.lit(1)).alias("_windows")).where(
        F.col("_windows") == size_ms // slide_ms)
    kept = near.join(F.broadcast(needed), "_pane", "left").where(F.col("_around") >= F.coalesce("_needed", F.lit(0)))
    return kept.select(*panes.columns)


def window_bounds(end_ms: Column, size_ms: int) -> tuple[Column, Column]:
    """``(window_start, window_end)`` as timestamps for a window ending at ``end_ms``."""
    return F.timestamp_millis(end_ms - F.lit(size_ms)), F.timestamp_millis(end_ms)
