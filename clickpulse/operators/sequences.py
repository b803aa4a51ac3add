"""Event sequence detection per key: adjacent pairs, next-event outcomes, dense runs and blocks.

``next`` means the key's very next event in ``order``, so rows are never
filtered before the next row is found. Matches overlap: four hits in a row
give three pairs. Every operator is built from the bucketed scans in
``clickpulse.operators.running`` and so stays parallel for a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.running import adjacent, range_count_ahead, running
from clickpulse.session import cut_lineage


def adjacent_pairs(df: DataFrame, keys: list[str], order: list[str], cols: list[str], bucket: Column,
                   first: Column, second, within: Column | None = None, split: bool = True) -> DataFrame:
    """Rows that meet ``first`` and whose next row meets ``second``.

    ``second`` is a function of the next row's struct column ``nx``;
    ``within`` may refer to both. Adds the struct column ``nx``.
    """
    d = adjacent(df, keys, order, cols, bucket, "next", "nx", split)
    cond = first & F.col("nx").isNotNull() & second(F.col("nx"))
    if within is not None:
        cond = cond & within
    return d.where(F.coalesce(cond, F.lit(False)))


def next_event_status(df: DataFrame, keys: list[str], order: list[str], cols: list[str], bucket: Column,
                      is_start: Column, follow_ok, ts: str, within: int, split: bool = True) -> DataFrame:
    """For each start row, classify the key's next row: 'paid', 'interrupted' or 'timeout'.

    'paid': the next row comes less than ``within`` later and meets
    ``follow_ok``; 'interrupted': it comes in time but does not; 'timeout':
    there is no next row in time (none at all, or one at ``within`` or later).
    """
    d = adjacent(df, keys, order, cols, bucket, "next", "nx", split).where(is_start)
    in_time = F.col("nx").isNotNull() & ((F.col(f"nx.{ts}") - F.col(ts)) < F.lit(within))
    status = (F.when(in_time & F.coalesce(follow_ok(F.col("nx")), F.lit(False)), F.lit("paid"))
              .when(in_time, F.lit("interrupted"))
              .otherwise(F.lit("timeout")))
    return d.withColumn("status", status).withColumn("nx", F.when(in_time, F.col("nx")))


def dense_runs(df: DataFrame, keys: list[str], ts: str, tie: str, span: int, min_len: int, buckets: int = 24) -> DataFrame:
    """Rows that start at least ``min_len`` rows (in ``ts, tie`` order) lying less than ``span`` after them.

    Adds ``length``, the number of the key's rows from the start onward within
    ``span``, and keeps starts with ``length >= min_len``. A span is scanned in
    ``buckets`` parts.
    """
    counted = range_count_ahead(df, keys, ts, tie, span, max(1, span // buckets))
    return counted.where(F.col("ahead") >= min_len).withColumnRenamed("ahead", "length")


def dense_run_matches(df: DataFrame, keys: list[str], ts: str, tie: str, span: int, min_len: int, end_cols: list[str],
                      buckets: int = 24) -> DataFrame:
    """Every match: a start row and the k-th row from it, k >= ``min_len``, all within ``span``.

    Adds ``length`` (k) and the end row's ``end_cols`` prefixed with ``last_``.
    The number of matches grows with the square of a run's length, as the
    pattern asks; the end rows are found by an equi-join on position, which
    deals a key's rows over all tasks.
    """
    counted = cut_lineage(range_count_ahead(df, keys, ts, tie, span, max(1, span // buckets)))
    m = counted.where(F.col("ahead") >= min_len).withColumn(
        "length", F.explode(F.sequence(F.lit(min_len).cast("bigint"), F.col("ahead"))))
    m = m.withColumn("_pos", F.col("_pos") + F.col("length") - 1)
    ends = counted.select(*keys, "_pos", *[F.col(c).alias(f"last_{c}") for c in end_cols])
    return m.join(ends, [*keys, "_pos"])


def restart_runs(df: DataFrame, keys: list[str], order: list[str], ts: str, gap: int, bucket: Column,
                 name: str = "occurrence", split: bool = True) -> DataFrame:
    """Per key, a counter that restarts when a row comes ``gap`` or more after the key's previous row.

    ``name`` is 1 for the key's first row and for rows after such a gap,
    otherwise one more than the previous row's.
    """
    d = adjacent(df, keys, order, [ts], bucket, "prev", "_prev", split)
    d = d.withColumn("_start", F.col("_prev").isNull() | ((F.col(ts) - F.col(f"_prev.{ts}")) >= F.lit(gap)))
    d = running(d.drop("_prev"), keys, order, {"_idx": ("sum", F.lit(1).cast("bigint"))}, bucket, split=split)
    d = running(d, keys, order, {"_from": ("max", F.when(F.col("_start"), F.col("_idx")))}, bucket, split=split)
    return d.withColumn(name, F.col("_idx") - F.col("_from") + 1).drop("_idx", "_from", "_start")


def expiring_pairs(df: DataFrame, keys: list[str], order: list[str], ts: str, ttl: int, bucket: Column,
                   cols: list[str], split: bool = True) -> DataFrame:
    """Pair successive rows per key; a waiting row expires when the next comes ``ttl`` or more later.

    Runs of rows less than ``ttl`` apart pair up from their start: (1, 2),
    (3, 4), ...; a row left without a partner gives nothing. Returns one row
    per pair: the first row's columns and the partner as struct ``nx``.
    """
    d = restart_runs(df, keys, order, ts, ttl, bucket, "_k", split)
    d = adjacent(d, keys, order, [*cols, "_k"], bucket, "next", "nx", split)
    pair = (F.col("_k") % 2 == 1) & F.col("nx").isNotNull() & (F.col("nx._k") == F.col("_k") + 1)
    return d.where(pair).drop("_k")
