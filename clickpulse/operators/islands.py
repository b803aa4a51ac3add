"""Gaps and islands: sessions in time, and unbroken runs of numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.running import adjacent, run_ids
from clickpulse.session import cut_lineage


def sessions(df: DataFrame, keys: list[str], ts: str, gap: int, counts: dict[str, Column], distinct: dict[str, str]) -> DataFrame:
    """One row per session: ``keys``, ``start``, ``end``, one number per entry of ``counts`` and ``distinct``.

    A session starts at a key's first row and at every row whose ``ts`` is at least
    ``gap`` above the one before. ``counts`` maps names to conditions that rows must
    meet, ``distinct`` one name to the column whose different values count.

    Rows within one time bucket as wide as the gap always share a session, so only
    the first and last time of each bucket are put in order: a key has no more buckets
    than fit its time span, however many rows it has. Each row then takes the start of
    its bucket's session, and is grouped by its ``distinct`` value only once.
    """
    (name, column), = distinct.items()
    rows = df.select(*keys, F.floor(F.col(ts) / F.lit(gap)).alias("_bucket"), F.col(column).alias("_value"), F.col(ts).alias("_at"),
                     *[F.when(c, 1).otherwise(0).alias(n) for n, c in counts.items()])
    buckets = rows.groupBy(*keys, "_bucket").agg(F.min("_at").alias("_from"), F.max("_at").alias("_to"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket")
    previous = F.lag("_to").over(earlier)
    starts = previous.isNull() | (F.col("_from") - previous >= gap)
    opened = buckets.withColumn("_start", F.when(starts, F.col("_from")))
    opened = opened.select(*keys, "_bucket", F.last("_start", ignorenulls=True).over(earlier).alias("start"))
    return rows.join(opened, [*keys, "_bucket"]).groupBy(*keys, "start").agg(
        F.max("_at").alias("end"), *[F.sum(n).alias(n) for n in counts], F.count_distinct("_value").alias(name))


def offset_runs(df: DataFrame, keys: list[str], offset: str, block_bits: int = 16) -> DataFrame:
    """Unbroken runs of whole numbers per key: ``keys``, ``first``, ``last``, ``missing_before`` and ``repeats``.

    ``missing_before`` numbers lie between a run and the key's run before it, 0 for
    the first; ``repeats`` rows come beyond one per number. Runs are found within
    blocks of ``2 ** block_bits`` numbers, then joined where one ends at its block's
    border and the next begins there, so one key's numbers are spread over tasks.
    """
    present = (df.groupBy(*keys, F.col(offset).alias("_at")).agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_block", F.shiftright("_at", block_bits)))
    rank = F.row_number().over(Window.partitionBy(*keys, "_block").orderBy("_at"))
    parts = cut_lineage(present.withColumn("_unbroken", F.col("_at") - rank).groupBy(*keys, "_block", "_unbroken").agg(
        F.min("_at").alias("first"), F.max("_at").alias("last"), F.sum("_rows").alias("_rows")))
    parts = adjacent(parts, keys, ["first"], ["last"], F.col("_block"), "prev", "_before")
    missing = F.coalesce(F.col("first") - F.col("_before.last") - 1, F.lit(0))
    parts = parts.withColumns({"_missing": missing, "_starts": F.col("_before").isNull() | (missing > 0)})
    runs = run_ids(parts, keys, ["first"], F.col("_starts"), F.col("_block"), "_run").groupBy(*keys, "_run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("_missing").alias("missing_before"), F.sum("_rows").alias("_rows"))
    return runs.select(*keys, "first", "last", "missing_before", (F.col("_rows") - (F.col("last") - F.col("first") + 1)).alias("repeats"))
