"""Joins: time-bounded equi-joins, as-of joins and enrichment with a list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.operators.running import running


def interval_join(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]], left_ts: str, right_ts: str,
                  within: int, bucket: int | None = None) -> DataFrame:
    """Inner equi-join on ``keys`` with ``|left_ts - right_ts| <= within``.

    The time bound is also turned into an equi-join key: both sides are cut
    into buckets of ``bucket >= within`` and each right row is offered to its
    own and both neighbouring buckets. A hot key is thereby split by time, and
    no pair further apart than the bound is ever formed. ``keys`` pairs a left
    column with a right column.
    """
    size = bucket or max(within, 1)
    if size < within:
        raise ValueError("bucket must be at least the time bound")
    lb = left.withColumn("_lb", F.floor(F.col(left_ts) / F.lit(size)))
    rb = right.withColumn("_rb", F.explode(F.array(*[F.floor(F.col(right_ts) / F.lit(size)) + F.lit(d)
                                                    for d in (-1, 0, 1)])))
    cond = [lb[lk] == rb[rk] for lk, rk in keys] + [
        lb["_lb"] == rb["_rb"], F.abs(lb[left_ts] - rb[right_ts]) <= F.lit(within)]
    return lb.join(rb, cond, "inner").drop("_lb", "_rb")


def prefix_with_list(df: DataFrame, text_col: str, items: DataFrame, item_col: str) -> DataFrame:
    """Prefix every value with ``[a, b, c] : `` built from the distinct sorted items of another table.

    The list is one value computed by a scalar subquery, which Spark evaluates
    once and ships to every task. Every output row holds all of it.
    """
    distinct = items.select(F.col(item_col).alias("_item")).where(F.col("_item").isNotNull()).distinct()
    listing = distinct.select(F.concat(F.lit("["), F.array_join(F.sort_array(F.collect_list("_item")), ", "),
                                       F.lit("] : ")).alias("_prefix"))
    return df.withColumn("text", F.concat(listing.scalar(), F.col(text_col)))


def latest_within(left: DataFrame, right: DataFrame, keys: list[str], ids: list[str], left_ts: str, right_ts: str,
                  within: int, bucket: int, payload: list[str] | None = None) -> DataFrame:
    """As-of join: for each left row, the latest right row with equal ``keys`` that came before, and how many did.

    A right row matches if ``0 <= left_ts - right_ts < within``. Adds ``matches``,
    their number, and ``latest``, a struct of ``right_ts`` and ``payload`` of the
    latest one (later payload wins equal times), null without a match. ``ids`` names
    the columns that identify a left row. Keys and times must not be null.

    No pairs are formed. Each left row asks twice, at its own time and one span
    earlier, how many right rows came before; the answers are running counts over
    both tables in time order, split into time buckets of size ``bucket``, so a key
    with many rows on both sides costs no more than the same rows under many keys.
    """
    found = right.select(*keys, F.col(right_ts).alias("_t"), F.struct(right_ts, *(payload or [])).alias("_found"),
                         F.lit(0).alias("_asks"), *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in ids])
    found = found.join(left.select(*keys).distinct(), keys, "left_semi")
    asking = left.select(*keys, *ids, F.explode(F.array(
        F.struct(F.col(left_ts).alias("_t"), F.lit(1).alias("_asks")),
        F.struct(F.try_subtract(F.col(left_ts), F.lit(within).cast("bigint")).alias("_t"), F.lit(2).alias("_asks")))).alias("_a"))
    asking = asking.select(*keys, *ids, "_a.*").where(F.col("_t").isNotNull())
    rows = running(found.unionByName(asking, allowMissingColumns=True), keys, ["_t", "_asks"],
                   {"_n": ("sum", F.when(F.col("_asks") == 0, F.lit(1).cast("bigint"))), "_latest": ("max", F.col("_found"))},
                   F.floor(F.col("_t") / F.lit(bucket)))
    now, before = F.col("_asks") == 1, F.col("_asks") == 2
    answers = rows.where(now | before).groupBy(*ids).agg(
        F.coalesce(F.max(F.when(now, F.col("_n"))), F.lit(0)).alias("_upto"),
        F.coalesce(F.max(F.when(before, F.col("_n"))), F.lit(0)).alias("_old"),
        F.max(F.when(now, F.col("_latest"))).alias("_latest"))
    matches = F.col("_upto") - F.col("_old")
    return left.join(answers, ids).select(*left.columns, matches.alias("matches"),
                                          F.when(matches > 0, F.col("_latest")).alias("latest"))
