"""Top-N per group, ordered limits and scores by rank.

``row_number() <= n`` over a partitioned window lets Spark insert a partial
window-group limit before the shuffle, so only the first ``n`` rows per group
and task cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.running import running


def top_n(df: DataFrame, groups: list[str | Column], order: list[Column], n: int, rank_col: str = "rn") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (which must break every tie), ranked from 1."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))


def first_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of the whole table in ``order`` (a bounded top-k, no global sort)."""
    return df.orderBy(*order).limit(n)


def score_by_rank(df: DataFrame, among: DataFrame, value: str, scores: int, name: str, ranges: int = 256) -> DataFrame:
    """Add column ``name``: a score from 1 to ``scores``, by the share of rows of ``among`` with a lower ``value``.

    With ``n`` rows of which ``l`` are strictly lower, the score is
    ``1 + scores * l / n``, rounded down. Rows without a value get none and do not
    count. Ranks are exact: rows are counted per value, and the counts are added up
    within ranges of values and across them, so no task sorts the table. What
    reaches the rows is the lowest value of each score.
    """
    counts = among.groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n")).where(F.col("v").isNotNull())
    bounds = counts.select(F.percentile_approx("v", [i / ranges for i in range(1, ranges)], 10_000)).scalar()
    counts = counts.withColumn("bounds", bounds)
    below = F.size(F.filter("bounds", lambda b: b < F.col("v")))
    lower = running(counts, [], ["v"], {"lower": ("sum", F.col("n"))}, below, inclusive=False)
    score = 1 + F.floor(F.coalesce("lower", F.lit(0)) * scores / counts.select(F.sum("n")).scalar())
    lowest = lower.groupBy(score.cast("int").alias("score")).agg(F.min("v").alias("v"))
    steps = lowest.select(F.collect_list(F.struct("score", "v"))).scalar()
    reached = F.filter("_steps", lambda s: s["v"] <= F.col(value))
    return df.withColumn("_steps", steps).select(*df.columns, F.array_max(F.transform(reached, lambda s: s["score"])).alias(name))
