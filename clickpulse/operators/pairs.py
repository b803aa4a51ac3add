"""Counting which values occur together under the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def common_keys(df: DataFrame, key: str, value: str, per_task: int = 256) -> DataFrame:
    """For each pair of values ``a < b`` that share at least one key: ``both``, the number of keys that have both.

    Repeated rows change nothing; rows with a null key or value take no part. A
    key with ``n`` values has ``n * n / 2`` pairs. Its values are dealt into parts of
    about ``per_task`` as first members, each joined with all of them, so that the
    pairs of a key with very many values are made by as many tasks.
    """
    present = df.select(F.col(key).alias("key"), F.col(value).alias("value")).where("key IS NOT NULL AND value IS NOT NULL").distinct()
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("key")) / per_task).cast("int")
    present = present.withColumn("parts", parts)
    first = present.select("key", F.pmod(F.xxhash64("value"), "parts").cast("int").alias("part"), F.col("value").alias("a"))
    second = present.select("key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("value").alias("b"))
    return first.join(second, ["key", "part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
