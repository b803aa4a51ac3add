"""Leaderboards over sliding windows: few panes are expanded, and none that matters is lost."""

from pyspark.sql import functions as F
from clickpulse.operators.windows import busiest_panes, count, pane_agg

VIEWS = {"view_count": count()}


def test_only_panes_of_leading_items_are_expanded(spark):
    busy = spark.range(9_000).select((F.col("id") % 3).alias("item_id"), (F.col("id") * 2_000).alias("ts_ms"))
    rare = spark.range(2_000).select((F.col("id") + 10).alias("item_id"), (F.col("id") * 9_000).alias("ts_ms"))
    panes = pane_agg(busy.union(rare), F.col("ts_ms"), 300_000, ["item_id"], VIEWS)
    kept = busiest_panes(panes, 3_600_000, 300_000, "item_id", 3, "view_count")
    assert panes.where("item_id < 3").count() <= kept.count() < panes.count() / 3
