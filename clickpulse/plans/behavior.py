"""Jobs over the behaviour log: totals, distinct users, routing, time windows and SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.time import epoch_s_to_day, hour_floor_text
from clickpulse.operators.distinct import (bloom_first_sightings, bucketed_distinct, exact_distinct_bitmap,
                                           hll_estimate, hll_sketches, salted_agg)
from clickpulse.operators.metrics import observe_counts
from clickpulse.operators.routing import side_output, split_by_filter
from clickpulse.session import scratch_path
from clickpulse.sinks.stores import put_cells, read_folder_store
from clickpulse.sources.tables import read_table

BEHAVIOR_COLS = ["user_id", "item_id", "category_id", "behavior", "ts_s"]
KNOWN_BEHAVIORS = ["pv", "cart", "fav", "buy"]


def behavior(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The behaviour log, optionally only some columns."""
    return read_table(spark, data_dir, "user_behavior", columns)


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per category folded into one map, with the map's grand total.

    Counts are aggregated per category in parallel; only the per-category
    totals (one row per category) meet in the final single-row fold.
    """
    per = behavior(spark, data_dir, ["category_id"]).where(F.col("category_id").isNotNull()) \
        .groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.map_from_entries(F.collect_list(F.struct("category_id", "n"))).alias("totals"),
                   F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("grand_total"))


def distinct_category_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per category, from mergeable bitmaps of 64-bit ids."""
    ub = behavior(spark, data_dir, ["user_id", "category_id"]).where(F.col("category_id").isNotNull())
    return exact_distinct_bitmap(ub, ["category_id"], "user_id")


def distinct_item_users_hll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per item from HLL sketches with 2^14 registers."""
    ub = behavior(spark, data_dir, ["user_id", "item_id"])
    return hll_estimate(hll_sketches(ub, ["item_id"], "user_id", 14), ["item_id"])


def distinct_category_users_bloom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per category counted through a Bloom filter for 10 million values at 3%."""
    ub = behavior(spark, data_dir, ["user_id", "category_id"]).where(F.col("category_id").isNotNull())
    return bloom_first_sightings(ub, ["category_id"], "user_id")


def daily_uv_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact unique users per UTC+8 day, counted per (day, user bucket) and summed."""
    ub = behavior(spark, data_dir, ["user_id", "ts_s"]).select(
        epoch_s_to_day(F.col("ts_s")).alias("day"), "user_id")
    return bucketed_distinct(ub, ["day"], F.col("user_id"), 1024).withColumnRenamed("n", "uv")


def salted_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, views and purchases per item, aggregated first per (item, salt) then per item."""
    ub = behavior(spark, data_dir)
    return salted_agg(ub, ["item_id"], {
        "rows": F.count(F.lit(1)),
        "views": F.count_if(F.col("behavior") == "pv"),
        "buys": F.count_if(F.col("behavior") == "buy"),
    }, salt_cols=BEHAVIOR_COLS, salts=64)


def unknown_behavior(c: F.Column) -> F.Column:
    """Null, or not exactly one of 'pv', 'cart', 'fav', 'buy'."""
    return c.isNull() | ~c.isin(*KNOWN_BEHAVIORS)


def observed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, views kept and unknown behaviours, observed during one pass of the hot-items input."""
    ub = behavior(spark, data_dir, ["behavior"])
    observed, obs = observe_counts(ub, "hot_items_input", {
        "rows_read": F.count(F.lit(1)),
        "rows_view": F.count_if(F.col("behavior") == "pv"),
        "rows_unknown": F.count_if(unknown_behavior(F.col("behavior"))),
    })
    observed.where(F.col("behavior") == "pv").write.format("noop").mode("overwrite").save()
    m = obs.get
    return spark.createDataFrame([(m["rows_read"], m["rows_view"], m["rows_unknown"])],
                                 "rows_read bigint, rows_view bigint, rows_unknown bigint")


def behavior_split_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent outputs 'views', 'purchases' and 'hot'; a row may go to several."""
    ub = behavior(spark, data_dir)
    return split_by_filter(ub, {
        "views": F.col("behavior") == "pv",
        "purchases": F.col("behavior") == "buy",
        "hot": F.col("item_id") == 880001,
    })


def behavior_split_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows tagged 'view', 'hot' and 'crawler', one row per tag; untagged rows are dropped."""
    ub = behavior(spark, data_dir)
    return split_by_filter(ub, {
        "view": F.col("behavior") == "pv",
        "hot": F.col("item_id").isin(880001, 880002, 880003, 880004),
        "crawler": F.col("user_id") == 900007,
    }, route="tag")


def behavior_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row routed once by the first matching rule: unknown, purchase, intent, else view."""
    ub = behavior(spark, data_dir)
    return side_output(ub, [
        ("unknown", unknown_behavior(F.col("behavior"))),
        ("purchase", F.col("behavior") == "buy"),
        ("intent", F.col("behavior").isin("cart", "fav")),
    ], default="view")


def hourly_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC hour with the window's bounds."""
    ub = behavior(spark, data_dir, ["ts_s"])
    start = F.floor(F.col("ts_s") / 3600) * 3600
    per = ub.groupBy(start.alias("s")).agg(F.count(F.lit(1)).alias("n"))
    return per.select(F.timestamp_seconds("s").alias("window_start"),
                      F.timestamp_seconds(F.col("s") + 3600).alias("window_end"), "n")




def hourly_pv_uv_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and distinct visitors per UTC hour, as SQL over the behaviour log registered as a view."""
    ub = behavior(spark, data_dir, ["user_id", "ts_s"])
    visits = ub.select(hour_floor_text(F.col("ts_s")).alias("visit_time"), "user_id")
    return spark.sql("SELECT visit_time, substr(visit_time, 12, 2) AS hour, count(*) AS pv, "
                     "count(DISTINCT user_id) AS uv FROM {visits} GROUP BY visit_time", visits=visits)


def daily_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC+8 day and behaviour as written, as wide-column cells (row key day, family 'f')."""
    ub = behavior(spark, data_dir, ["behavior", "ts_s"]).where(F.col("behavior").isNotNull())
    per = ub.groupBy(epoch_s_to_day(F.col("ts_s")).alias("row_key"), F.col("behavior").alias("qualifier")) \
        .agg(F.count(F.lit(1)).alias("value"))
    return per.select("row_key", F.lit("f").alias("family"), "qualifier", "value")


def daily_behavior_cells(spark: SparkSession, data_dir: str, store_url: str | None = None) -> DataFrame:
    """Daily behaviour counts written as wide-column cells in batches of 100; returns the stored cells."""
    url = store_url or scratch_path(spark, "daily_behavior_cells")
    put_cells(daily_behavior_counts(spark, data_dir), url, "row_key", "family", "qualifier", "value", batch_size=100)
    cells = read_folder_store(spark, url, "cells")
    return cells.select("row_key", "family", "qualifier", F.col("value").cast("bigint").alias("value"))


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC+8 day and category: users who viewed, carted, favourited and bought, and view-to-buy conversion.

    Each user is reduced to four flags per (day, category) first, so the four
    distinct counts share one shuffle instead of expanding every row four times.
    """
    ub = behavior(spark, data_dir, ["user_id", "category_id", "behavior", "ts_s"]).where(
        F.col("category_id").isNotNull())
    flags = ub.groupBy(epoch_s_to_day(F.col("ts_s")).alias("day"), "category_id", "user_id").agg(
        *[F.max((F.col("behavior") == b).cast("int")).alias(b) for b in KNOWN_BEHAVIORS])
    per = flags.groupBy("day", "category_id").agg(
        *[F.coalesce(F.sum(b), F.lit(0)).cast("bigint").alias(n)
          for b, n in zip(KNOWN_BEHAVIORS, ["viewers", "carters", "favouriters", "buyers"])])
    return per.withColumn("conversion", F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers")))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent oracle.
UTC8_DAY_S = "strftime(make_timestamp((ts_s + 28800) * 1000000), '%Y-%m-%d')"

CATEGORY_TOTALS_SQL = """
SELECT map_from_entries(list((category_id, n))) AS totals, CAST(sum(n) AS BIGINT) AS grand_total
FROM (SELECT category_id, count(*) AS n FROM user_behavior WHERE category_id IS NOT NULL GROUP BY 1)
"""

DISTINCT_CATEGORY_USERS_SQL = """
SELECT category_id, count(DISTINCT user_id) AS n FROM user_behavior WHERE category_id IS NOT NULL GROUP BY 1
"""

DAILY_UV_BUCKETED_SQL = f"""
SELECT {UTC8_DAY_S} AS day, count(DISTINCT user_id) AS uv FROM user_behavior GROUP BY 1
"""

SALTED_ITEM_COUNTS_SQL = """
SELECT item_id, count(*) AS rows, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM user_behavior GROUP BY 1
"""

OBSERVED_ROW_COUNTS_SQL = """
SELECT count(*) AS rows_read, count(*) FILTER (WHERE behavior = 'pv') AS rows_view,
       count(*) FILTER (WHERE behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy')) AS rows_unknown
FROM user_behavior
"""

BEHAVIOR_SPLIT_BY_FILTER_SQL = """
SELECT 'views' AS route, * FROM user_behavior WHERE behavior = 'pv'
UNION ALL SELECT 'purchases', * FROM user_behavior WHERE behavior = 'buy'
UNION ALL SELECT 'hot', * FROM user_behavior WHERE item_id = 880001
"""

BEHAVIOR_SPLIT_BY_TAG_SQL = """
SELECT 'view' AS tag, * FROM user_behavior WHERE behavior = 'pv'
UNION ALL SELECT 'hot', * FROM user_behavior WHERE item_id IN (880001, 880002, 880003, 880004)
UNION ALL SELECT 'crawler', * FROM user_behavior WHERE user_id = 900007
"""

BEHAVIOR_SIDE_OUTPUT_SQL = """
SELECT CASE WHEN behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy') THEN 'unknown'
            WHEN behavior = 'buy' THEN 'purchase' WHEN behavior IN ('cart', 'fav') THEN 'intent'
            ELSE 'view' END AS route, *
FROM user_behavior
"""

HOURLY_WINDOW_COUNT_SQL = """
SELECT make_timestamp(h * 3600000000) AS window_start, make_timestamp((h + 1) * 3600000000) AS window_end,
       count(*) AS n
FROM (SELECT CAST(floor(ts_s / 3600) AS BIGINT) AS h FROM user_behavior) GROUP BY h
"""

HOURLY_PV_UV_SQL = """
SELECT strftime(make_timestamp(h * 3600000000), '%Y-%m-%d %H:00:00') AS visit_time,
       strftime(make_timestamp(h * 3600000000), '%H') AS hour, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM (SELECT CAST(floor(ts_s / 3600) AS BIGINT) AS h, user_id FROM user_behavior) GROUP BY h
"""

DAILY_BEHAVIOR_CELLS_SQL = f"""
SELECT {UTC8_DAY_S} AS row_key, 'f' AS family, behavior AS qualifier, count(*) AS value
FROM user_behavior WHERE behavior IS NOT NULL GROUP BY 1, 3
"""

CATEGORY_FUNNEL_SQL = f"""
SELECT {UTC8_DAY_S} AS day, category_id,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'cart') AS carters,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'fav') AS favouriters,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') > 0
            THEN count(DISTINCT user_id) FILTER (WHERE behavior = 'buy')
                 / count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') END AS conversion
FROM user_behavior WHERE category_id IS NOT NULL GROUP BY 1, 2
"""
