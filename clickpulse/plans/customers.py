"""What shoppers do over time: visits, return days, shared interests, order value and what led to an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.money import exact_sum
from clickpulse.functions.time import MS_PER_DAY
from clickpulse.operators.islands import sessions
from clickpulse.operators.joins import latest_within
from clickpulse.operators.pairs import common_keys
from clickpulse.operators.ranking import score_by_rank
from clickpulse.plans.leaderboards import HOUR_MS, ORDERS_SQL
from clickpulse.session import cut_lineage
from clickpulse.sources.messages import read_orders
from clickpulse.sources.tables import read_table


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the shopper's latest view of the item in the 24 hours before it, and the number of such views."""
    o = cut_lineage(read_orders(spark, data_dir, ("user_id", "item_id", "ts_ms")))
    log = read_table(spark, data_dir, "user_behavior", ["user_id", "item_id", "behavior", "ts_s"]).where(F.col("behavior") == "pv")
    views = log.select("user_id", "item_id", F.try_multiply("ts_s", F.lit(1000).cast("bigint")).alias("view_ms"), "ts_s").where("view_ms IS NOT NULL")
    led = latest_within(o, views, ["user_id", "item_id"], ["partition", "offset"], "ts_ms", "view_ms", MS_PER_DAY, HOUR_MS, ["ts_s"])
    return led.select("partition", "offset", "user_id", "item_id", "ts_ms", F.col("matches").alias("views"),
                      F.col("latest.ts_s").alias("view_ts_s"), (F.col("ts_ms") - F.col("latest.view_ms")).alias("lag_ms"))


def visitor_sessions(spark: SparkSession, data_dir: str, gap_s: int = 1800) -> DataFrame:
    """Each shopper's visits, which end after 30 minutes without activity, with their length, views, purchases and items."""
    log = read_table(spark, data_dir, "user_behavior", ["user_id", "item_id", "behavior", "ts_s"])
    behavior = F.col("behavior")
    visits = sessions(log, ["user_id"], "ts_s", gap_s,
                      {"events": F.lit(True), "views": behavior == "pv", "purchases": behavior == "buy"}, {"items": "item_id"})
    return visits.select("user_id", F.timestamp_seconds("start").alias("session_start"), F.timestamp_seconds("end").alias("session_end"),
                         "events", "views", "purchases", "items")


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's latest order, number of orders and total, each scored from 1 to 5 by rank among all customers."""
    o = read_orders(spark, data_dir, ("user_id", "price", "ts_ms"))
    customers = cut_lineage(o.groupBy("user_id").agg(
        F.max("ts_ms").alias("last_ts_ms"), F.count(F.lit(1)).alias("orders"), exact_sum(F.col("price")).alias("total")))
    scored = customers
    for name, value in {"recency_score": "last_ts_ms", "frequency_score": "orders", "value_score": "total"}.items():
        scored = score_by_rank(scored, customers, value, 5, name)
    return scored


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers grouped by the UTC+8 day they first appear, and how many are active again on each later day."""
    log = read_table(spark, data_dir, "user_behavior", ["user_id", "ts_s"])
    days = log.select("user_id", F.floor((F.col("ts_s") + 8 * 3600) / 86_400).cast("int").alias("day")).distinct()
    # A shopper has one row per day here.
    days = days.withColumn("cohort", F.min("day").over(Window.partitionBy("user_id")))
    active = days.groupBy("cohort", (F.col("day") - F.col("cohort")).alias("day_offset")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        F.date_format(F.date_from_unix_date("cohort"), "yyyy-MM-dd").alias("cohort_day"), "day_offset", "users", "cohort_size",
        (F.col("users") / F.col("cohort_size")).alias("share"))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories that the same shoppers bought from, and how much more often than by chance (lift)."""
    log = read_table(spark, data_dir, "user_behavior", ["user_id", "category_id", "behavior"])
    bought = cut_lineage(log.where((F.col("behavior") == "buy") & F.col("category_id").isNotNull()).select("user_id", "category_id").distinct())
    buyers = bought.groupBy("category_id").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = bought.select(F.count_distinct("user_id")).scalar()
    pairs = common_keys(bought, "user_id", "category_id")
    for side in ("a", "b"):
        pairs = pairs.join(buyers.select(F.col("category_id").alias(side), F.col("buyers").alias(f"buyers_{side}")), side)
    lift = F.col("both") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return pairs.select(F.col("a").alias("category_a"), F.col("b").alias("category_b"), "buyers_a", "buyers_b",
                        F.col("both").alias("buyers_both"), lift.alias("lift"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent oracle.

ORDER_ATTRIBUTION_SQL = ORDERS_SQL + """
SELECT o."partition", o."offset", o.user_id, o.item_id, o.ts_ms, count(v.ts_s) AS views, max(v.ts_s) AS view_ts_s,
       o.ts_ms - max(v.ts_s) * 1000 AS lag_ms
FROM o LEFT JOIN user_behavior v ON v.user_id = o.user_id AND v.item_id = o.item_id AND v.behavior = 'pv'
                                AND o.ts_ms - v.ts_s * 1000 BETWEEN 0 AND 86399999
WHERE o.user_id IS NOT NULL AND o.item_id IS NOT NULL AND o.ts_ms IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""

VISITOR_SESSIONS_SQL = """
WITH s AS (SELECT *, ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s) AS gap FROM user_behavior),
n AS (SELECT *, count_if(gap IS NULL OR gap >= 1800) OVER (PARTITION BY user_id ORDER BY ts_s, gap DESC NULLS FIRST
                                                           ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT user_id, make_timestamp(min(ts_s) * 1000000) AS session_start, make_timestamp(max(ts_s) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS purchases,
       count(DISTINCT item_id) AS items
FROM n GROUP BY user_id, run
"""

CUSTOMER_RFM_SQL = ORDERS_SQL + """,
c AS (SELECT user_id, max(ts_ms) AS last_ts_ms, count(*) AS orders, sum(CAST(price AS DECIMAL(28, 10))) AS total
      FROM o WHERE user_id IS NOT NULL AND price IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1)
SELECT user_id, last_ts_ms, orders, CAST(total AS DOUBLE) AS total,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_ts_ms) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM c
"""

VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(make_timestamp((ts_s + 28800) * 1000000) AS DATE) AS day FROM user_behavior),
c AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort FROM d)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_day, CAST(day - cohort AS INTEGER) AS day_offset, count(*) AS users,
       s.n AS cohort_size, count(*) / s.n AS share
FROM c JOIN (SELECT cohort, count(DISTINCT user_id) AS n FROM c GROUP BY 1) s USING (cohort)
GROUP BY cohort, day, s.n
"""

CATEGORY_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT user_id, category_id FROM user_behavior WHERE behavior = 'buy' AND category_id IS NOT NULL),
n AS (SELECT category_id, count(*) AS buyers FROM b GROUP BY 1)
SELECT x.category_id AS category_a, y.category_id AS category_b, nx.buyers AS buyers_a, ny.buyers AS buyers_b,
       count(*) AS buyers_both,
       count(*) * (SELECT count(DISTINCT user_id) FROM b) / (CAST(nx.buyers AS DOUBLE) * ny.buyers) AS lift
FROM b x JOIN b y ON x.user_id = y.user_id AND x.category_id < y.category_id
JOIN n nx ON nx.category_id = x.category_id JOIN n ny ON ny.category_id = y.category_id
GROUP BY 1, 2, 3, 4
"""
