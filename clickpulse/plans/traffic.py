"""Traffic jobs over the click topic and the behaviour log: page views and unique visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.time import epoch_ms_to_day, hour_floor_text
from clickpulse.operators.distinct import hll_estimate, hll_sketches
from clickpulse.operators.running import running
from clickpulse.operators.snapshots import count_or_time_snapshots as snapshot_counts
from clickpulse.session import cut_lineage, scratch_path
from clickpulse.sinks.tables import read_latest, upsert
from clickpulse.sources.messages import clicks
from clickpulse.sources.tables import read_table

TICK_MS = 20_000
RECORD_COLS = ["topic", "partition", "offset", "value", "ts"]


def click_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct click records with a JSON-object value and a usable timestamp."""
    return clicks(read_table(spark, data_dir, "click_messages", RECORD_COLS))


def visitor(user: Column) -> Column:
    """The user id string when it is non-null and non-empty (compared exactly), else null."""
    return F.when(user != F.lit(""), user)


def daily_values(c: DataFrame, tz: str = "UTC+8") -> DataFrame:
    """Two rows per day: metric 'pv' (records) and 'uv' (distinct visitors), as (day, metric, value)."""
    per_day = c.groupBy(epoch_ms_to_day(F.col("ts_ms"), tz).alias("day")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct(visitor(F.col("user_id"))).alias("uv"))
    return per_day.unpivot(["day"], ["pv", "uv"], "metric", "value")


def daily_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and unique visitors per UTC+8 day from the click topic."""
    return daily_values(click_records(spark, data_dir))


def daily_pv_uv_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views and exact unique visitors for numeric user ids, counted as 64-bit bitmaps.

    One aggregation per (day, id bucket) builds the bucket's bitmap and counts
    its rows, so page views and visitors come from a single pass.
    """
    c = click_records(spark, data_dir)
    numeric = F.when(F.col("user_id").rlike(r"^-?[0-9]+\z"), F.col("user_id").try_cast("bigint"))
    used = c.select(epoch_ms_to_day(F.col("ts_ms")).alias("day"), numeric.alias("uid")).where("uid IS NOT NULL")
    per_bucket = used.groupBy("day", F.bitmap_bucket_number("uid").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("uid")).alias("bitmap"), F.count(F.lit(1)).alias("rows"))
    per_day = per_bucket.groupBy("day").agg(F.sum("rows").cast("bigint").alias("pv"),
                                            F.sum(F.bitmap_count("bitmap")).cast("bigint").alias("uv"))
    return per_day.unpivot(["day"], ["pv", "uv"], "metric", "value")


def approx_daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate unique visitors per UTC+8 day from mergeable HLL sketches."""
    c = click_records(spark, data_dir).select(epoch_ms_to_day(F.col("ts_ms")).alias("day"),
                                              visitor(F.col("user_id")).alias("uid"))
    return hll_estimate(hll_sketches(c, ["day"], "uid", 14), ["day"], "uv_estimate")


def intraday_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC+8 day and 20-second tick with records, page views and unique visitors so far.

    Records are counted per (day, tick); each visitor is counted once, in the
    tick of their first record of the day. The decoded records feed both
    counts, so they are checkpointed once rather than decoded twice. Running sums over the (small)
    per-day tick table give the totals as of each tick end.
    """
    c = cut_lineage(click_records(spark, data_dir).select(
        epoch_ms_to_day(F.col("ts_ms")).alias("day"),
        ((F.floor(F.col("ts_ms") / TICK_MS) + 1) * TICK_MS).alias("tick"),
        visitor(F.col("user_id")).alias("uid")))
    views = c.groupBy("day", "tick").agg(F.count(F.lit(1)).alias("n"))
    firsts = (c.where(F.col("uid").isNotNull()).groupBy("day", "uid").agg(F.min("tick").alias("tick"))
              .groupBy("day", "tick").agg(F.count(F.lit(1)).alias("new_users")))
    ticks = views.join(firsts, ["day", "tick"], "left")
    w = Window.partitionBy("day").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    return ticks.select("day", F.timestamp_millis("tick").alias("as_of"),
                        F.sum("n").over(w).cast("bigint").alias("pv"),
                        F.sum(F.coalesce("new_users", F.lit(0))).over(w).cast("bigint").alias("uv"))


def hourly_pv_uv_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract changelog of hourly visits and distinct visitors, one add and one retraction per row.

    Only the order of users within a second matters, so rows carry nothing else. Each
    user's first second of an hour is marked by a row that comes before the user's own and
    counts as a visitor, not as a visit. Each hour's rows are scanned in order with a running
    count of both. The scan is split by minute inside each hour, so a busy hour is not one task.
    """
    ub = read_table(spark, data_dir, "user_behavior")
    visits = ub.select(F.floor(F.col("ts_s") / 3600).alias("h"), "ts_s", "user_id", F.lit(1).alias("visit"))
    first = visits.groupBy("h", "user_id").agg(F.min("ts_s").alias("ts_s"), F.lit(0).alias("visit"))
    g = cut_lineage(visits.unionByName(first))
    r = running(g, ["h"], ["ts_s", "user_id", "visit"], {"pv": ("sum", F.col("visit")), "uv": ("sum", 1 - F.col("visit"))},
                F.floor(F.col("ts_s") / 60))
    # One row per hour of the log, however many visits it has.
    hours = g.groupBy("h").agg(F.sum("visit").alias("visits")).withColumn("visit_time", hour_floor_text(F.col("h") * 3600))
    # The next row retracts what a row adds; nothing follows an hour's last row.
    add = F.struct((2 * F.col("pv") - 1).alias("seq"), F.lit(True).alias("is_add"))
    retract = F.struct((2 * F.col("pv")).alias("seq"), F.lit(False).alias("is_add"))
    changes = F.when(F.col("pv") == F.col("visits"), F.array(add)).otherwise(F.array(add, retract))
    return r.where("visit = 1").join(F.broadcast(hours), "h").select("visit_time", F.inline(changes), "pv", "uv")


def upsert_daily_values(values: DataFrame, path: str, version: int) -> None:
    """Replace the (day, metric) rows of a result table; a replayed version rewrites the same rows."""
    upsert(values, path, ["day", "metric"], version)


def daily_pv_uv_table_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Daily values upserted by (day, metric) into a result table; returns the table's contents."""
    path = table_path or scratch_path(spark, "daily_pv_uv_result")
    upsert_daily_values(daily_pv_uv(spark, data_dir), path, 0)
    return read_latest(spark, path).select("day", "metric", "value")


def arrival_time_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct click records per 5-second window of arrival (append) time."""
    recs = read_table(spark, data_dir, "click_messages", ["partition", "offset", "ts"]) \
        .dropDuplicates(["partition", "offset"])
    start = F.floor(F.unix_millis("ts") / 5000) * 5000
    per = recs.groupBy(start.alias("s")).agg(F.count(F.lit(1)).alias("n"))
    return per.select(F.timestamp_millis("s").alias("window_start"),
                      F.timestamp_millis(F.col("s") + 5000).alias("window_end"), "n")


def count_or_time_snapshots(spark: SparkSession, data_dir: str, size_ms: int = 60_000, count: int = 100,
                            wait_ms: int = 10_000) -> DataFrame:
    """Clicks per action and minute, snapshotted after 100 new clicks or 10 s after the first new one."""
    c = click_records(spark, data_dir).select("action", "ts_ms", (F.col("partition").cast("bigint") * F.lit(1 << 40)
                                                                 + F.col("offset")).alias("tie"), "user_id")
    snaps = snapshot_counts(c.na.fill({"action": ""}), "action", "ts_ms", "tie", "user_id", size_ms, count, wait_ms)
    return snaps.select(F.col("key").alias("action"), F.timestamp_millis("window_start_ms").alias("window_start"),
                        F.timestamp_millis("window_end_ms").alias("window_end"),
                        F.timestamp_millis("fired_at_ms").alias("fired_at"), "reason", "rows", "users")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent oracle.
CLICKS_SQL = r"""
WITH raw AS (SELECT DISTINCT "partition", "offset", try(decode(value)) AS v FROM click_messages),
c AS (SELECT "partition", "offset", json_extract_string(v, '$.user_id') AS user_id,
        CASE WHEN regexp_full_match(json_extract_string(v, '$.timestamp'), '-?[0-9]+')
             THEN TRY_CAST(json_extract_string(v, '$.timestamp') AS BIGINT) END AS ts_ms
      FROM (SELECT "partition", "offset", CASE WHEN json_valid(v) THEN v END AS v FROM raw)
      WHERE json_type(v) = 'OBJECT'),
d AS (SELECT strftime(make_timestamp((ts_ms + 28800000) * 1000), '%Y-%m-%d') AS day, ts_ms,
             NULLIF(user_id, '') AS uid, user_id
      FROM c WHERE ts_ms IS NOT NULL)
"""

DAILY_PV_UV_SQL = CLICKS_SQL + """
SELECT day, 'pv' AS metric, count(*) AS value FROM d GROUP BY day
UNION ALL SELECT day, 'uv', count(DISTINCT uid) FROM d GROUP BY day
"""

DAILY_PV_UV_BITMAP_SQL = CLICKS_SQL + """,
n AS (SELECT day, CASE WHEN regexp_full_match(user_id, '-?[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS u FROM d)
SELECT day, 'pv' AS metric, count(*) AS value FROM n WHERE u IS NOT NULL GROUP BY day
UNION ALL SELECT day, 'uv', count(DISTINCT u) FROM n WHERE u IS NOT NULL GROUP BY day
"""

INTRADAY_PV_UV_SQL = CLICKS_SQL + """,
t AS (SELECT DISTINCT day, (CAST(floor(ts_ms / 20000.0) AS BIGINT) + 1) * 20000 AS as_of FROM d)
SELECT t.day, make_timestamp(t.as_of * 1000) AS as_of, count(*) AS pv, count(DISTINCT d.uid) AS uv
FROM t JOIN d ON d.day = t.day AND d.ts_ms < t.as_of
GROUP BY t.day, t.as_of
"""

HOURLY_PV_UV_CHANGELOG_SQL = """
WITH r AS (
  SELECT strftime(make_timestamp(CAST(floor(ts_s / 3600) AS BIGINT) * 3600000000), '%Y-%m-%d %H:00:00') AS visit_time,
         row_number() OVER w AS k, count(DISTINCT user_id) OVER (w ROWS UNBOUNDED PRECEDING) AS uv
  FROM user_behavior
  WINDOW w AS (PARTITION BY CAST(floor(ts_s / 3600) AS BIGINT)
               ORDER BY ts_s, user_id, item_id NULLS FIRST, category_id NULLS FIRST, behavior NULLS FIRST)),
p AS (SELECT *, lag(uv) OVER (PARTITION BY visit_time ORDER BY k) AS prev_uv FROM r)
SELECT visit_time, 2 * k - 1 AS seq, true AS is_add, k AS pv, uv FROM p
UNION ALL
SELECT visit_time, 2 * k - 2, false, k - 1, prev_uv FROM p WHERE k > 1
"""

ARRIVAL_TIME_WINDOW_COUNTS_SQL = """
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end, count(*) AS n
FROM (SELECT DISTINCT "partition", "offset", CAST(floor(epoch_ms(ts) / 5000.0) AS BIGINT) * 5000 AS s
      FROM click_messages)
GROUP BY s
"""
