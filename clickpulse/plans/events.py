"""Jobs over login, payment and transfer events, and behaviour sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.time import epoch_ms_to_day, format_epoch_ms
from clickpulse.operators.joins import interval_join, latest_within
from clickpulse.operators.running import adjacent
from clickpulse.operators.sequences import (adjacent_pairs, dense_run_matches, dense_runs, expiring_pairs,
                                            next_event_status, restart_runs)
from clickpulse.session import cut_lineage
from clickpulse.sources.tables import read_table

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def ms_bucket() -> F.Column:
    """The hour of ``ts_ms``: the time bucket for splitting a heavy key's scans."""
    return F.floor(F.col("ts_ms") / F.lit(HOUR_MS))


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login events table."""
    return read_table(spark, data_dir, "login_events")


def epoch_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar day of each login in UTC+8."""
    return logins(spark, data_dir).select("event_id", epoch_ms_to_day(F.col("ts_ms"), "UTC+8").alias("day"))


def format_event_time(spark: SparkSession, data_dir: str, tz: str = "UTC+8") -> DataFrame:
    """Each payment event's time as 'yyyy-MM-dd HH:mm:ss' text at a fixed offset."""
    p = read_table(spark, data_dir, "pay_events", ["event_id", "ts_ms"])
    return p.select("event_id", format_epoch_ms(F.col("ts_ms"), "yyyy-MM-dd HH:mm:ss", tz).alias("text"))


def login_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login events as JSON messages with members isSuccess, timeStamp, userId; nulls omitted."""
    js = F.to_json(F.struct(F.col("outcome").alias("isSuccess"), F.col("ts_ms").alias("timeStamp"),
                            F.col("user_id").alias("userId")))
    return logins(spark, data_dir).select("event_id", js.alias("json"))


def login_first_in_window(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Per user and 5-second window, the login with the earliest time (ties by lowest event id)."""
    l = logins(spark, data_dir)
    end = (F.floor(F.col("ts_ms") / size_ms) + 1) * size_ms
    per = l.groupBy("user_id", end.alias("end")).agg(F.min(F.struct("ts_ms", "event_id", "outcome")).alias("f"))
    return per.select("user_id", F.timestamp_millis("end").alias("window_end"), F.col("f.event_id").alias("event_id"),
                      F.col("f.ts_ms").alias("ts_ms"), F.col("f.outcome").alias("outcome"))


def failure_pairs(l: DataFrame, within_ms: int = 5000) -> DataFrame:
    """Two failed logins in a row by one user, less than ``within_ms`` apart."""
    is_fail = F.col("outcome") == F.lit("fail")
    p = adjacent_pairs(l, ["user_id"], ["ts_ms", "event_id"], ["event_id", "ts_ms", "outcome"], ms_bucket(),
                       is_fail, lambda nx: nx["outcome"] == F.lit("fail"),
                       (F.col("nx.ts_ms") - F.col("ts_ms")) < F.lit(within_ms))
    return p.select("user_id", F.col("event_id").alias("first_event_id"),
                    F.col("nx.event_id").alias("second_event_id"), F.col("ts_ms").alias("first_ts_ms"),
                    F.col("nx.ts_ms").alias("second_ts_ms"))


def login_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for two failed logins in a row by one user less than five seconds apart."""
    return failure_pairs(logins(spark, data_dir))


def risky_logins(l: DataFrame, within_ms: int = 5000) -> DataFrame:
    """Successful logins right after two failed ones less than ``within_ms`` apart; nothing else of the user lies between."""
    order = ["ts_ms", "event_id"]
    l = adjacent(l, ["user_id"], order, ["outcome", "ts_ms"], ms_bucket(), "prev", "before")
    second = (F.col("outcome") == "fail") & (F.col("before.outcome") == "fail") & (F.col("ts_ms") - F.col("before.ts_ms") < within_ms)
    l = adjacent(l.withColumn("second", F.coalesce(second, F.lit(False))), ["user_id"], order, ["second"], ms_bucket(), "prev", "attempt")
    return l.where((F.col("outcome") == "success") & F.col("attempt.second")).select("user_id", "event_id", "ts_ms")


def risky_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments in the 24 hours after a login that succeeded right after rapid failed attempts, with the latest such login."""
    risky = risky_logins(logins(spark, data_dir)).select(
        "user_id", F.col("event_id").alias("login_event_id"), F.col("ts_ms").alias("login_ts_ms"))
    payments = read_table(spark, data_dir, "pay_events").where(F.col("action") == "pay")
    # Few logins are risky, so few users' payments need to be put in order.
    risky = cut_lineage(risky)
    payments = payments.join(risky.select("user_id").distinct(), "user_id", "left_semi")
    found = latest_within(payments, risky, ["user_id"], ["event_id"], "ts_ms", "login_ts_ms", DAY_MS, HOUR_MS, ["login_event_id"])
    return found.where("matches > 0").select(
        F.col("event_id").alias("payment_event_id"), "user_id", F.col("ts_ms").alias("payment_ts_ms"),
        F.col("latest.login_event_id").alias("login_event_id"), F.col("latest.login_ts_ms").alias("login_ts_ms"))


def alert_messages(alerts: DataFrame) -> DataFrame:
    """One printable alert per match: id and message."""
    msg = F.format_string("user %d failed to log in twice within %d ms (events %d, %d)", F.col("user_id"),
                          F.col("second_ts_ms") - F.col("first_ts_ms"), F.col("first_event_id"),
                          F.col("second_event_id"))
    return alerts.select(F.col("user_id").cast("string").alias("id"), msg.alias("message"))


def classify_orders(p: DataFrame, within_ms: int = 600_000) -> DataFrame:
    """Each 'create' classified by the user's very next event: paid, interrupted or timeout."""
    out = next_event_status(p, ["user_id"], ["ts_ms", "event_id"], ["event_id", "ts_ms", "action"], ms_bucket(),
                            F.col("action") == F.lit("create"), lambda nx: nx["action"] == F.lit("pay"),
                            "ts_ms", within_ms)
    return out.select("user_id", F.col("event_id").alias("create_event_id"), F.col("ts_ms").alias("create_ts_ms"),
                      F.col("nx.event_id").alias("follow_event_id"), F.col("nx.ts_ms").alias("follow_ts_ms"),
                      "status")


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order creation with its status from the user's next event within ten minutes."""
    return classify_orders(read_table(spark, data_dir, "pay_events"))


def timed_out_orders(classified: DataFrame) -> DataFrame:
    """Side output: the creations that timed out."""
    return classified.where(F.col("status") == "timeout")


def positive_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers with amount above zero; null, zero and negative ones are skipped."""
    t = read_table(spark, data_dir, "transfers")
    return t.where(F.col("amount") > 0).select("account", "event_id", "ts_ms")


def frequent_transactions(spark: SparkSession, data_dir: str, n: int = 5, span_ms: int = DAY_MS) -> DataFrame:
    """Starts of five or more positive transfers of one account within 24 hours, with run length."""
    r = dense_runs(positive_transfers(spark, data_dir), ["account"], "ts_ms", "event_id", span_ms, n)
    return r.select("account", F.col("event_id").alias("first_event_id"), F.col("ts_ms").alias("first_ts_ms"),
                    "length", (F.col("length") - (n - 1)).alias("matches"))


def frequent_transaction_matches(spark: SparkSession, data_dir: str, n: int = 5, span_ms: int = DAY_MS) -> DataFrame:
    """Every alert of the pattern: a start and the k-th positive transfer from it, k >= 5, within 24 hours."""
    m = dense_run_matches(positive_transfers(spark, data_dir), ["account"], "ts_ms", "event_id", span_ms, n,
                          ["event_id"])
    return m.select("account", F.col("event_id").alias("first_event_id"),
                    F.col("last_event_id").alias("last_event_id"), "length")


def count_window_average(spark: SparkSession, data_dir: str, ttl_ms: int = 10_000) -> DataFrame:
    """Integer average in cents of each successive pair of transfers per account; unpaired rows expire."""
    t = read_table(spark, data_dir, "transfers").where(F.col("amount").isNotNull())
    t = t.withColumn("cents", F.round(F.col("amount") * 100).cast("bigint"))
    p = expiring_pairs(t, ["account"], ["ts_ms", "event_id"], "ts_ms", ttl_ms, ms_bucket(), ["event_id", "cents"])
    return p.select("account", F.col("event_id").alias("first_event_id"),
                    F.col("nx.event_id").alias("second_event_id"),
                    F.expr("(cents + nx.cents) div 2").alias("mean_cents"))


def first_sighting_flags(spark: SparkSession, data_dir: str, ttl_ms: int = DAY_MS) -> DataFrame:
    """Per user, a login counter that restarts a day after the user's previous login."""
    out = restart_runs(logins(spark, data_dir), ["user_id"], ["ts_ms", "event_id"], "ts_ms", ttl_ms, ms_bucket())
    return out.select("event_id", "user_id", "occurrence")


def login_pairs_join(spark: SparkSession, data_dir: str, within_ms: int = 60_000) -> DataFrame:
    """Even- and odd-numbered logins of the same user and outcome at most a minute apart."""
    l = logins(spark, data_dir).where(F.col("outcome").isNotNull())
    even = l.where(F.col("event_id") % 2 == 0).select(F.col("event_id").alias("even_event_id"), "user_id", "outcome",
                                                      F.col("ts_ms").alias("even_ts"))
    odd = l.where(F.col("event_id") % 2 != 0).select(F.col("event_id").alias("odd_event_id"),
                                                     F.col("user_id").alias("o_user"),
                                                     F.col("outcome").alias("o_outcome"),
                                                     F.col("ts_ms").alias("odd_ts"))
    j = interval_join(even, odd, [("user_id", "o_user"), ("outcome", "o_outcome")], "even_ts", "odd_ts", within_ms)
    return j.select("even_event_id", "odd_event_id", "user_id", "outcome")


def repeated_item_views(spark: SparkSession, data_dir: str, item: int = 880001, within_s: int = 600) -> DataFrame:
    """Users who view the item twice in a row within ten minutes; one row per pair of views."""
    ub = read_table(spark, data_dir, "user_behavior")
    hit = (F.col("behavior") == F.lit("pv")) & (F.col("item_id") == F.lit(item))
    # Two such views lie in one cell of time or in two that touch. Only a user's rows in those cells need to be put in order.
    cell = F.floor(F.col("ts_s") / within_s)
    views = ub.where(hit).select("user_id", F.explode(F.array(cell - 1, cell)).alias("_cell"))
    close = views.groupBy("user_id", "_cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    cells = close.select("user_id", F.explode(F.array(F.col("_cell"), F.col("_cell") + 1)).alias("_cell"))
    near = ub.withColumn("_cell", cell).join(cells.hint("shuffle_hash"), ["user_id", "_cell"], "left_semi").drop("_cell")
    p = adjacent_pairs(near, ["user_id"], ["ts_s", "item_id", "category_id", "behavior"],
                       ["ts_s", "item_id", "behavior"], F.floor(F.col("ts_s") / 3600), hit,
                       lambda nx: (nx["behavior"] == F.lit("pv")) & (nx["item_id"] == F.lit(item)),
                       (F.col("nx.ts_s") - F.col("ts_s")) < F.lit(within_s))
    return p.select("user_id", F.col("ts_s").alias("first_ts_s"), F.col("nx.ts_s").alias("second_ts_s"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent oracle.
EPOCH_TO_DAY_SQL = """
SELECT event_id, strftime(make_timestamp((ts_ms + 28800000) * 1000), '%Y-%m-%d') AS day FROM login_events
"""

FORMAT_EVENT_TIME_SQL = """
SELECT event_id, strftime(make_timestamp((ts_ms + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS text FROM pay_events
"""

LOGIN_JSON_ENCODE_SQL = """
SELECT event_id, CASE WHEN outcome IS NULL THEN json_object('timeStamp', ts_ms, 'userId', user_id)
                      ELSE json_object('isSuccess', outcome, 'timeStamp', ts_ms, 'userId', user_id) END::VARCHAR AS json
FROM login_events
"""

LOGIN_FIRST_IN_WINDOW_SQL = """
SELECT user_id, make_timestamp(e * 1000) AS window_end, first(event_id ORDER BY ts_ms, event_id) AS event_id,
       min(ts_ms) AS ts_ms, first(outcome ORDER BY ts_ms, event_id) AS outcome
FROM (SELECT *, (CAST(floor(ts_ms / 5000.0) AS BIGINT) + 1) * 5000 AS e FROM login_events) GROUP BY user_id, e
"""

LOGIN_FAILURE_ALERTS_SQL = """
SELECT user_id, event_id AS first_event_id, n_id AS second_event_id, ts_ms AS first_ts_ms, n_ts AS second_ts_ms
FROM (SELECT *, lead(event_id) OVER w AS n_id, lead(ts_ms) OVER w AS n_ts, lead(outcome) OVER w AS n_out
      FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, event_id))
WHERE outcome = 'fail' AND n_out = 'fail' AND n_ts - ts_ms < 5000
"""

UNPAID_ORDERS_SQL = """
SELECT user_id, event_id AS create_event_id, ts_ms AS create_ts_ms,
       CASE WHEN in_time THEN n_id END AS follow_event_id, CASE WHEN in_time THEN n_ts END AS follow_ts_ms,
       CASE WHEN in_time AND n_act = 'pay' THEN 'paid' WHEN in_time THEN 'interrupted' ELSE 'timeout' END AS status
FROM (SELECT *, coalesce(n_ts - ts_ms < 600000, false) AS in_time
      FROM (SELECT *, lead(event_id) OVER w AS n_id, lead(ts_ms) OVER w AS n_ts, lead(action) OVER w AS n_act
            FROM pay_events WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, event_id)))
WHERE action = 'create'
"""

POSITIVE_TRANSFERS_SQL = """
WITH p AS (SELECT account, event_id, ts_ms, row_number() OVER (PARTITION BY account ORDER BY ts_ms, event_id) AS k
           FROM transfers WHERE amount > 0)
"""

FREQUENT_TRANSACTIONS_SQL = POSITIVE_TRANSFERS_SQL + """
SELECT s.account, s.event_id AS first_event_id, s.ts_ms AS first_ts_ms, count(*) AS length, count(*) - 4 AS matches
FROM p s JOIN p e ON e.account = s.account AND e.k >= s.k AND e.ts_ms - s.ts_ms < 86400000
GROUP BY s.account, s.event_id, s.ts_ms HAVING count(*) >= 5
"""

FREQUENT_TRANSACTION_MATCHES_SQL = POSITIVE_TRANSFERS_SQL + """
SELECT s.account, s.event_id AS first_event_id, e.event_id AS last_event_id, e.k - s.k + 1 AS length
FROM p s JOIN p e ON e.account = s.account AND e.k >= s.k + 4 AND e.ts_ms - s.ts_ms < 86400000
"""

COUNT_WINDOW_AVERAGE_SQL = """
WITH t AS (SELECT account, event_id, ts_ms, CAST(round(amount * 100) AS BIGINT) AS cents,
                  coalesce(ts_ms - lag(ts_ms) OVER w >= 10000, true) AS brk
           FROM transfers WHERE amount IS NOT NULL WINDOW w AS (PARTITION BY account ORDER BY ts_ms, event_id)),
r AS (SELECT *, sum(CAST(brk AS INTEGER)) OVER (PARTITION BY account ORDER BY ts_ms, event_id) AS run FROM t),
q AS (SELECT *, row_number() OVER (PARTITION BY account, run ORDER BY ts_ms, event_id) AS pos,
             lead(event_id) OVER (PARTITION BY account, run ORDER BY ts_ms, event_id) AS n_id,
             lead(cents) OVER (PARTITION BY account, run ORDER BY ts_ms, event_id) AS n_cents FROM r)
SELECT account, event_id AS first_event_id, n_id AS second_event_id,
       CAST(trunc((cents + n_cents) / 2) AS BIGINT) AS mean_cents
FROM q WHERE pos % 2 = 1 AND n_id IS NOT NULL
"""

FIRST_SIGHTING_FLAGS_SQL = """
WITH t AS (SELECT event_id, user_id, ts_ms,
                  coalesce(ts_ms - lag(ts_ms) OVER w >= 86400000, true) AS brk
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, event_id)),
r AS (SELECT *, sum(CAST(brk AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id) AS run FROM t)
SELECT event_id, user_id, row_number() OVER (PARTITION BY user_id, run ORDER BY ts_ms, event_id) AS occurrence FROM r
"""

LOGIN_PAIRS_JOIN_SQL = """
SELECT a.event_id AS even_event_id, b.event_id AS odd_event_id, a.user_id, a.outcome
FROM login_events a JOIN login_events b
  ON a.user_id = b.user_id AND a.outcome = b.outcome AND abs(a.ts_ms - b.ts_ms) <= 60000
WHERE a.event_id % 2 = 0 AND b.event_id % 2 = 1
"""

REPEATED_ITEM_VIEWS_SQL = """
SELECT user_id, ts_s AS first_ts_s, n_ts AS second_ts_s
FROM (SELECT *, lead(ts_s) OVER w AS n_ts, lead(item_id) OVER w AS n_item, lead(behavior) OVER w AS n_beh
      FROM user_behavior
      WINDOW w AS (PARTITION BY user_id ORDER BY ts_s, item_id NULLS FIRST, category_id NULLS FIRST,
                   behavior NULLS FIRST))
WHERE behavior = 'pv' AND item_id = 880001 AND n_beh = 'pv' AND n_item = 880001 AND n_ts - ts_s < 600
"""

RISKY_PAYMENTS_SQL = """
WITH l AS (SELECT *, lag(outcome, 1) OVER w AS o1, lag(outcome, 2) OVER w AS o2, lag(ts_ms, 1) OVER w AS t1, lag(ts_ms, 2) OVER w AS t2
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, event_id)),
r AS (SELECT * FROM l WHERE outcome = 'success' AND o1 = 'fail' AND o2 = 'fail' AND t1 - t2 < 5000)
SELECT p.event_id AS payment_event_id, p.user_id, p.ts_ms AS payment_ts_ms,
       last(r.event_id ORDER BY r.ts_ms, r.event_id) AS login_event_id, max(r.ts_ms) AS login_ts_ms
FROM pay_events p JOIN r ON r.user_id = p.user_id AND p.ts_ms - r.ts_ms BETWEEN 0 AND 86399999
WHERE p.action = 'pay' GROUP BY 1, 2, 3
"""
