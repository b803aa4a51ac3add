"""Customer jobs and their operators on small made-up tables with hand-written results."""

from clickpulse.operators import islands, joins, pairs, ranking
from clickpulse.plans import customers, events, logs
from tests.conftest import order, result

DAY = 86_400


def test_orders_are_credited_to_the_latest_view_of_the_day_before(spark, shop):
    views = [(1, 5, 9, "pv", 1000), (1, 5, 9, "pv", 2000), (1, 5, 9, "pv", 2000), (1, 5, 9, "PV", 2500), (1, 5, 9, "buy", 2600), (1, 6, 9, "pv", 2700),
             (2, 5, 9, "pv", 2800), (1, 5, 9, "pv", 200_000), (7, 7, 1, "pv", 2**60)]
    at = '{{"userId": {}, "itemId": {}, "timeStamp": {}}}'
    orders = [order(1, at.format(1, 5, 2_000_000)), order(1, at.format(1, 5, 2_000_000)), order(2, at.format(1, 5, 1_999_999)),
              order(3, at.format(1, 5, (1000 + DAY) * 1000)), order(4, at.format(1, 5, (1000 + DAY) * 1000 - 1)), order(5, at.format(1, 5, 999_999)),
              order(6, at.format('"2"', '"5"', 2_800_001)), order(7, at.format(3, 5, 5)), order(8, "x"), order(9, at.format(1, "null", 5)),
              order(10, at.format(7, 7, -(2**63))), order(1, at.format(2, 6, 9), partition=1)]
    got = result(customers.order_attribution(spark, shop(user_behavior=views, order_messages=orders)))
    assert got == sorted([
        (0, 1, 1, 5, 2_000_000, 3, 2000, 0), (0, 2, 1, 5, 1_999_999, 1, 1000, 999_999), (0, 3, 1, 5, 87_400_000, 2, 2000, 85_400_000),
        (0, 4, 1, 5, 87_399_999, 3, 2000, 85_399_999), (0, 5, 1, 5, 999_999, 0, None, None), (0, 6, 2, 5, 2_800_001, 1, 2800, 1),
        (0, 7, 3, 5, 5, 0, None, None), (0, 10, 7, 7, -(2**63), 0, None, None), (1, 1, 2, 6, 9, 0, None, None)], key=repr)


def test_equal_times_prefer_the_later_payload(spark):
    left = spark.createDataFrame([(1, "k", 10)], "id long, k string, t long")
    right = spark.createDataFrame([("k", 10, 3), ("k", 10, 7), ("k", 4, 9), ("j", 10, 8)], "k string, u long, p long")
    row = joins.latest_within(left, right, ["k"], ["id"], "t", "u", 5, 2, ["p"]).first()
    assert (row["matches"], tuple(row["latest"])) == (2, (10, 7))
    assert joins.latest_within(left.limit(0), right, ["k"], ["id"], "t", "u", 5, 2).count() == 0


def test_sessions_end_after_the_gap_and_cross_buckets(spark):
    rows = [("a", t, i) for t, i in [(-5, 1), (0, 1), (1799, 2), (3598, 1), (5398, 1), (5398, 1), (7197, 3), (7198, 4)]] + [("b", 0, 1)]
    df = spark.createDataFrame(rows, "k string, t long, i long")
    got = result(islands.sessions(df, ["k"], "t", 1800, {"n": df["i"] > 0, "ones": df["i"] == 1}, {"items": "i"}))
    assert got == [("a", -5, 3598, 4, 3, 2), ("a", 5398, 7198, 4, 2, 3), ("b", 0, 0, 1, 1, 1)]


def test_sessions_shuffle_rows_once_before_they_are_added_up(spark):
    rows = [("a", 0, 1), ("a", 0, 1), ("a", 5, None), ("a", 1800, 1), ("a", None, 1), (None, 0, 1), ("b", 7, None)]
    df = spark.createDataFrame(rows, "k string, t long, i long")
    found = islands.sessions(df, ["k"], "t", 1800, {"n": df["t"] >= 0, "ones": df["i"] == 1}, {"items": "i"})
    # Two for the buckets, two for the join with the rows, two to count the different values.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 6
    assert result(found) == [("a", 0, 1800, 4, 3, 1), ("b", 7, 7, 1, 0, 0)]


def test_offset_runs_join_across_blocks(spark):
    offsets = [-3, -2, -1, 0, 1, 2, 3, 4, 4, 4, 7, 8, 12]
    df = spark.createDataFrame([("t", o) for o in offsets] + [("u", 5)], "k string, o long")
    assert result(islands.offset_runs(df, ["k"], "o", block_bits=2)) == [("t", -3, 4, 0, 2), ("t", 12, 12, 3, 0), ("t", 7, 8, 2, 0), ("u", 5, 5, 0, 0)]


def test_lost_and_repeated_records_of_both_topics(spark, shop):
    clicks = [("log_user_action", p, o, None, None, None) for p, o in [(0, 65_534), (0, 65_535), (0, 65_536), (0, 65_536), (0, 65_539), (1, 1)]]
    got = result(logs.topic_loss_report(spark, shop(click_messages=clicks, order_messages=[order(8, None), order(9, "{}")])))
    assert got == [("log_user_action", 0, 65_534, 65_536, 0, 1), ("log_user_action", 0, 65_539, 65_539, 2, 0),
                   ("log_user_action", 1, 1, 1, 0, 0), ("order_detail", 0, 8, 9, 0, 0)]


def test_rank_scores_use_strictly_lower_rows(spark):
    df = spark.createDataFrame([(v, float(v)) for v in [1, 2, 2, 2, 3, 4, 5, 6, 7, 1000]] + [(None, 0.0)], "v long, x double")
    # Of ten rows, 0, 1, 4, 5, ... have a lower value.
    scores = {1: 1, 2: 1, 3: 3, 4: 3, 5: 4, 6: 4, 7: 5, 1000: 5, None: None}
    for ranges in (2, 256):
        assert {r["v"]: r["score"] for r in ranking.score_by_rank(df, df, "v", 5, "score", ranges).collect()} == scores


def test_customer_scores_treat_equal_totals_alike(spark, shop):
    buy = '{{"userId": {}, "price": {}, "timeStamp": {}}}'
    orders = [order(i, buy.format(*o)) for i, o in enumerate([(1, 0.1, 5), (1, 0.2, 7), (2, '"0.3"', 7), (3, -1, 9), (4, 1e20, 1), (5, 0, 2)])]
    got = result(customers.customer_rfm(spark, shop(order_messages=[*orders, orders[0]])))
    assert got == [(1, 7, 2, 0.3, 3, 5, 3), (2, 7, 1, 0.3, 3, 1, 3), (3, 9, 1, -1.0, 5, 1, 1), (4, 1, 1, 1e20, 1, 1, 5), (5, 2, 1, 0.0, 2, 1, 2)]


def test_retention_counts_days_at_eight_hours_east(spark, shop):
    midnight = 16 * 3600
    rows = [(1, 1, 1, "pv", midnight - 1), (1, 1, 1, None, midnight), (1, 1, 1, "pv", midnight + 5), (2, 1, 1, "pv", 0), (3, 1, 1, "pv", midnight + 2 * DAY)]
    got = result(customers.visitor_retention(spark, shop(user_behavior=rows)))
    assert got == [("1970-01-01", 0, 2, 2, 1.0), ("1970-01-01", 1, 1, 2, 0.5), ("1970-01-04", 0, 1, 1, 1.0)]


def test_common_buyers_and_lift(spark, shop):
    bought = [(1, 10), (1, 10), (1, 20), (2, 10), (2, 20), (3, 10), (4, 30), (1, None)]
    rows = [(u, 1, c, "buy", 0) for u, c in bought] + [(3, 1, 20, "cart", 0)]
    assert result(customers.category_affinity(spark, shop(user_behavior=rows))) == [(10, 20, 3, 2, 2, 4 * 2 / 6)]


def test_very_active_keys_are_dealt_over_tasks(spark):
    rows = [(k, v) for k in range(3) for v in range(40 if k else 5)]
    got = pairs.common_keys(spark.createDataFrame([*rows, (None, 1), (1, None)], "k int, v int"), "k", "v", per_task=7).collect()
    assert {(r["a"], r["b"]): r["both"] for r in got} == {(a, b): 3 if b < 5 else 2 for a in range(40) for b in range(a + 1, 40)}


def test_payments_after_a_guessed_password(spark, shop):
    logins = [(1, 1, "fail", 0), (2, 1, "fail", 4999), (3, 1, "success", 90_000), (4, 1, "success", 95_000),
              (5, 2, "fail", 0), (6, 2, "fail", 5000), (7, 2, "success", 5001), (8, 3, "fail", 0), (9, 3, None, 1), (10, 3, "fail", 2), (11, 3, "success", 3),
              (12, 4, "fail", 7), (13, 4, "fail", 7), (14, 4, "success", 7), (15, 4, "fail", 8), (16, 4, "fail", 9), (17, 4, "success", 10)]
    day = DAY * 1000
    pays = [(1, 1, "pay", 90_000), (2, 1, "pay", 89_999), (3, 1, "pay", 90_000 + day), (4, 1, "pay", 89_999 + day), (5, 1, "create", 90_001),
            (6, 2, "pay", 6000), (7, 3, "pay", 6000), (8, 4, "pay", 9), (9, 4, "pay", 10)]
    got = result(events.risky_payments(spark, shop(login_events=logins, pay_events=pays)))
    assert got == [(1, 1, 90_000, 3, 90_000), (4, 1, 89_999 + day, 3, 90_000), (8, 4, 9, 14, 7), (9, 4, 10, 17, 10)]
