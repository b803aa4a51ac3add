"""Small literal cases for the operators, including exact boundaries and ties.

All rows here are made up for the tests.
"""

from pyspark.sql import functions as F

from clickpulse.operators.distinct import bloom_first_sightings, exact_distinct_bitmap, hll_estimate, hll_sketches
from clickpulse.operators.joins import prefix_with_list
from clickpulse.operators.ranking import top_n
from clickpulse.operators.running import running
from clickpulse.operators.sequences import (adjacent_pairs, dense_run_matches, dense_runs, expiring_pairs,
                                            next_event_status)
from clickpulse.operators.windows import count, first_by, sliding_window_agg, tumbling_window_agg
from clickpulse.plans.logs import count_words


def test_running_sum_per_key(spark):
    rows = [(0, i, v) for i, v in enumerate([0, 1, 2, 3])] + [(1, i, v) for i, v in enumerate([5, 9, 11, 13])]
    df = spark.createDataFrame(rows, "k int, seq long, v long")
    out = running(df, ["k"], ["seq"], {"t": ("sum", F.col("v"))}, F.col("seq"))
    got = {(r["k"], r["seq"]): r["t"] for r in out.collect()}
    assert [got[(0, i)] for i in range(4)] == [0, 1, 3, 6]
    assert [got[(1, i)] for i in range(4)] == [5, 14, 25, 38]


def test_running_max_keeps_first_fields_and_max_by_takes_whole_row(spark):
    df = spark.createDataFrame([(0, 1, 0, 0), (0, 1, 1, 1), (0, 2, 2, 2), (0, 1, 3, 3)], "k int, a int, v int, seq long")
    out = running(df, ["k"], ["seq"], {
        "m": ("max", F.col("v")),
        "first": ("min", F.struct(F.col("seq"), F.col("a"))),
        "best": ("max", F.struct(F.col("v").alias("v"), (-F.col("seq")).alias("ns"), F.col("a").alias("a"))),
    }, F.col("seq"))
    rows = {r["seq"]: r for r in out.collect()}
    assert (rows[2]["first"]["a"], rows[2]["m"]) == (1, 2)
    assert (rows[2]["best"]["a"], rows[2]["best"]["v"]) == (2, 2)


def test_min_by_latest_wins_ties(spark):
    df = spark.createDataFrame([("p", "c1", 1000.0, 0), ("p", "c2", 800.0, 1), ("p", "c3", 800.0, 2)],
                               "province string, city string, money double, seq long")
    best = F.struct(F.col("money").alias("m"), (-F.col("seq")).alias("ns"), F.col("city").alias("city"))
    out = running(df, ["province"], ["seq"], {"b": ("min", best)}, F.col("seq"))
    assert {r["seq"]: r["b"]["city"] for r in out.collect()} == {0: "c1", 1: "c2", 2: "c3"}


def test_word_count_lines(spark):
    df = spark.createDataFrame([("hello world",), ("hello stream",), ("hello spark",)], "line string")
    got = {r["word"]: r["n"] for r in count_words(df).collect()}
    assert got == {"hello": 3, "world": 1, "stream": 1, "spark": 1}


def test_repeated_searches_overlap(spark):
    rows = [("u1", "item", n) for n in (1, 2, 3, 5)] + [("u2", "item", n) for n in (1, 2, 3)]
    df = spark.createDataFrame(rows, "user string, item string, n long")
    p = adjacent_pairs(df, ["user"], ["n"], ["n", "item"], F.lit(0), F.col("item") == "item",
                       lambda nx: nx["item"] == "item")
    assert sorted((r["user"], r["nx"]["n"]) for r in p.collect()) == [
        ("u1", 2), ("u1", 3), ("u1", 5), ("u2", 2), ("u2", 3)]


def test_failure_pairs_exact_gap_does_not_match(spark):
    rows = [(1, 1, "fail", 0), (2, 1, "success", 1000), (3, 2, "fail", 0), (4, 2, "fail", 1000), (5, 2, "fail", 2000),
            (6, 3, "fail", 0), (7, 3, "fail", 5000), (8, 4, "fail", 0), (9, 4, "fail", 0)]
    df = spark.createDataFrame(rows, "event_id long, user_id long, outcome string, ts_ms long")
    p = adjacent_pairs(df, ["user_id"], ["ts_ms", "event_id"], ["event_id", "ts_ms", "outcome"],
                       F.floor(F.col("ts_ms") / 1000), F.col("outcome") == "fail", lambda nx: nx["outcome"] == "fail",
                       (F.col("nx.ts_ms") - F.col("ts_ms")) < 5000)
    assert sorted((r["event_id"], r["nx"]["event_id"]) for r in p.collect()) == [(3, 4), (4, 5), (8, 9)]


def test_order_status_paid_timeout_interrupted(spark):
    rows = [(1, 1, "create", 0), (2, 1, "pay", 1000), (3, 2, "create", 0), (4, 2, "pay", 600_000),
            (5, 3, "create", 0), (6, 4, "create", 0), (7, 4, "create", 10), (8, 4, "pay", 20), (9, 5, "create", 0),
            (10, 5, None, 5)]
    df = spark.createDataFrame(rows, "event_id long, user_id long, action string, ts_ms long")
    out = next_event_status(df, ["user_id"], ["ts_ms", "event_id"], ["event_id", "ts_ms", "action"], F.lit(0),
                            F.col("action") == "create", lambda nx: nx["action"] == "pay", "ts_ms", 600_000)
    got = {r["event_id"]: r["status"] for r in out.collect()}
    assert got == {1: "paid", 3: "timeout", 5: "timeout", 6: "interrupted", 7: "paid", 9: "interrupted"}


def test_six_qualifying_transfers_give_three_matches(spark):
    rows = [("a", i, i * 1000) for i in range(6)] + [("b", 10, 0)]
    df = spark.createDataFrame(rows, "account string, event_id long, ts_ms long")
    starts = {r["event_id"]: r["length"] for r in dense_runs(df, ["account"], "ts_ms", "event_id", 86_400_000, 5).collect()}
    assert starts == {0: 6, 1: 5}
    m = dense_run_matches(df, ["account"], "ts_ms", "event_id", 86_400_000, 5, ["event_id"]).collect()
    assert sorted((r["event_id"], r["last_event_id"]) for r in m) == [(0, 4), (0, 5), (1, 5)]


def test_pairs_expire_after_ten_seconds(spark):
    rows = [("k", i, t, c) for i, (t, c) in enumerate([(0, 3), (1000, 5), (2000, 7), (30_000, 5), (31_000, 2)])]
    df = spark.createDataFrame(rows, "account string, event_id long, ts_ms long, cents long")
    p = expiring_pairs(df, ["account"], ["ts_ms", "event_id"], "ts_ms", 10_000, F.lit(0), ["event_id", "cents"])
    got = sorted((r["event_id"], (r["cents"] + r["nx"]["cents"]) // 2) for r in p.collect())
    assert got == [(0, 4), (3, 3)]


def test_tumbling_first_row_per_window(spark):
    rows = [("k", 1588659181000 + i * 1000) for i in range(5)]
    df = spark.createDataFrame(rows, "key string, ts_ms long")
    out = tumbling_window_agg(df, F.col("ts_ms"), 5000, ["key"], {"f": first_by([F.col("ts_ms")], [F.col("ts_ms").alias("t")])})
    got = sorted((r["window_start_ms"], r["f"]["t"]) for r in out.collect())
    assert got == [(1588659180000, 1588659181000), (1588659185000, 1588659185000)]


def test_sliding_counts_cover_every_window(spark):
    df = spark.createDataFrame([("p", 4000)], "product string, ts_ms long")
    out = sliding_window_agg(df, F.col("ts_ms"), 6000, 3000, ["product"], {"n": count()})
    assert sorted((r["window_end_ms"], r["n"]) for r in out.collect()) == [(6000, 1), (9000, 1)]


def test_prefix_with_sorted_list(spark):
    lines = spark.createDataFrame([(1, "Linea"), (2, None)], "id long, line string")
    items = spark.createDataFrame([("Test2",), ("Test1",), ("Test3",), ("Test1",)], "name string")
    got = {r["id"]: r["text"] for r in prefix_with_list(lines, "line", items, "name").collect()}
    assert got == {1: "[Test1, Test2, Test3] : Linea", 2: None}


def test_operators_accept_empty_input(spark):
    empty = spark.createDataFrame([], "k string, t long, id long, v long")
    assert running(empty, ["k"], ["t", "id"], {"s": ("sum", F.col("v"))}, F.col("t")).count() == 0
    assert running(empty, ["k"], ["t", "id"], {"s": ("sum", F.col("v"))}, F.col("t"), split=True).count() == 0
    assert dense_runs(empty, ["k"], "t", "id", 10, 5).count() == 0
    assert sliding_window_agg(empty, F.col("t"), 6000, 3000, ["k"], {"n": count()}).count() == 0
    assert top_n(empty, ["k"], [F.col("v").desc()], 3).count() == 0
    assert exact_distinct_bitmap(empty, ["k"], "v").count() == 0
    assert hll_estimate(hll_sketches(empty, ["k"], "v"), ["k"]).count() == 0
    assert bloom_first_sightings(empty, ["k"], "v").count() == 0
