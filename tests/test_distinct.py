"""Approximate distinct counts stay within their error bounds; exact methods agree."""

from pyspark.sql import functions as F

from clickpulse.operators.distinct import (bitmap_count, bitmap_sets, bloom_first_sightings, bloom_size,
                                           hll_estimate, hll_sketches)
from clickpulse.plans import behavior, traffic
from tests.oracle import duck


def test_hll_within_bounds(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        exact = dict(duck(d).execute(
            "SELECT item_id, count(DISTINCT user_id) FROM user_behavior GROUP BY 1").fetchall())
        got = {r["item_id"]: r["estimate"] for r in behavior.distinct_item_users_hll(spark, d).collect()}
        assert set(got) == set(exact)
        for k, e in exact.items():
            assert abs(got[k] - e) <= max(2, 0.03 * e)


def test_hll_sketches_merge(spark, small_dir):
    ub = behavior.behavior(spark, small_dir, ["user_id", "item_id", "ts_s"])
    halves = hll_sketches(ub.where("ts_s % 2 = 0"), [], "user_id").unionByName(
        hll_sketches(ub.where("ts_s % 2 = 1"), [], "user_id"))
    merged = hll_estimate(halves, []).collect()[0]["estimate"]
    exact = ub.select("user_id").distinct().count()
    assert abs(merged - exact) <= max(2, 0.03 * exact)


def test_bloom_never_overcounts(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        exact = dict(duck(d).execute("SELECT category_id, count(DISTINCT user_id) FROM user_behavior "
                                     "WHERE category_id IS NOT NULL GROUP BY 1").fetchall())
        got = {r["category_id"]: r["n"] for r in behavior.distinct_category_users_bloom(spark, d).collect()}
        assert set(got) == set(exact)
        for k, e in exact.items():
            assert e * 0.97 <= got[k] <= e


def test_tiny_bloom_filter_undercounts(spark):
    df = spark.createDataFrame([(1, i) for i in range(200)], "k int, v long")
    got = bloom_first_sightings(df, ["k"], "v", capacity=10, fpp=0.5, block_bits=64).collect()[0]["n"]
    assert 0 < got < 200
    assert bloom_size(10_000_000, 0.03) == (72984408, 5)


def test_full_bloom_filter_keeps_its_error_bound(spark):
    df = spark.range(60_000).selectExpr("id % 2 AS k", "id div 3 AS v")
    got = {r["k"]: r["n"] for r in bloom_first_sightings(df, ["k"], "v", capacity=20_000, fpp=0.03).collect()}
    assert all(0.97 * 20_000 <= n < 20_000 for n in got.values()) and len(got) == 2


def test_bloom_count_shuffles_each_value_once(spark):
    df = spark.range(10).selectExpr("id % 2 AS k", "id AS v")
    plan = bloom_first_sightings(df, ["k"], "v")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_bitmaps_merge_exactly(spark):
    ids = [-70000, -5, 0, 1, 32768, 32769, 10**12, 10**12, 5, 5]
    df = spark.createDataFrame([(i % 2, v) for i, v in enumerate(ids)], "part int, v long")
    a = bitmap_sets(df.where("part = 0"), [], "v")
    b = bitmap_sets(df.where("part = 1"), [], "v")
    assert bitmap_count(a.unionByName(b), []).collect()[0]["n"] == len(set(ids))


def test_approx_daily_uv_bounds(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        exact = {r["day"]: r["value"] for r in traffic.daily_pv_uv(spark, d).where("metric = 'uv'").collect()}
        got = {r["day"]: r["uv_estimate"] for r in traffic.approx_daily_uv(spark, d).collect()}
        assert set(got) == set(exact)
        for k, e in exact.items():
            assert abs(got[k] - e) <= max(2, 0.03 * e)


def test_bloom_blocks_are_worked_out_without_a_row_per_bit(spark):
    df = spark.range(5_000).selectExpr("id % 3 AS k", "id div 2 AS v")
    counts = bloom_first_sightings(df, ["k"], "v")
    assert "Generate" not in counts._jdf.queryExecution().executedPlan().toString()
    exact = {r["k"]: r["n"] for r in df.groupBy("k").agg(F.count_distinct("v").alias("n")).collect()}
    assert all(0.97 * exact[r["k"]] <= r["n"] <= exact[r["k"]] for r in counts.collect())
