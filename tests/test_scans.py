"""Bucketed scans against brute-force models, with tiny buckets so that many boundaries are crossed."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickpulse.operators.running import adjacent, range_count_ahead, running
from clickpulse.operators.sequences import dense_run_matches, dense_runs, expiring_pairs, restart_runs

rows_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 40), st.one_of(st.none(), st.integers(-5, 9))),
    min_size=0, max_size=40)


def frame(spark, rows):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k int, t long, id long, v int")


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, bucket=st.integers(1, 7), split=st.booleans())
def test_running_sum_max_match_model(spark, rows, bucket, split):
    df = frame(spark, rows)
    out = running(df, ["k"], ["t", "id"], {"s": ("sum", F.col("v")), "m": ("max", F.col("v"))},
                  F.floor(F.col("t") / bucket), split=split)
    got = {r["id"]: (r["s"], r["m"]) for r in out.collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted(((t, i, v) for i, (kk, t, v) in enumerate(rows) if kk == k))
        s, m = None, None
        for t, i, v in seq:
            if v is not None:
                s = (s or 0) + v
                m = v if m is None else max(m, v)
            want[i] = (s if s is not None else (0 if seq else None), m)
    for i in want:
        gs, gm = got[i]
        ws, wm = want[i]
        assert (gs or 0) == (ws or 0) and gm == wm


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, bucket=st.integers(1, 7), direction=st.sampled_from(["next", "prev"]),
       split=st.booleans())
def test_adjacent_matches_model(spark, rows, bucket, direction, split):
    df = frame(spark, rows)
    out = adjacent(df, ["k"], ["t", "id"], ["id"], F.floor(F.col("t") / bucket), direction, "nx", split)
    got = {r["id"]: (r["nx"]["id"] if r["nx"] else None) for r in out.collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = [i for t, i in sorted((t, i) for i, (kk, t, _) in enumerate(rows) if kk == k)]
        for pos, i in enumerate(seq):
            j = pos + 1 if direction == "next" else pos - 1
            want[i] = seq[j] if 0 <= j < len(seq) else None
    assert got == want


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, span=st.integers(1, 12), buckets=st.integers(1, 5))
def test_dense_runs_match_model(spark, rows, span, buckets):
    df = frame(spark, rows)
    got = {r["id"]: r["length"] for r in dense_runs(df, ["k"], "t", "id", span, 3, buckets).collect()}
    matches = sorted((r["id"], r["last_id"], r["length"])
                     for r in dense_run_matches(df, ["k"], "t", "id", span, 3, ["id"], buckets).collect())
    want, want_m = {}, []
    for k in {r[0] for r in rows}:
        seq = sorted((t, i) for i, (kk, t, _) in enumerate(rows) if kk == k)
        for p, (t, i) in enumerate(seq):
            ahead = [j for (tt, j) in seq[p:] if tt - t < span]
            if len(ahead) >= 3:
                want[i] = len(ahead)
                want_m += [(i, ahead[n - 1], n) for n in range(3, len(ahead) + 1)]
    assert got == want
    assert matches == sorted(want_m)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, gap=st.integers(1, 10), bucket=st.integers(1, 7), split=st.booleans())
def test_restart_runs_and_pairs_match_model(spark, rows, gap, bucket, split):
    df = frame(spark, rows)
    occ = {r["id"]: r["occurrence"] for r in
           restart_runs(df, ["k"], ["t", "id"], "t", gap, F.floor(F.col("t") / bucket), split=split).collect()}
    pairs = sorted((r["id"], r["nx"]["id"]) for r in
                   expiring_pairs(df, ["k"], ["t", "id"], "t", gap, F.floor(F.col("t") / bucket), ["id"],
                                  split).collect())
    want_occ, want_pairs = {}, []
    for k in {r[0] for r in rows}:
        seq = sorted((t, i) for i, (kk, t, _) in enumerate(rows) if kk == k)
        prev, waiting = None, None
        for t, i in seq:
            want_occ[i] = 1 if prev is None or t - prev[0] >= gap else want_occ[prev[1]] + 1
            if waiting is not None and t - waiting[0] < gap:
                want_pairs.append((waiting[1], i))
                waiting = None
            else:
                waiting = (t, i)
            prev = (t, i)
    assert occ == want_occ
    assert pairs == sorted(want_pairs)


def test_range_count_spans_many_buckets(spark):
    df = frame(spark, [(0, t, 1) for t in (0, 4, 9, 10, 10, 25)])
    got = {r["id"]: (r["_pos"], r["ahead"]) for r in range_count_ahead(df, ["k"], "t", "id", 10, 2).collect()}
    assert got == {0: (1, 3), 1: (2, 4), 2: (3, 3), 3: (4, 2), 4: (5, 1), 5: (6, 1)}


def test_running_on_one_hot_key_spreads_over_buckets(spark):
    rnd = random.Random(3)
    data = [(0, rnd.randint(0, 10_000), i, 1) for i in range(2000)]
    df = spark.createDataFrame(data, "k int, t long, id long, v int")
    out = running(df, ["k"], ["t", "id"], {"n": ("sum", F.col("v"))}, F.floor(F.col("t") / 100), split=True)
    ranks = sorted(r["n"] for r in out.collect())
    assert ranks == list(range(1, 2001))
