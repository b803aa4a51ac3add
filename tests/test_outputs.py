"""Side outputs, quarantine tables, routed folders and fail policies."""

import os

import pytest
from pyspark.sql import functions as F
from clickpulse.operators.routing import side_output, write_routes
from clickpulse.plans import behavior, events, logs


def test_routes_are_written_to_their_own_folders(spark, small_dir, tmp_path):
    routed = behavior.behavior_side_output(spark, small_dir)
    path = str(tmp_path / "routes")
    write_routes(routed, path)
    folders = sorted(d for d in os.listdir(path) if d.startswith("route="))
    assert folders == sorted(f"route={r}" for r in {r["route"] for r in routed.select("route").distinct().collect()})
    assert spark.read.parquet(path).count() == routed.count()


def test_side_output_first_rule_wins(spark):
    df = spark.createDataFrame([(1,), (5,), (50,)], "v int")
    out = side_output(df, [("small", F.col("v") < 10), ("tiny", F.col("v") < 2)], "big")
    assert [r["route"] for r in out.orderBy("v").collect()] == ["small", "small", "big"]


def test_view_line_quarantine_keeps_raw_line_and_reason(spark, odd_dir, tmp_path):
    path = str(tmp_path / "quarantine")
    logs.quarantine_view_lines(spark, odd_dir, path)
    bad = spark.read.parquet(path)
    parsed = logs.view_line_parsing(spark, odd_dir)
    assert bad.count() == parsed.where("error IS NOT NULL").count()
    assert set(r["error"] for r in bad.select("error").distinct().collect()) <= {"fields", "number"}


def test_word_count_over_text_files(spark, small_dir, tmp_path):
    path = str(tmp_path / "text")
    logs.text_lines(spark, small_dir).where("line IS NOT NULL").select(F.col("line").alias("value")).write.text(path)
    got = sorted(map(tuple, logs.word_count_files(spark, path).collect()))
    assert got == sorted(map(tuple, logs.word_count(spark, small_dir).collect()))


def test_alert_messages_and_timeouts(spark, small_dir):
    alerts = events.login_failure_alerts(spark, small_dir)
    msgs = events.alert_messages(alerts).collect()
    assert len(msgs) == alerts.count() and all("failed to log in twice" in m["message"] for m in msgs)
    classified = events.unpaid_orders(spark, small_dir)
    timeouts = events.timed_out_orders(classified)
    assert timeouts.count() == classified.where("status = 'timeout'").count()


def test_clean_clicks_written_with_counts(spark, small_dir, tmp_path):
    counts = logs.write_clean_clicks(spark, small_dir, str(tmp_path / "clean"))
    assert counts["kept"] == logs.click_log_cleaning(spark, small_dir).count()
    assert counts["read"] == counts["kept"] + counts["dropped"]
