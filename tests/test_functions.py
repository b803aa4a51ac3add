"""Column expressions and text jobs against plain-Python models and literal cases."""

import base64
import binascii
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickpulse.functions.json import as_double, as_epoch, as_long, as_string, with_object
from clickpulse.functions.text import contains_flag, is_not_blank
from clickpulse.functions.time import epoch_ms_to_day, format_epoch_ms, reformat_datetime_text
from clickpulse.plans import logs
from clickpulse.plans import sql as sql_plans

B64 = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")


def valid_b64(s):
    if any(c not in B64 and c != "=" for c in s):
        return None
    body = s.rstrip("=")
    if "=" in body or len(s) - len(body) > 2:
        return None
    if "=" in s and len(s) % 4:
        return None
    if len(body) % 4 == 1:
        return None
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except binascii.Error:
        return None


def looks_b64(s):
    return s is not None and len(s) > 0 and len(s) % 4 == 0 and all(c in B64 or c == "=" for c in s)


def payload_rows(data_dir):
    t = pq.read_table(os.path.join(data_dir, "payloads.parquet"), columns=["payload_id", "payload"])
    return list(zip(t.column("payload_id").to_pylist(), t.column("payload").to_pylist()))


def test_decode_payloads_matches_python(spark, odd_dir, small_dir):
    for d in (small_dir, odd_dir):
        got = {r["payload_id"]: (r["is_base64"], r["text"]) for r in logs.decode_payloads(spark, d).collect()}
        for pid, p in payload_rows(d):
            raw = valid_b64(p) if p is not None else None
            text = raw.decode("utf-8", "replace") if raw is not None else p
            assert got[pid] == (looks_b64(p), text), p


def test_extract_printable_matches_python(spark, odd_dir, small_dir):
    for d in (small_dir, odd_dir):
        got = {r["payload_id"]: r["text"] for r in logs.extract_printable_payloads(spark, d).collect()}
        for pid, p in payload_rows(d):
            if looks_b64(p):
                raw = valid_b64(p)
                want = "" if raw is None else "".join(c for c in raw.decode("utf-8", "replace") if " " <= c <= "~")
            else:
                want = p
            assert got[pid] == want, p


def test_encode_round_trip(spark, odd_dir):
    for r in logs.encode_payloads(spark, odd_dir).join(logs.text_lines(spark, odd_dir), "line_id").collect():
        if r["line"] is None:
            assert r["payload"] is None
        else:
            assert "\n" not in r["payload"]
            assert base64.b64decode(r["payload"]).decode("utf-8") == r["line"]


def test_normalize_text_matches_python(spark, odd_dir):
    got = logs.normalize_text(spark, odd_dir).join(logs.text_lines(spark, odd_dir), "line_id").collect()
    assert got
    for r in got:
        line = r["line"]
        if line is None:
            assert r["upper"] is None and r["tagged"] is None and r["tokens"] is None
            continue
        up = line.upper()
        assert r["upper"] == up
        assert r["tagged"] == up + "--##bigdata##"
        assert r["tokens"] == [t for t in re.split(r"[ \t\n\x0b\x0c\r]+", up) if t]


def test_contains_flag_literals(spark):
    df = spark.createDataFrame([("123456",), ("123",), (None,)], "s string")
    assert [r[0] for r in df.select(contains_flag(F.col("s"), "45")).collect()] == [1, 0, -1]


def test_blank_lines_use_unicode_white_space(spark):
    # Made-up lines: tab, no-break space and ideographic space only, then real text.
    df = spark.createDataFrame([("\t 　",), ("",), (None,), (" a ",), ("​",)], "s string")
    assert [r[0] for r in df.select(is_not_blank(F.col("s"))).collect()] == [False, False, False, True, True]


def test_day_boundary_at_utc8_midnight(spark):
    before, at = 1772467199999, 1772467200000  # 2026-03-02 15:59:59.999 and 16:00:00 UTC
    df = spark.createDataFrame([(before,), (at,)], "ms long")
    days = [r[0] for r in df.select(epoch_ms_to_day(F.col("ms"), "UTC+8")).collect()]
    assert days == ["2026-03-02", "2026-03-03"]
    text = [r[0] for r in df.select(format_epoch_ms(F.col("ms"), tz="UTC+8")).collect()]
    assert text == ["2026-03-02 23:59:59", "2026-03-03 00:00:00"]


# Made-up fields, as numbers, as text and as something else.
def test_json_fields_keep_their_types(spark):
    expected = {"12": (None, 12, 12.0, 12), '"12"': ("12", 12, 12.0, 12), '" 12"': (" 12", None, None, None), "1.5": (None, None, 1.5, None),
              '"-3"': ("-3", -3, -3.0, None), "-3": (None, -3, -3.0, -3), "1e3": (None, 1000, 1000.0, 1000), '"1.7e3"': ("1.7e3", 1700, 1700.0, None),
              "7.0": (None, 7, 7.0, 7), "1.00000001": (None, None, 1.00000001, None), '"x"': ("x", None, None, None), '""': ("", None, None, None),
              "null": (None,) * 4, "true": (None,) * 4, '{"a": 1}': (None,) * 4, "[1]": (None,) * 4, "1e400": (None,) * 4,
              "9007199254740993": (None, 9007199254740993, 9007199254740992.0, 9007199254740993), '"99999999999999999999"': ("99999999999999999999", None, 1e20, None)}
    df = with_object(spark.createDataFrame([(f'{{"f": {t}}}',) for t in expected], "t string"), F.col("t"), ["f"])
    read = df.select("t", *[f(F.col("json.f")) for f in (as_string, as_long, as_double, as_epoch)])
    assert {r[0][6:-1]: tuple(r)[1:] for r in read.collect()} == expected


# Made-up records, most of them deliberately malformed.
def test_only_whole_json_objects_are_parsed(spark):
    texts = ['{"a": "x", "b": 1}', "{'a': 'x'}", '{"a": "x"} y', '{"a": "x"}{}', '{"a": "x"}, {"a": "y"}', '{"a": "x"', "[1]", "5", "null", "", None,
             '{"a": "x"}]', '{"a": "x"}], [{"a": "y"}', '{"a": NaN}', '{"a": "x",}', ' {"b": "y"} ', "{}"]
    parsed = with_object(spark.createDataFrame([(t,) for t in texts], "t string"), F.col("t"), ["a", "b"])
    got = parsed.select(F.col("json").isNotNull(), as_string(F.col("json.a")), as_string(F.col("json.b"))).collect()
    assert [tuple(r) for r in got] == [(True, "x", None), *[(False, None, None)] * 14, (True, None, "y"), (True, None, None)]


def test_reformat_datetime_text(spark):
    df = spark.createDataFrame([("2026-03-02 23:59:59",), ("2026-13-02 00:00:00",), (None,)], "s string")
    got = [r[0] for r in df.select(reformat_datetime_text(F.col("s"), "yyyyMMdd HH:mm")).collect()]
    assert got == ["20260302 23:59", None, None]


def test_sql_views_and_functions(spark, small_dir):
    summary = sql_plans.sql_over_views(spark, small_dir)
    assert summary.agg(F.sum("orders")).first()[0] > 0
    helpers = sql_plans.sql_functions(spark, small_dir)
    assert helpers.where("round_trip = false").count() == 0
    assert {r["source"] for r in helpers.select("source").distinct().collect()} == {"line", "payload"}
    streamed = sql_plans.sql_over(spark, "SELECT behavior, count(*) AS n FROM behavior_events GROUP BY behavior",
                                  sql_plans.shop_views(spark, small_dir, streaming=True))
    assert streamed.isStreaming
