"""Log jobs: text lines, captured payloads, product-view lines and raw click messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.codec import base64_encode, decode_or_pass, looks_base64, printable_payload, utf8_text
from clickpulse.functions.json import as_epoch, as_string, with_object
from clickpulse.functions.time import calendar_ms, epoch_ms_to_day
from clickpulse.functions.text import (ASCII_WHITESPACE, contains_flag as flag_expr, is_not_blank,
                                       split_nonempty, words)
from clickpulse.operators.audits import ascending_violations, bounded_lateness, marker_progress
from clickpulse.operators.joins import prefix_with_list
from clickpulse.operators.islands import offset_runs
from clickpulse.operators.metrics import observe_counts, observe_named
from clickpulse.operators.running import running
from clickpulse.operators.windows import count, sliding_window_agg
from clickpulse.session import cut_lineage, scratch_path
from clickpulse.sinks.stores import kv_set, read_folder_store
from clickpulse.sources.lines import parse_view_lines, read_text
from clickpulse.sources.messages import CLICK_FIELDS, decode_envelope
from clickpulse.sources.tables import read_table

HOUR_MS = 3_600_000


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines table."""
    return read_table(spark, data_dir, "text_lines")


# ---- words -------------------------------------------------------------------------------------

def count_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lower-case, split on non-word characters, total occurrences per word."""
    w = lines.select(F.explode(words(F.col(line_col), lower=True)).alias("word"))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch word count over the text lines."""
    return count_words(text_lines(spark, data_dir))


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Batch word count over a folder of text files, read line by line."""
    return count_words(read_text(spark, path), "value")


def tokenize(lines: DataFrame, key: str = "line_id", line_col: str = "line", lower: bool = False) -> DataFrame:
    """One row per non-empty token with its 0-based position among the line's tokens."""
    return lines.select(key, *[c for c in lines.columns if c not in (key, line_col)],
                        F.posexplode(words(F.col(line_col), lower=lower)).alias("pos", "word"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines split into words, case unchanged, with each word's position."""
    return tokenize(text_lines(spark, data_dir).select("line_id", "line")).select("line_id", "pos", "word")


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence with that word's count so far, in (time, line, position) order.

    The count is a running sum per word, split by hour so a frequent word is
    scanned by many tasks. Blank lines are dropped and counted.
    """
    lines = observe_named(text_lines(spark, data_dir), "lines", {
        "lines_read": F.count(F.lit(1)),
        "lines_dropped": F.count_if(~is_not_blank(F.col("line")))})
    kept = lines.where(is_not_blank(F.col("line")))
    toks = tokenize(kept)
    r = running(toks, ["word"], ["ts_ms", "line_id", "pos"], {"n": ("sum", F.lit(1).cast("bigint"))},
                F.floor(F.col("ts_ms") / HOUR_MS))
    return r.select("line_id", "pos", "word", "n")


def tumbling_words(lines: DataFrame, size_ms: int = 5000, max_len: int = 5) -> tuple[DataFrame, DataFrame]:
    """Short-word counts per tumbling window, and the rejected long words as a side output."""
    toks = lines.select("ts_ms", F.explode(words(F.col("line"), lower=True)).alias("word"))
    short = toks.where(F.length("word") <= max_len)
    counts = short.groupBy(((F.floor(F.col("ts_ms") / size_ms) + 1) * size_ms).alias("end"), "word") \
        .agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(F.timestamp_millis("end").alias("window_end"), "word", "n")
    rejected = toks.where(F.length("word") > max_len).select(F.concat(F.lit("rejected: "), "word").alias("text"))
    return counts, rejected


def tumbling_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words of one to five characters per 5-second window."""
    return tumbling_words(text_lines(spark, data_dir))[0]


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not null and hold a character other than Unicode white space."""
    t = text_lines(spark, data_dir)
    return t.where(is_not_blank(F.col("line"))).select("line_id", "line")


def normalize_text(spark: SparkSession, data_dir: str, suffix: str = "--##bigdata##") -> DataFrame:
    """Upper-cased line, the same with a suffix, and its ASCII-white-space tokens."""
    t = text_lines(spark, data_dir)
    up = F.upper(F.col("line"))
    return t.select("line_id", up.alias("upper"), F.concat(up, F.lit(suffix)).alias("tagged"),
                    split_nonempty(up, ASCII_WHITESPACE).alias("tokens"))


def contains_flag(spark: SparkSession, data_dir: str, needle: str = "ou") -> DataFrame:
    """1 when the line contains the needle, 0 when not, -1 for a null line."""
    return text_lines(spark, data_dir).select("line_id", flag_expr(F.col("line"), needle).alias("flag"))


def province_list_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text line prefixed with the sorted province list, shipped once to every task."""
    out = prefix_with_list(text_lines(spark, data_dir), "line", read_table(spark, data_dir, "cities"), "province")
    return out.select("line_id", "text")


def word_upper_pairs(lines: DataFrame) -> DataFrame:
    """Distinct lower-cased words with their upper-case form."""
    w = lines.select(F.explode(words(F.col("line"), lower=True)).alias("key")).distinct()
    return w.select("key", F.upper("key").alias("value"))


def word_upper_store(spark: SparkSession, data_dir: str, store_url: str | None = None) -> DataFrame:
    """SET word -> WORD in a key-value store; returns the store's contents after the job."""
    url = store_url or scratch_path(spark, "word_upper_store")
    kv_set(word_upper_pairs(text_lines(spark, data_dir)), url, "key", "value")
    return read_folder_store(spark, url, "kv")


# ---- payloads ----------------------------------------------------------------------------------

def encode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base64 of each line's UTF-8 bytes, on a single line."""
    return text_lines(spark, data_dir).select("line_id", base64_encode(F.col("line")).alias("payload"))


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each payload looks like Base64, and its decoded text when it is valid Base64."""
    p = read_table(spark, data_dir, "payloads", ["payload_id", "payload"])
    return p.select("payload_id", looks_base64(F.col("payload")).alias("is_base64"),
                    decode_or_pass(F.col("payload")).alias("text"))


def extract_printable_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable ASCII recovered from Base64-looking payloads; others pass through."""
    p = read_table(spark, data_dir, "payloads", ["payload_id", "payload"])
    return p.select("payload_id", printable_payload(F.col("payload")).alias("text"))


# ---- product-view lines ------------------------------------------------------------------------

def view_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw product-view lines."""
    return read_table(spark, data_dir, "view_lines")


def view_line_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product-view records, with 'fields' or 'number' as the reason for lines that fail."""
    return parse_view_lines(view_lines(spark, data_dir)).select(
        "line_id", "product_id", "user", "operation_type", "ts_ms", "error")


def quarantine_view_lines(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the lines that fail to parse, raw text and reason, to a quarantine table."""
    bad = parse_view_lines(view_lines(spark, data_dir)).where(F.col("error").isNotNull())
    bad.select("line_id", "source", "line", "error").write.mode("overwrite").parquet(path)


def parsed_view_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-view lines that parse, with their typed fields."""
    return parse_view_lines(view_lines(spark, data_dir)).where(F.col("error").isNull())


def line_bucket() -> F.Column:
    """A bucket of 65,536 line ids: splits a large log source's scans."""
    return F.floor(F.col("line_id") / F.lit(1 << 16))


def product_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views (operation type 1) per product in 6-second windows sliding by 3 seconds."""
    v = parsed_view_lines(spark, data_dir).where(F.col("operation_type") == 1)
    out = sliding_window_agg(v, F.col("ts_ms"), 6000, 3000, ["product_id"], {"view_count": count()})
    return out.select(F.timestamp_millis("window_end_ms").alias("window_end"), "product_id", "view_count")


def ascending_time_audit(spark: SparkSession, data_dir: str, policy: str = "log") -> DataFrame:
    """Parsed view lines flagged when their time is below the largest earlier time of their source."""
    v = parsed_view_lines(spark, data_dir).select("line_id", "source", "ts_ms")
    return ascending_violations(v, ["source"], ["line_id"], "ts_ms", line_bucket(), policy) \
        .select("line_id", "source", "ts_ms", "violation")


def marker_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuated progress: only lines of users ending in '0' advance it, to their time minus one."""
    v = parsed_view_lines(spark, data_dir).select("line_id", "source", "user", "ts_ms")
    out = marker_progress(v, ["source"], ["line_id"], "ts_ms", F.col("user").endswith("0"), line_bucket())
    return out.select("line_id", "source", "ts_ms", "progress_ms", "is_late")


# ---- raw click messages ------------------------------------------------------------------------

def click_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw click topic records."""
    return read_table(spark, data_dir, "click_messages")


def message_envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and values of both topics as text, with topic, partition, offset and record time."""
    both = click_raw(spark, data_dir).unionByName(read_table(spark, data_dir, "order_messages"))
    return decode_envelope(both)


def topic_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of offsets per topic partition, with the offsets lost before each and the records delivered again."""
    both = [read_table(spark, data_dir, t, ["topic", "partition", "offset"]) for t in ("click_messages", "order_messages")]
    runs = offset_runs(both[0].unionByName(both[1]), ["topic", "partition"], "offset")
    return runs.select("topic", "partition", F.col("first").alias("first_offset"), F.col("last").alias("last_offset"),
                       "missing_before", F.col("repeats").alias("redeliveries"))


def prefilter(value_text: F.Column) -> F.Column:
    """Cheap test before JSON parsing: contains 'CLICK', starts with '{', ends with '}'."""
    return F.coalesce(value_text.contains("CLICK") & value_text.startswith("{") & value_text.endswith("}"),
                      F.lit(False))


def click_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw click messages that pass the cheap text test, redeliveries included."""
    raw = read_table(spark, data_dir, "click_messages", ["partition", "offset", "value"])
    t = raw.select("partition", "offset", utf8_text(F.col("value")).alias("value_text"))
    return t.where(prefilter(F.col("value_text")))


def clean_clicks(raw: DataFrame, require: str = "all") -> DataFrame:
    """Cleaned click messages: prefilter, parse, require user and action, normalised JSON.

    ``require='all'`` keeps records with both user and action non-empty;
    ``'any'`` keeps records with either.
    """
    t = raw.select("partition", "offset", utf8_text(F.col("value")).alias("v")).where(prefilter(F.col("v")))
    p = with_object(t, F.col("v"), CLICK_FIELDS).where(F.col("json").isNotNull())
    p = p.select("partition", "offset", as_string(F.col("json.user_id")).alias("user_id"),
                 as_string(F.col("json.action")).alias("action"), as_epoch(F.col("json.timestamp")).alias("ts_ms"))
    u_ok = F.coalesce(F.col("user_id") != "", F.lit(False))
    a_ok = F.coalesce(F.col("action") != "", F.lit(False))
    p = p.where(u_ok & a_ok if require == "all" else u_ok | a_ok)
    js = F.to_json(F.struct(F.col("action").alias("action"), F.col("ts_ms").alias("timestamp"),
                            F.col("user_id").alias("userId")))
    return p.dropDuplicates(["partition", "offset"]).select("partition", "offset", "user_id", "action", "ts_ms",
                                                            js.alias("json"))


def write_clean_clicks(spark: SparkSession, data_dir: str, path: str) -> dict[str, int]:
    """Write cleaned click messages as JSON lines to ``path``; returns records read, kept and dropped.

    The counts are observed while the write runs, in the same pass.
    """
    raw = read_table(spark, data_dir, "click_messages", ["partition", "offset", "value"]).dropDuplicates(
        ["partition", "offset"])
    counted, read_obs = observe_counts(raw, "clicks_read", {"read": F.count(F.lit(1))})
    cleaned, kept_obs = observe_counts(clean_clicks(counted), "clicks_kept", {"kept": F.count(F.lit(1))})
    cleaned.select(F.col("json").alias("value")).write.mode("overwrite").text(path)
    read, kept = read_obs.get["read"], kept_obs.get["kept"]
    return {"read": read, "kept": kept, "dropped": read - kept}


def click_log_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click messages that pass the text test and parse, with user and action, as normalised JSON."""
    return clean_clicks(read_table(spark, data_dir, "click_messages", ["partition", "offset", "value"]))


def bounded_lateness_audit(spark: SparkSession, data_dir: str, delay_ms: int = 30_000) -> DataFrame:
    """Click records that a 30-second bounded-disorder watermark per topic partition would call late."""
    raw = read_table(spark, data_dir, "click_messages", ["partition", "offset", "value"])
    r = with_object(raw, utf8_text(F.col("value")), CLICK_FIELDS)
    r = r.select("partition", "offset", as_epoch(F.col("json.timestamp")).alias("event_ms")) \
        .where(F.col("event_ms").isNotNull()).dropDuplicates(["partition", "offset"])
    out = bounded_lateness(r, ["partition"], ["offset"], "event_ms", delay_ms,
                           F.floor(F.col("offset") / (1 << 16)))
    return out.select("partition", "offset", "event_ms", "watermark_ms", "is_late")


def late_click_report(spark: SparkSession, data_dir: str, delay_ms: int = 30_000) -> DataFrame:
    """Per topic partition and UTC+8 day: records, records late for a 30-second watermark, and the worst lateness.

    Lateness is how far a late record's time lies below the watermark; the
    figures show how large a watermark delay would keep every record.
    """
    audit = bounded_lateness_audit(spark, data_dir, delay_ms).where(calendar_ms(F.col("event_ms")).isNotNull())
    behind = F.when(F.col("is_late"), F.col("watermark_ms") - F.col("event_ms"))
    return audit.groupBy("partition", epoch_ms_to_day(F.col("event_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("is_late").alias("late"),
        F.max(behind).alias("max_late_ms"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent oracle.
WORDS_SQL = """
WITH t AS (SELECT line_id, ts_ms, list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws,
                  list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS lws
           FROM text_lines WHERE line IS NOT NULL)
"""

WORD_COUNT_SQL = WORDS_SQL + "SELECT w AS word, count(*) AS n FROM (SELECT unnest(lws) AS w FROM t) GROUP BY w"

TOKENIZE_LINES_SQL = WORDS_SQL + """
SELECT line_id, CAST(unnest(range(len(ws))) AS INTEGER) AS pos, unnest(ws) AS word FROM t
"""

RUNNING_WORD_COUNT_SQL = WORDS_SQL + """,
o AS (SELECT line_id, ts_ms, CAST(unnest(range(len(ws))) AS INTEGER) AS pos, unnest(ws) AS word FROM t)
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY ts_ms, line_id, pos) AS n FROM o
"""

TUMBLING_WORD_COUNT_SQL = WORDS_SQL + """
SELECT make_timestamp(e * 1000) AS window_end, word, count(*) AS n
FROM (SELECT (CAST(floor(ts_ms / 5000.0) AS BIGINT) + 1) * 5000 AS e, unnest(lws) AS word FROM t)
WHERE length(word) <= 5 GROUP BY 1, 2
"""

# The Unicode White_Space characters, as a regex class.
UNICODE_SPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

DROP_BLANK_LINES_SQL = f"""
SELECT line_id, line FROM text_lines WHERE line IS NOT NULL AND NOT regexp_full_match(line, '{UNICODE_SPACE_CLASS}*')
"""

CONTAINS_FLAG_SQL = """
SELECT line_id, CAST(CASE WHEN line IS NULL THEN -1 WHEN contains(line, 'ou') THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM text_lines
"""

PROVINCE_LIST_PREFIX_SQL = """
SELECT line_id, '[' || (SELECT string_agg(p, ', ' ORDER BY p) FROM (SELECT DISTINCT province AS p FROM cities))
       || '] : ' || line AS text
FROM text_lines
"""

ENCODE_PAYLOADS_SQL = "SELECT line_id, to_base64(encode(line)) AS payload FROM text_lines"

WORD_UPPER_STORE_SQL = WORDS_SQL + "SELECT DISTINCT w AS key, upper(w) AS value FROM (SELECT unnest(lws) AS w FROM t)"

VIEW_LINES_SQL = """
WITH f AS (SELECT line_id, source, string_split(line, ',') AS a,
                  CASE WHEN regexp_full_match(line, ',*') THEN 0
                       ELSE len(string_split(line, ',')) - length(regexp_extract(line, ',*$')) END AS nf
           FROM view_lines),
p AS (SELECT line_id, source, nf, a[1] AS f1, a[2] AS f2,
             CASE WHEN regexp_full_match(a[3], '-?[0-9]+') THEN TRY_CAST(a[3] AS BIGINT) END AS f3,
             CASE WHEN regexp_full_match(a[4], '-?[0-9]+') THEN TRY_CAST(a[4] AS BIGINT) END AS f4
      FROM f),
v AS (SELECT *, nf >= 4 AND f3 IS NOT NULL AND f4 IS NOT NULL AS ok FROM p)
"""

VIEW_LINE_PARSING_SQL = VIEW_LINES_SQL + """
SELECT line_id, CASE WHEN ok THEN f1 END AS product_id, CASE WHEN ok THEN f2 END AS "user",
       CASE WHEN ok THEN f3 END AS operation_type, CASE WHEN ok THEN f4 END AS ts_ms,
       CASE WHEN nf < 4 THEN 'fields' WHEN NOT ok THEN 'number' END AS error
FROM v
"""

PRODUCT_VIEW_COUNTS_SQL = VIEW_LINES_SQL + """
SELECT make_timestamp(((CAST(floor(f4 / 3000.0) AS BIGINT) + i) * 3000) * 1000) AS window_end, f1 AS product_id,
       count(*) AS view_count
FROM v, range(1, 3) r(i) WHERE ok AND f3 = 1 GROUP BY 1, 2
"""

ASCENDING_TIME_AUDIT_SQL = VIEW_LINES_SQL + """
SELECT line_id, source, f4 AS ts_ms,
       coalesce(f4 < max(f4) OVER (PARTITION BY source ORDER BY line_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS violation
FROM v WHERE ok
"""

MARKER_LATENESS_AUDIT_SQL = VIEW_LINES_SQL + """
SELECT line_id, source, ts_ms, progress_ms, coalesce(ts_ms <= progress_ms, false) AS is_late
FROM (SELECT line_id, source, f4 AS ts_ms,
             max(CASE WHEN ends_with(f2, '0') THEN f4 - 1 END) OVER (PARTITION BY source ORDER BY line_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress_ms
      FROM v WHERE ok)
"""

MESSAGE_ENVELOPE_DECODE_SQL = """
SELECT topic, "partition", "offset", try(decode(key)) AS key_text, try(decode(value)) AS value_text,
       timezone('UTC', ts) AS ts
FROM (SELECT * FROM click_messages UNION ALL SELECT * FROM order_messages)
"""

CLICK_PREFILTER_SQL = """
SELECT "partition", "offset", v AS value_text
FROM (SELECT "partition", "offset", try(decode(value)) AS v FROM click_messages)
WHERE contains(v, 'CLICK') AND starts_with(v, '{') AND ends_with(v, '}')
"""

CLICK_LOG_CLEANING_SQL = """
WITH raw AS (SELECT DISTINCT "partition", "offset", try(decode(value)) AS v FROM click_messages),
k AS (SELECT * FROM raw WHERE contains(v, 'CLICK') AND starts_with(v, '{') AND ends_with(v, '}')
      AND json_valid(v) AND json_type(v) = 'OBJECT'),
f AS (SELECT "partition", "offset", json_extract_string(v, '$.user_id') AS user_id,
             json_extract_string(v, '$.action') AS action,
             CASE WHEN regexp_full_match(json_extract_string(v, '$.timestamp'), '-?[0-9]+')
                  THEN TRY_CAST(json_extract_string(v, '$.timestamp') AS BIGINT) END AS ts_ms
      FROM k)
SELECT "partition", "offset", user_id, action, ts_ms,
       CASE WHEN ts_ms IS NULL THEN json_object('action', action, 'userId', user_id)
            ELSE json_object('action', action, 'timestamp', ts_ms, 'userId', user_id) END::VARCHAR AS json
FROM f WHERE user_id <> '' AND action <> ''
"""

BOUNDED_LATENESS_AUDIT_SQL = """
WITH raw AS (SELECT DISTINCT "partition", "offset", try(decode(value)) AS v FROM click_messages),
c AS (SELECT "partition", "offset",
             CASE WHEN regexp_full_match(json_extract_string(v, '$.timestamp'), '-?[0-9]+')
                  THEN TRY_CAST(json_extract_string(v, '$.timestamp') AS BIGINT) END AS event_ms
      FROM (SELECT "partition", "offset", CASE WHEN json_valid(v) THEN v END AS v FROM raw)
      WHERE json_type(v) = 'OBJECT'),
w AS (SELECT *, max(event_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000 AS watermark_ms
      FROM c WHERE event_ms IS NOT NULL)
SELECT "partition", "offset", event_ms, watermark_ms, coalesce(event_ms < watermark_ms, false) AS is_late FROM w
"""

LATE_CLICK_REPORT_SQL = BOUNDED_LATENESS_AUDIT_SQL.replace(
    'SELECT "partition", "offset", event_ms, watermark_ms, coalesce(event_ms < watermark_ms, false) AS is_late FROM w',
    """SELECT "partition", strftime(make_timestamp((event_ms + 28800000) * 1000), '%Y-%m-%d') AS day,
       count(*) AS records, count(*) FILTER (WHERE event_ms < watermark_ms) AS late,
       max(CASE WHEN event_ms < watermark_ms THEN watermark_ms - event_ms END) AS max_late_ms
FROM w GROUP BY 1, 2""")

TOPIC_LOSS_REPORT_SQL = """
WITH m AS (SELECT topic, "partition", "offset" AS o, count(*) AS n
           FROM (SELECT topic, "partition", "offset" FROM click_messages UNION ALL SELECT topic, "partition", "offset" FROM order_messages)
           GROUP BY 1, 2, 3),
i AS (SELECT *, o - row_number() OVER (PARTITION BY topic, "partition" ORDER BY o) AS island FROM m),
r AS (SELECT topic, "partition", min(o) AS first_offset, max(o) AS last_offset, sum(n) - count(*) AS redeliveries FROM i
      GROUP BY topic, "partition", island)
SELECT topic, "partition", first_offset, last_offset,
       coalesce(first_offset - lag(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset) - 1, 0) AS missing_before,
       CAST(redeliveries AS BIGINT) AS redeliveries
FROM r
"""
