"""The text, time, JSON and Base64 helpers as named SQL functions.

Each is a SQL-bodied temporary function (``CREATE TEMPORARY FUNCTION ...
RETURN expr``), so queries that call them still run entirely in the JVM,
inside whole-stage code generation, with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Name, parameter list, return type and body of every SQL helper.
SQL_FUNCTIONS: list[tuple[str, str, str, str]] = [
    ("cp_upper", "s STRING", "STRING", "upper(s)"),
    ("cp_contains_flag", "s STRING, needle STRING", "INT",
     "CASE WHEN s IS NULL OR needle IS NULL THEN -1 WHEN instr(s, needle) > 0 THEN 1 ELSE 0 END"),
    ("cp_words", "s STRING", "ARRAY<STRING>", "filter(split(s, '[^A-Za-z0-9_]+', -1), x -> x != '')"),
    ("cp_is_blank", "s STRING", "BOOLEAN", "s IS NULL OR NOT s rlike '[^\\\\p{IsWhite_Space}]'"),
    ("cp_epoch_day", "ms BIGINT, offset_hours INT", "STRING",
     "date_format(date_from_unix_date(CAST(floor((ms + offset_hours * 3600000) / 86400000) AS INT)), 'yyyy-MM-dd')"),
    ("cp_format_epoch", "ms BIGINT, offset_hours INT, fmt STRING", "STRING",
     "date_format(TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, "
     "CAST((ms + offset_hours * 3600000) / 1000 AS DECIMAL(18, 3))), fmt)"),
    ("cp_json_long", "s STRING", "BIGINT", "CASE WHEN s rlike '^-?[0-9]+\\\\z' THEN try_cast(s AS BIGINT) END"),
    ("cp_base64", "s STRING", "STRING", "regexp_replace(base64(encode(s, 'UTF-8')), '[\\\\r\\\\n]', '')"),
    ("cp_looks_base64", "s STRING", "BOOLEAN",
     "coalesce(length(s) > 0 AND length(s) % 4 = 0 AND s rlike '^[A-Za-z0-9+/=]+\\\\z', false)"),
    ("cp_decode_base64", "s STRING", "STRING",
     "CASE WHEN s rlike '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?\\\\z' "
     "THEN make_valid_utf8(CAST(unbase64(s) AS STRING)) ELSE s END"),
]


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) every helper as a temporary SQL function; returns their names."""
    for name, params, returns, body in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return [n for n, *_ in SQL_FUNCTIONS]
