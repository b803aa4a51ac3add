"""Run reference SQL in DuckDB over a folder of Parquet tables and compare with a DataFrame."""

from __future__ import annotations

import os
from collections import Counter

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


def _norm(x):
    if isinstance(x, float):
        return round(x, 6)
    if isinstance(x, dict):
        return tuple(sorted((k, _norm(v)) for k, v in x.items()))
    if isinstance(x, (list, tuple)):
        return tuple(_norm(v) for v in x)
    if hasattr(x, "tzinfo") and getattr(x, "tzinfo", None) is not None:
        return x.replace(tzinfo=None)
    return x


def rows_equal(df, sql: str, data_dir: str) -> tuple[bool, str]:
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck(data_dir).execute(sql).fetchall())
    if got == want:
        return True, ""
    return False, f"only in Spark: {list((got - want).elements())[:3]}; only in SQL: {list((want - got).elements())[:3]}"
