"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("host_metrics", "metric_messages", "sensor_readings", "sensor_lines", "text_lines",
          "host_catalog", "metric_defs", "orders", "kiln_readings")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "NaN" if math.isnan(v) else f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, limit_report: int = 5):
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    ref_cols, ref = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in ref_cols] == [c.lower() for c in cols], (ref_cols, cols)
    ref = [tuple(_norm(v) for v in r) for r in ref]
    assert len(got) == len(ref), f"row counts differ: spark {len(got)} vs DuckDB {len(ref)}"
    got.sort(key=_sort_key)
    ref.sort(key=_sort_key)
    bad = [(g, r) for g, r in zip(got, ref) if not all(_close(x, y) for x, y in zip(g, r))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit_report]}"
