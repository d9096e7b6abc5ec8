"""Compare Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["behavior_events", "behavior_lines", "access_log_lines", "login_events",
          "order_events", "shop_orders", "session_events", "api_requests"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalise(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (x is pd.NaT) else x) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    pdf = pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns)
    return normalise(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    data = rel.fetchall()
    return cols, normalise(pd.DataFrame(data, columns=cols))


def assert_same(df, con, sql: str) -> int:
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = spark_rows(df)
    if got != expected:
        gs, es = set(got), set(expected)
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; "
            f"extra={list(gs - es)[:5]} missing={list(es - gs)[:5]}")
    return len(got)
