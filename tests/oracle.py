"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["tap_landing", "tap_events", "tap_archive", "bus_hour_trips", "card_history", "starter_ids", "documents"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v)) if v != int(v) else int(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_matches(df, folder: str, sql: str):
    s_cols, s_rows = rows_of(df)
    d_cols, d_rows = duck(folder, sql)
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    idx = [d_cols.index(c) for c in s_cols]
    expected = Counter(tuple(norm(r[i]) for i in idx) for r in d_rows)
    actual = Counter(tuple(norm(v) for v in r) for r in s_rows)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{len(s_rows)} spark rows vs {len(d_rows)} oracle rows; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}")
