"""Helpers to compare a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "swap_events", "stations", "riders", "batteries", "station_hourly_status",
    "support_tickets", "fleet_partners", "city_daily_context",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"oracle lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(got, want, columns, rel=1e-7, abs_=1e-7):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, f"{c}: {a} vs {b} in {g} / {w}"
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_), f"{c}: {a} vs {b} in {g} / {w}"
            else:
                assert a == b, f"{c}: {a!r} vs {b!r} in {g} / {w}"


def assert_matches_sql(df, data_dir, sql, rel=1e-7):
    columns = df.columns
    got = rows_of_spark(df)
    want = rows_of_duck(duck(data_dir), sql, columns)
    assert_same_rows(got, want, columns, rel=rel)
