"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "trades", "leaderboard_pages", "pnl_responses", "position_pages",
    "market_responses", "event_responses", "market_resolutions",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def _same(a, b, digits: int) -> bool:
    """Equal, or numbers that were rounded to neighbouring values."""
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) < 1.5 * 10**-digits
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, root: str, sql: str, digits: int = 6):
    got = sorted((tuple(norm(v, digits) for v in r) for r in spark_df.collect()), key=_key)
    cols, rows = duckdb_rows(root, sql)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    want = sorted((tuple(norm(v, digits) for v in r) for r in rows), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_same(a, b, digits) for a, b in zip(g, w)), (g, w)
