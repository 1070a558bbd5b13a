"""Row-set comparison between Spark results and reference results."""

from __future__ import annotations

import calendar
import datetime as dt
import decimal
import math

import duckdb


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            return calendar.timegm(v.timetuple()) * 1_000_000 + v.microsecond
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.toordinal()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None or (isinstance(v, float) and math.isnan(v)):
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= max(tol, 1e-9 * max(1.0, abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(got, expected, columns, rounded=(), label=""):
    """Multiset equality with float tolerance (0.01 for columns rounded to cents)."""
    assert len(got) == len(expected), f"{label}: {len(got)} rows vs {len(expected)} expected"
    got = sorted(got, key=_key)
    expected = sorted(expected, key=_key)
    for g, e in zip(got, expected):
        for c, a, b in zip(columns, g, e):
            tol = 0.0100001 if c in rounded else 1e-6
            assert close(a, b, tol), f"{label}: column {c}: {a!r} != {b!r} in {g} vs {e}"


def duck_connection(folder: str, tables=("txn_messages", "card_txns", "alarm_messages",
                                         "alarm_docs")):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
