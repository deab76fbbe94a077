"""Order-insensitive comparison of query results with a relative tolerance on numbers."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "calendar_codes", "calendar_days", "session_staging", "system_lookups", "job_definitions",
    "job_statuses", "job_queue", "status_requests", "export_elements", "account_master",
    "holding_staging", "position_history",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0)
                 if not isinstance(v, float) else (False, "f", round(v, 6)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of(df_rows, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df_rows]


def assert_same_rows(actual, expected, columns, rel: float = 1e-9):
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            assert _close(x, y, rel), f"column {c}: {x!r} != {y!r} in {ra} vs {re_}"


def compare_with_sql(df, sql: str, base_dir: str, rel: float = 1e-9):
    columns = df.columns
    actual = rows_of(df.collect(), columns)
    con = duck(base_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = [tuple(_norm(r[names.index(c)]) for c in columns) for r in res.fetchall()]
    assert_same_rows(actual, expected, columns, rel)
