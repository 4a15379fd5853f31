"""Compare a Spark result with a DuckDB query over the same Parquet tables (order ignored)."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["mix_catalog", "library_files", "audio_blobs", "captured_pages", "track_tempos", "playlist_seeds"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _coarse(x):
    if isinstance(x, float):
        return round(x, 2)
    if isinstance(x, tuple):
        return tuple(_coarse(y) for y in x)
    return x


def _key(r):
    return tuple((x is None, str(_coarse(x))) for x in r)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _same_rows(got, expected) -> bool:
    if len(got) != len(expected):
        return False
    if all(_close(a, b) for a, b in zip(got, expected)):
        return True
    pending = list(expected)
    for row in got:
        for i, cand in enumerate(pending):
            if _close(row, cand):
                pending.pop(i)
                break
        else:
            return False
    return True


def assert_matches_sql(df, data_dir: str, sql: str):
    cols, expected = rows_of_sql(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    if not _same_rows(got_sorted, exp_sorted):
        extra = [r for r in got_sorted if not any(_close(r, e) for e in exp_sorted)][:5]
        missing = [r for r in exp_sorted if not any(_close(r, g) for g in got_sorted)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; extra {extra}; missing {missing}")
