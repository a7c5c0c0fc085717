"""Helpers to compare Spark results with DuckDB statements or Python rows."""

from __future__ import annotations

import math

import duckdb


def plain(v):
    """Normalise a cell: arrays to tuples, NaN/NA to None, numpy scalars to Python."""
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, plain(x)) for k, x in v.items())
    if isinstance(v, float) and math.isnan(v):
        return None
    if type(v).__name__ in ("NAType", "NaTType"):
        return None
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(plain(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(table_dir: str, sql: str, tables=("rsvps",), cols=None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{table_dir}/{t}.parquet'")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    idx = [names.index(c) for c in (cols or names)]
    return [tuple(plain(r[i]) for i in idx) for r in rows]


def _key(row):
    return tuple((x is not None, repr(x)) for x in row)


def close(a, b, rel=1e-12):
    if isinstance(a, float) and isinstance(b, (float, int)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, rel=1e-12):
    """Equal as multisets of rows; doubles compared with a relative tolerance."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    bad = [(x, y) for x, y in zip(g, w) if not close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
