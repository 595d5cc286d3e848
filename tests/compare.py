"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import glob
import json
import math
import os
from decimal import Decimal

import duckdb


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()], df.columns


def assert_same(df, sf_dir: str, sql: str, json_cols: tuple[str, ...] = ()):
    got, cols = rows_of(df)
    dcols, expected = duck(sf_dir, sql)
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    idx = [i for i, c in enumerate(cols) if c in json_cols]

    def fix(rows):
        out = []
        for r in rows:
            r = list(r)
            for i in idx:
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True) if r[i] is not None else None
            out.append(tuple(r))
        return sorted(out, key=repr)

    e = fix([tuple(_norm(x) for x in r) for r in expected])
    g = fix(got)
    assert len(g) == len(e), (len(g), len(e))
    diffs = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diffs, diffs[:5]
