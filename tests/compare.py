"""Comparing a Spark result with a DuckDB result as multisets of rows.

Values are compared after normalisation: nested rows become dicts, floats
are compared with a small relative tolerance, and NaN counts as null.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("play_apps", "appstore_responses", "campaign_rows", "orders", "customer", "events")


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return {k: normalize(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, dict):
        return {k: normalize(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [normalize(x) for x in v]
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return normalize(v.item())
    return v


def _key(v):
    if v is None:
        return (0,)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        return (1, round(float(v), 6))
    if isinstance(v, dict):
        return (2, tuple((k, _key(x)) for k, x in sorted(v.items())))
    if isinstance(v, list):
        return (3, tuple(_key(x) for x in v))
    return (4, str(v))


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k], rel, abs_tol) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def same_rows(got_cols, got, want_cols, want, ignore=()) -> str | None:
    """None if equal as multisets, else a description of the first difference."""
    if list(got_cols) != list(want_cols):
        return f"columns differ: {list(got_cols)} vs {list(want_cols)}"
    keep = [i for i, c in enumerate(got_cols) if c not in ignore]
    g = sorted(([normalize(r[i]) for i in keep] for r in got), key=lambda r: tuple(_key(x) for x in r))
    w = sorted(([normalize(r[i]) for i in keep] for r in want), key=lambda r: tuple(_key(x) for x in r))
    if len(g) != len(w):
        return f"row counts differ: {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        if not close(a, b):
            return f"first differing row:\n  spark:  {a}\n  duckdb: {b}"
    return None
