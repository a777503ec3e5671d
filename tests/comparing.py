"""Helpers that compare a Spark result with the DuckDB result of its SQL statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from adpulse.sources.tables import LOG_TABLES, table_path


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in LOG_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def same_rows(a: list[tuple], b: list[tuple], digits: int = 9) -> tuple[bool, str]:
    """Order-insensitive multiset equality with floats rounded to `digits` places."""
    ca = Counter(tuple(_norm(x, digits) for x in r) for r in a)
    cb = Counter(tuple(_norm(x, digits) for x in r) for r in b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
