"""Helpers that compare a Spark result with a DuckDB result of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

FEED_NAMES = ("raw_orders", "raw_order_items", "raw_customers", "raw_sellers", "raw_geolocation",
              "raw_products", "raw_category_names")


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEED_NAMES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def same_rows(a: list[tuple], b: list[tuple], ordered: bool = False, rel: float = 1e-9) -> list[str]:
    """Differences between two row lists (empty when equal)."""
    a = [tuple(_norm(v) for v in r) for r in a]
    b = [tuple(_norm(v) for v in r) for r in b]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    out = []
    if len(a) != len(b):
        out.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or any(not _eq(p, q, rel) for p, q in zip(x, y)):
            out.append(f"{x} != {y}")
            if len(out) > 5:
                break
    return out


def _eq(p, q, rel):
    if isinstance(p, float) or isinstance(q, float):
        if p is None or q is None:
            return p is q
        return math.isclose(float(p), float(q), rel_tol=rel, abs_tol=1e-9)
    return p == q
