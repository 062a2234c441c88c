"""Comparing a Spark result with equivalent SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["branches", "users", "customer_sales", "payment_splits", "payment_feed", "sale_batch", "payment_batch"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (Decimal, int)) and not isinstance(v, bool):
        d = Decimal(v)
        return ("n", "0" if d == 0 else str(d.normalize()))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def _key(row):
    return tuple((x is None, "" if x is None else (f"{x[1]:.6g}" if x[0] == "f" else str(x[1]))) for x in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if a is None or b is None:
        return False
    if "f" in (a[0], b[0]):
        return math.isclose(float(a[1]), float(b[1]), rel_tol=1e-9, abs_tol=1e-9)
    return False


def difference(spark_df, sql: str, folder: str) -> str | None:
    """None when both give the same multiset of rows and the same column names."""
    rows = [tuple(r) for r in spark_df.collect()]
    ref = duck(folder).sql(sql)
    if list(ref.columns) != spark_df.columns:
        return f"columns {spark_df.columns} vs {list(ref.columns)}"
    left = sorted([tuple(_norm(v) for v in r) for r in rows], key=_key)
    right = sorted([tuple(_norm(v) for v in r) for r in ref.fetchall()], key=_key)
    if len(left) != len(right):
        return f"{len(left)} rows vs {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"spark {a} vs sql {b}"
    return None
