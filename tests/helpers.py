"""Comparison helpers for checking Spark results against reference SQL in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

from filmlake.reference_sql import reference_sql
from filmlake.sources.landing import TABLES


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, name: str) -> list[tuple]:
    con = duck_for(folder)
    return [tuple(r) for r in con.execute(reference_sql(name)).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, ref_rows, ordered: bool = False):
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in ref_rows]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark: {x}\n   ref: {y}"
