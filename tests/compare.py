"""Helpers that compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("poi_info", "poi_points", "grid_info", "grid_shapes")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, digits=7):
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def duck_rows(con, sql, digits=7):
    return Counter(tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, digits=7):
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
    return sum(got.values())
