"""Comparison helpers: Spark results against DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f'CREATE VIEW "{name}" AS SELECT * FROM read_parquet(\'{path}\')')
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("num", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", Decimal(repr(round(v, 6))).normalize() if abs(v) < 1e15 else Decimal(round(v)))
    if isinstance(v, int):
        return ("num", Decimal(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str) -> int:
    got = bag(spark_df.collect())
    want = bag(con.execute(sql).fetchall())
    only_got = got - want
    only_want = want - got
    assert not only_got and not only_want, (
        f"spark-only {len(only_got)}: {list(only_got)[:5]}\nsql-only {len(only_want)}: {list(only_want)[:5]}")
    return sum(got.values())
