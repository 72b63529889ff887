"""Comparing a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FORUM_TABLES = ("posts", "users", "tags", "comments", "votes", "badges", "post_history", "post_links", "dump_lines")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FORUM_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(f"{float(v):.9g}")) if abs(v) > 2**53 else ("i", v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str):
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(spark_rows, sql_rows, ordered: bool = False):
    a, b = list(spark_rows), list(sql_rows)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs:\n spark {x}\n sql   {y}"
