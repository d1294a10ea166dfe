"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return norm(v.item(), digits)
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql, columns):
    quoted = ", ".join(f'"{c}"' for c in columns)
    cur = con.execute(f"SELECT {quoted} FROM ({sql}) AS q")
    return [tuple(norm(x) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def assert_same(df, sql, root, columns=None):
    columns = columns or df.columns
    got = sorted(rows_of_spark(df.select(*columns)), key=_key)
    want = sorted(rows_of_sql(duck(root), sql, columns), key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for g, w in zip(got, want):
        assert g == w, f"Spark {g} != DuckDB {w}"
