"""Order-insensitive comparison of Spark results with DuckDB SQL stating the expected result."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, str) and v[:1] == "{":
        try:
            return ("json", json.dumps(json.loads(v), sort_keys=True))
        except ValueError:
            return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, dict):
        return ("map", tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return ("map", tuple(sorted((str(k), _norm(x)) for k, x in v)))
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def duck_rows(sql: str, base_dir: str, tables) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(cols, rows, order):
    idx = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def diff(df, sql, base_dir, tables):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, base_dir, tables)
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    a = multiset(s_cols, s_rows, s_cols)
    b = multiset(d_cols, d_rows, s_cols)
    only_spark = a - b
    only_duck = b - a
    return len(s_rows), len(d_rows), list(only_spark.items())[:5], list(only_duck.items())[:5]
