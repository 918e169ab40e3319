"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("designs", "parcel_steps", "particles", "run_outcomes", "run_shards", "grid_cells", "priors", "sweeps")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    return [tuple(dict(zip(names, r))[c] for c in columns) for r in rel.fetchall()]


def multiset(rows, digits):
    out = Counter()
    for r in rows:
        out[tuple(_norm(v, digits) for v in r)] += 1
    return out


def assert_same(spark_df, con, sql, digits: int = 9, columns=None):
    columns = columns or spark_df.columns
    a = multiset(rows_of_spark(spark_df, columns), digits)
    b = multiset(rows_of_duck(con, sql, columns), digits)
    only_a = a - b
    only_b = b - a
    assert not only_a and not only_b, (
        f"{sum(a.values())} vs {sum(b.values())} rows; spark-only {list(only_a.items())[:3]}; sql-only {list(only_b.items())[:3]}"
    )
