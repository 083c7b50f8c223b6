"""Helpers comparing a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_connection(data_dir: str):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def compare(spark_df, sql: str, data_dir: str, columns=None):
    """Returns (spark_rows, duck_rows) normalised for comparison."""
    columns = columns or spark_df.columns
    spark_rows = normalized([r.asDict() for r in spark_df.select(*columns).collect()], columns)
    con = duck_connection(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    duck_rows = normalized([dict(zip(names, r)) for r in cur.fetchall()], columns)
    return spark_rows, duck_rows
