"""Run DuckDB reference SQL over a data folder and compare with Spark rows as multisets."""

from __future__ import annotations

import collections
import datetime
import glob
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-len('.parquet')]} AS SELECT * FROM '{path}'")
    return con


def norm(v, digits: int = 9):
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows(records, digits: int = 9) -> collections.Counter:
    return collections.Counter(tuple(norm(x, digits) for x in r) for r in records)


def diff(spark_rows, duck_rows, digits: int = 9) -> str:
    a, b = rows(spark_rows, digits), rows(duck_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return f"only in Spark: {only_a!r:.1500}\nonly in DuckDB: {only_b!r:.1500}"
