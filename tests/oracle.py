"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in glob.glob(os.path.join(tables_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows(records) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in records)


def assert_same(df, con, sql: str):
    spark_rows = rows(df.collect())
    duck_rows = rows(con.execute(sql).fetchall())
    only_spark = list((spark_rows - duck_rows).elements())[:5]
    only_duck = list((duck_rows - spark_rows).elements())[:5]
    assert spark_rows == duck_rows, f"spark only: {only_spark}\nduckdb only: {only_duck}"
