"""Compare a Spark result with a DuckDB query over the same input tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every ``{name}.parquet`` of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_connection(tables_dir)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str, ignore: tuple[str, ...] = ()):
    """Same columns and the same multiset of rows (order ignored)."""
    cols, expected = sql_rows(tables_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = Counter(tuple(r[i] for i in keep) for r in rows_of(df))
    want = Counter(tuple(r[i] for i in keep) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
