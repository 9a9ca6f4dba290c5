"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from concord.sources.tables import MANIFEST_TABLE, ROW_TABLES, table_path


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (MANIFEST_TABLE, *ROW_TABLES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(root: str, sql: str) -> tuple[list[str], Counter]:
    con = duck_connection(root)
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return list(df.columns), Counter(tuple(_norm(v) for v in row) for row in df.collect())


def assert_same(df, root: str, sql: str) -> None:
    """The Spark DataFrame and the DuckDB statement return the same multiset of rows."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(root, sql)
    assert scols == dcols, (scols, dcols)
    missing = drows - srows
    extra = srows - drows
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in SQL, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}")
