"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from quotaline.sources.tables import TABLES, table_path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalised(spark_rows), normalised(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"


def assert_same(df, con, sql: str) -> None:
    spark_rows = [tuple(r) for r in df.collect()]
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    assert duck_cols == df.columns, f"columns differ: {duck_cols} vs {df.columns}"
    assert len(spark_rows) == len(duck_rows), (
        f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}\n"
        + diff_rows(spark_rows, duck_rows))
    assert normalised(spark_rows) == normalised(duck_rows), diff_rows(spark_rows, duck_rows)
