"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

LANDING_TABLES = ("song_files", "log_lines", "artist_key_changes", "artist_removals")


def duck(landing_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landing tables of ``landing_dir`` as views."""
    con = duckdb.connect()
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{landing_dir}/{name}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalize(spark_rows), normalize(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return f"spark only: {only_a}\nduckdb only: {only_b}"


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    spark_rows = [tuple(r) for r in spark_df.collect()]
    duck_rows = con.execute(sql).fetchall()
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} != {len(duck_rows)}\n" + diff(
        spark_rows, duck_rows)
    problem = diff(spark_rows, duck_rows)
    assert not problem, problem
