"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from paceworks.sources.schemas import SCHEMAS


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each source table as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("dec", value.normalize())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.9g}"))
    if isinstance(value, int):
        return ("num", float(f"{float(value):.9g}")) if abs(value) > 2**53 else ("int", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, dt.date):
        return ("date", value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bin", bytes(value))
    return value


def _norm_number(value):
    """Numbers compared by value whatever their type."""
    v = _norm(value)
    if isinstance(v, tuple) and v[0] in ("dec", "int", "num"):
        return ("n", float(f"{float(v[1]):.9g}"))
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm_number(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm_number(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    cols = df.columns
    assert len(cols) == len(con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description), "column count"
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; columns {cols}\n"
            f"unexpected: {extra}\nmissing: {missing}")
