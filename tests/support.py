"""Helpers shared by the tests: row normalisation and DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from marketlake.sources.tables import MARKET_TABLES


def norm(value):
    """A hashable, comparable form of one cell."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, Decimal):
        return Decimal(value).quantize(Decimal("0.01")) if value == value.quantize(Decimal("0.01")) \
            else float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def _coarse(v):
    return float(f"{v:.6g}") if isinstance(v, float) else v


def _key(row):
    return tuple((v is None, str(type(v)), _coarse(v) if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _exact_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(records, key=_key) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=key)


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each raw table of ``root`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in MARKET_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def assert_same_rows(spark_df, con, sql: str, label: str = "") -> None:
    """The DataFrame and the SQL give the same multiset of rows, in the same columns."""
    got_cols = spark_df.columns
    result = con.execute(sql)
    want_cols = [d[0] for d in result.description]
    want_raw = result.fetchall()
    assert got_cols == want_cols, f"{label}: columns {got_cols} != {want_cols}"
    got_raw = spark_df.collect()
    assert len(got_raw) == len(want_raw), f"{label}: {len(got_raw)} rows, expected {len(want_raw)}"
    for key in (_exact_key, _key):
        got, want = rows_of(got_raw, key), rows_of(want_raw, key)
        if all(_close(a, b) for a, b in zip(got, want)):
            return
    diff = [(a, b) for a, b in zip(got, want) if not _close(a, b)][:3]
    raise AssertionError(f"{label}: rows differ, first differences {diff}")
