"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(sql: str, data_dir: str, tables: Iterable[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row: tuple) -> tuple:
    return tuple((v is None, "" if v is None else str(v) if not isinstance(v, float) else f"{v:.9e}") for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def assert_same_rows(df: DataFrame, sql: str, data_dir: str, tables: Iterable[str]) -> int:
    """Assert the Spark result and the SQL result hold the same rows (any order); return the count."""
    cols, expected = duckdb_rows(sql, data_dir, tables)
    assert cols == df.columns, f"columns differ: {df.columns} vs {cols}"
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    actual.sort(key=_key)
    expected.sort(key=_key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y) for x, y in zip(a, e)), f"row differs: {a} vs {e}"
    return len(actual)
